"""A battery of randomness tests for short strings, as native expressions, and false-discovery control over it.

The hypothesis under test is that a string's symbols were drawn independently and uniformly from the alphabet of its
encoding, as those of a generated key are. A small p-value marks a word, an identifier, a path or a placeholder.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    cbrt,
    col,
    concat,
    concat_ws,
    create_map,
    exp,
    floor,
    greatest,
    instr,
    least,
    lit,
    log10,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    substring,
    transform,
    when,
)

from stubatlas.llm.expressions import let, build_struct, total

# The alphabets in which keys are written, smallest first, each in the order of its symbols' values.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": ascii_uppercase + ascii_lowercase + digits,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
_SYMBOL_CLASSES = ("A-Z", "a-z", "0-9+/_-")
_WORD_OR_NUMBER = r"\A(?:[A-Z]?[a-z]*+|[A-Z]*+|[0-9]*+)\z"

# P-values are counted in bins of equal ratio, so that thresholds need no sort of all candidates.
_BINS_PER_DECADE, _DECADES = 20, 15


def infer_encoding(value: Column) -> Column:
    """The name of the smallest alphabet that holds the string; null if none does, and for a plain word or number."""
    encoding = when(value.rlike(_WORD_OR_NUMBER), lit(None).cast("string"))
    for name, alphabet in ALPHABETS.items():
        encoding = encoding.when(value.rlike(rf"\A[\Q{alphabet}\E]++\z"), name)
    return encoding


def _normal_tail(z: Column) -> Column:
    """P(Z > z) by the approximation of Börjesson and Sundberg, which is within 0.3 % however far out."""

    def tail(bound: Column) -> Column:
        square = bound * bound
        beyond = (
            exp(square * -0.5)
            / (F.abs(bound) * 0.661 + sqrt(square + 5.51) * 0.339)
            / math.sqrt(math.tau)
        )
        return when(bound >= 0.0, beyond).otherwise(1.0 - beyond)

    return let(z, tail)


def _chi_squared_tail(statistic: Column, freedom: Column) -> Column:
    """P(X > statistic) by the cube-root transform of Wilson and Hilferty."""
    variance = (2.0 / 9.0) / freedom
    return _normal_tail((cbrt(statistic / freedom) + variance - 1.0) / sqrt(variance))


def _symbol_uniformity_p_value(
    value: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Chi-squared over single symbols, less half a step because short strings make it coarse."""
    counts = transform(
        split(alphabet, ""), lambda symbol: n - octet_length(replace(value, symbol))
    )
    squares = total(transform(counts, lambda count: count * count))
    return _chi_squared_tail((squares - 1.0) * k / n - n, k - 1.0)


def _class_uniformity_p_value(
    value: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Chi-squared over capitals, small letters and the rest, which has power where single symbols are too sparse."""

    def count(text: Column, symbols: str) -> Column:
        return octet_length(regexp_replace(text, f"[^{symbols}]", "")).cast("double")

    def tail(bins: Column) -> Column:
        terms = transform(
            bins, lambda cell: F.pow(cell.seen - cell.expected, 2.0) / cell.expected
        )
        return _chi_squared_tail(total(terms), size(bins).cast("double") - 1.0)

    cells = (
        build_struct(seen=count(value, each), expected=count(alphabet, each) * n / k)
        for each in _SYMBOL_CLASSES
    )
    return let(F.filter(array(*cells), lambda cell: cell.expected > 0.0), tail)


def _runs_and_serial_p_values(
    value: Column, alphabet: Column, n: Column, k: Column
) -> Column:
    """Both two-sided p-values, from the products of neighbouring symbols scaled to mean 0 and variance 1.

    A product is negative where a run above or below the alphabet's median ends. One walk over the bytes adds up the
    signs and the products, so that even a huge blob is never split into single characters.
    """

    def walk(symbols: Column) -> Column:
        def step(sums: Column, at: Column) -> Column:
            rank = instr(alphabet, substring(symbols, at, lit(1)).cast("string"))
            item = (rank - (k + 1.0) / 2.0) / sqrt((k * k - 1.0) / 12.0)
            product = sums.previous * item
            return build_struct(
                previous=item,
                signs=sums.signs + signum(product),
                products=sums.products + product,
            )

        start = build_struct(previous=lit(0.0), signs=lit(0.0), products=lit(0.0))
        places = sequence(lit(1), octet_length(symbols))
        return aggregate(
            places, start, step, lambda sums: array(sums.signs, sums.products)
        )

    return transform(
        let(value.cast("binary"), walk),
        lambda each: _normal_tail(F.abs(each) / sqrt(n - 1.0)) * 2.0,
    )


def _run_randomness_tests(value: Column, alphabet: Column) -> Column:
    sample = (
        value,
        alphabet,
        *(octet_length(text).cast("double") for text in (value, alphabet)),
    )
    uniformity = array(
        _symbol_uniformity_p_value(*sample), _class_uniformity_p_value(*sample)
    )
    return concat(uniformity, _runs_and_serial_p_values(*sample))


def randomness(value: Column) -> Column:
    """(encoding, p_value) of a string, the tests being combined by Simes' rule. Both are null without an encoding."""
    alphabets = create_map(*(lit(item) for pair in ALPHABETS.items() for item in pair))

    def combined(ordered: Column) -> Column:
        scaled = transform(
            ordered, lambda p_value, rank: p_value * size(ordered) / (rank + 1)
        )
        return least(array_min(scaled), lit(1.0))

    def tested(encoding: Column) -> Column:
        p_values = let(
            alphabets[encoding],
            lambda alphabet: sort_array(_run_randomness_tests(value, alphabet)),
        )
        return build_struct(
            encoding=encoding,
            p_value=when(encoding.isNotNull(), let(p_values, combined)),
        )

    return let(infer_encoding(value), tested)


def stratum_key(encoding: Column, length: Column) -> Column:
    """Names the strings of one encoding whose lengths share a power of two, on which the tests have like power."""
    return concat_ws("/", encoding, F.length(F.bin(length)))


def compute_rejection_thresholds(tested: DataFrame, rate: float) -> dict[str, float]:
    """Benjamini-Hochberg within each ``stratum``: the largest ``p_value`` that counts as not random.

    All rows are counted, in a histogram of bounded size. A stratum that rejects nothing is left out.
    """
    level = floor(-log10(greatest("p_value", lit(10.0**-_DECADES))) * _BINS_PER_DECADE)
    histogram = tested.groupBy(
        "stratum", F.pow(10.0, -level / _BINS_PER_DECADE).alias("edge")
    ).count()
    peers = Window.partitionBy("stratum")
    share = F.sum("count").over(peers.orderBy("edge")) / F.sum("count").over(peers)
    passing = histogram.withColumn("allowed", share * rate).filter(
        col("edge") <= col("allowed")
    )
    return dict(passing.groupBy("stratum").agg(F.max("edge")).collect())
