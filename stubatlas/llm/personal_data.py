"""Find personal data with native expressions only, and without a shuffle.

A regular expression proposes spans, a checksum or a rule of form confirms them, and the words nearby raise or lower
each span's score.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from stubatlas.llm.expressions import let, build_struct, text_or_empty, total
from stubatlas.llm.spans import (
    add_uncovered_spans,
    paged_substring,
    paginate_text,
    regex_spans,
    replace_spans,
)

CHARS_BEFORE, CHARS_AFTER = 48, 24
SUPPORT_BONUS, OPPOSITION_PENALTY = 0.35, 0.2
MIN_SCORE = 0.45

# The countries whose international bank account numbers have each length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|CY|DO|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{n - 4}}}"
    for n, codes in _IBAN_COUNTRIES.items()
)


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")


def _has_digit_count_between(value: Column, fewest: int, most: int) -> Column:
    return length(regexp_replace(value, "[^0-9]", "")).between(fewest, most)


def passes_luhn(value: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    return total(transform(reverse(_extract_digits(value)), weighted)) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """With its first four characters moved to the end and A to Z read as 10 to 35, the number leaves remainder 1."""

    def append(remainder: Column, symbol: Column) -> Column:
        return (
            remainder * when(symbol >= "A", 100).otherwise(10)
            + conv(symbol, 36, 10).cast("int")
        ) % 97

    rotated = concat(substr(iban, lit(5)), substring(iban, 1, 4))
    return (
        aggregate(regexp_extract_all(rotated, lit("[A-Z0-9]"), 0), lit(0), append) == 1
    )


def _is_routing_number(value: Column) -> Column:
    return (
        total(
            zip_with(
                _extract_digits(value),
                lit([3, 7, 1] * 3),
                lambda digit, weight: digit * weight,
            )
        )
        % 10
        == 0
    )


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda part: part.try_cast("int") <= 255)


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data."""

    kind: str
    pattern: str
    # The score of a confirmed span that has no telling word nearby.
    score: float
    confirms: Callable[[Column], Column] = isnotnull
    # Alternatives of whole words, in any case, that speak for or against the span.
    supporting: str = ""
    opposing: str = "order|invoice|serial|tracking|isbn|version|build|example|sample"
    # Every match holds one of these characters; a text without any is not searched.
    trigger: str = "0-9"
    # Whether a span is left out when it lies within a span of a kind that does not yield.
    yields: bool = False


# Possessive quantifiers and look-behinds keep the search linear, and off the stack, on endless runs of one class.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        supporting="e-?mail|mailto|contact|write",
        trigger="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        0.7,
        _is_ipv4_address,
        "ip|address|host|server|client",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        0.8,
        lambda value: _has_digit_count_between(value, 13, 19) & passes_luhn(value),
        "card|credit|debit|visa|mastercard|amex|cvv|expires",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        lambda value: _has_digit_count_between(value, 9, 15),
        "phone|tel|call|mobile|fax",
    ),
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        0.9,
        passes_mod97,
        "iban|account|bank|transfer",
        yields=True,
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
        "ssn|social security|taxpayer",
        yields=True,
    ),
    Recognizer(
        "routing",
        r"(?<![\w.-])[0-9]{9}(?![\w-])",
        0.2,
        _is_routing_number,
        "routing|aba",
        yields=True,
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        0.3,
        supporting="phone|tel|call|mobile|fax",
        yields=True,
    ),
)


def _find_scored_spans(text: Column, recognizer: Recognizer) -> Column:
    def scored(span: Column, pages: Column) -> Column:
        before = paged_substring(
            pages, greatest(span.start - CHARS_BEFORE, lit(0)), span.start
        )
        context = concat_ws(
            "\n", before, paged_substring(pages, span.end, span.end + CHARS_AFTER)
        )
        score = lit(recognizer.score)
        for words, change in (
            (recognizer.supporting, SUPPORT_BONUS),
            (recognizer.opposing, -OPPOSITION_PENALTY),
        ):
            if words:
                score += when(
                    context.rlike(rf"(?iU)\b(?:{words})\b"), change
                ).otherwise(0.0)
        score = F.round(least(greatest(score, lit(0.0)), lit(1.0)), 6)
        return build_struct(
            kind=lit(recognizer.kind), start=span.start, end=span.end, score=score
        )

    def score_all(spans: Column) -> Column:
        pages = paginate_text(when(size(spans) > 0, text))
        return let(
            pages, lambda bound: transform(spans, lambda span: scored(span, bound))
        )

    return let(
        F.filter(
            regex_spans(text, recognizer.pattern),
            lambda span: recognizer.confirms(span.value),
        ),
        score_all,
    )


def personal_data_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """The confirmed spans that reach ``min_score``, as (kind, start, end, score), by start.

    With the defaults, no context takes a confirmed email, ip, card, phone or iban below that score.
    """
    yielding = [recognizer.kind for recognizer in recognizers if recognizer.yields]

    def search(searched: Column) -> Column:
        spans = concat(
            *(_find_scored_spans(searched, recognizer) for recognizer in recognizers)
        )
        return F.filter(spans, lambda span: span.score >= min_score)

    def resolve(spans: Column) -> Column:
        return add_uncovered_spans(
            F.filter(spans, lambda span: ~span.kind.isin(yielding)),
            F.filter(spans, lambda span: span.kind.isin(yielding)),
        )

    triggers = "".join(sorted({recognizer.trigger for recognizer in recognizers}))
    return let(
        let(text_or_empty(when(text.rlike(f"[{triggers}]"), text)), search), resolve
    )


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Each row's id and its ``spans`` (see ``personal_data_spans``).

    Texts of any length are searched whole; a null or empty one has no spans. Every input row gives one row, also
    with a null or repeated id; an empty table gives none. Other columns are ignored. Spans that start together are
    ordered by kind.
    """
    return docs.select(
        id_col,
        personal_data_spans(col(text_col), recognizers, min_score).alias("spans"),
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
    placeholder: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """All rows and columns, with the personal data in the text replaced. A null text stays null."""
    text = col(text_col)
    spans = personal_data_spans(text, recognizers, min_score)
    return docs.withColumn(text_col, replace_spans(text, spans, placeholder))
