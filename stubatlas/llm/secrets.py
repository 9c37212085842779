"""Detect and redact keys, tokens and passwords using only native Spark expressions.

Every long run of key characters is a candidate and is tested for randomness under its encoding. The first pass over
the corpus computes a p-value threshold per encoding and length bucket, at or below which candidates are rejected as
non-random. ``false_discovery_rate`` bounds the expected fraction of real keys among the rejected candidates, so the
threshold is high where identifiers dominate and low where keys do. The second pass reports the remaining candidates.
Matches of known patterns are also tested, but are reported regardless of the result. No text is shuffled.

A candidate that matches no single alphabet, such as a path with both "/" and "-", is split into its maximal base62,
base64 and base64url substrings for testing, so that a key containing separators stays intact.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    flatten,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    reverse,
    rtrim,
    sort_array,
    substr,
    transform,
    try_element_at,
    when,
)

from stubatlas.llm.expressions import let, build_struct, text_or_empty
from stubatlas.llm.randomness import (
    randomness,
    compute_rejection_thresholds,
    stratum_key,
)
from stubatlas.llm.spans import (
    add_uncovered_spans,
    drop_nested_spans,
    regex_spans,
    replace_spans,
)

FALSE_DISCOVERY_RATE = 0.01


@dataclass(frozen=True)
class SecretPattern:
    """Regexes for a secret (``value``) and its prefix (``lead``). Values shorter than ``min_length`` are dropped."""

    kind: str
    value: str
    lead: str = ""
    min_length: int = 1


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        "[A-Za-z0-9+/_.=-]++",
        lead="""(?i:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?""",
        min_length=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)
CANDIDATE_PATTERN = SecretPattern("random", "[A-Za-z0-9+/_-]{20,}={0,2}", min_length=20)
_CANDIDATE_PART_PATTERNS = [
    CANDIDATE_PATTERN.value.replace("+/_-", separators)
    for separators in ("", "+/", "_-")
]
# A segment of one or two characters could be the start of a key, so it only counts as a word before a longer word.
_LEADING_WORDS = r"\A(?:(?:[a-z0-9]{0,2}[+/_-])*+[a-z]{3,}+[+/_-])*+"


def _find_matches(text: Column, pattern: SecretPattern) -> Column:
    def to_secret_span(span: Column) -> Column:
        value = (
            regexp_replace(span.value, rf"\A(?:{pattern.lead})", "")
            if pattern.lead
            else span.value
        )
        return build_struct(
            kind=lit(pattern.kind), start=span.start, end=span.end, value=value
        )

    spans = transform(regex_spans(text, pattern.lead + pattern.value), to_secret_span)
    return F.filter(spans, lambda span: length(span.value) >= pattern.min_length)


def _split_candidate(span: Column) -> Column:
    """Split a candidate into long single-alphabet substrings, trimming plain-word path segments from both ends."""

    def trim_path_words(part: Column) -> Column:
        prefix_len, suffix_len = (
            length(regexp_extract(text, _LEADING_WORDS, 0))
            for text in (part.value, reverse(part.value))
        )
        value = substr(
            part.value, prefix_len + 1, length(part.value) - prefix_len - suffix_len
        )
        return build_struct(
            kind=span.kind,
            start=span.start + part.start + prefix_len,
            end=span.start + part.end - suffix_len,
            value=value,
        )

    parts = transform(
        concat(
            *(regex_spans(span.value, pattern) for pattern in _CANDIDATE_PART_PATTERNS)
        ),
        trim_path_words,
    )
    sorted_parts = sort_array(
        F.filter(parts, lambda part: length(part.value) >= CANDIDATE_PATTERN.min_length)
    )
    # Deduplicate by comparing adjacent elements, since array_distinct takes quadratic time on structs.
    return let(
        sorted_parts,
        lambda items: F.filter(
            items, lambda part, i: ~part.eqNullSafe(get(items, i - 1))
        ),
    )


def _find_candidates(text: Column) -> Column:
    def split_if_mixed(span: Column) -> Column:
        return when(
            span.value.rlike("[+/]") & span.value.rlike("[_-]"), _split_candidate(span)
        ).otherwise(array(span))

    return flatten(transform(_find_matches(text, CANDIDATE_PATTERN), split_if_mixed))


def _find_and_score_spans(
    text: Column, patterns: Sequence[SecretPattern] = ()
) -> Column:
    """Return all pattern matches and candidates with their randomness test results."""

    def to_scored_span(span: Column, result: Column) -> Column:
        return build_struct(
            kind=span.kind,
            start=span.start,
            end=span.end,
            value_start=span.end - length(span.value),
            encoding=result.encoding,
            p_value=result.p_value,
        )

    def score_span(span: Column) -> Column:
        result = let(rtrim(span.value, lit("=")), randomness)
        return let(result, lambda bound_result: to_scored_span(span, bound_result))

    return transform(
        concat(
            *(_find_matches(text, pattern) for pattern in patterns),
            _find_candidates(text),
        ),
        score_span,
    )


def _span_stratum_key(span: Column) -> Column:
    return stratum_key(span.encoding, span.end - span.value_start)


def _with_secret_spans(
    docs: DataFrame,
    output_col: str,
    text_col: str,
    patterns: Sequence[SecretPattern],
    fdr: float,
) -> DataFrame:
    text = text_or_empty(text_col)
    candidate = col("candidate")
    candidates = docs.select(explode(_find_and_score_spans(text)).alias("candidate"))
    test_results = candidates.select(
        _span_stratum_key(candidate).alias("stratum"),
        candidate.p_value.alias("p_value"),
    ).dropna()
    thresholds = compute_rejection_thresholds(test_results, fdr)
    threshold_map = create_map(
        *(lit(item) for pair in thresholds.items() for item in pair)
    ).cast("map<string, double>")

    def looks_random(span: Column) -> Column:
        return span.p_value > coalesce(
            try_element_at(threshold_map, _span_stratum_key(span)), lit(0.0)
        )

    def select_secrets(spans: Column) -> Column:
        return add_uncovered_spans(
            F.filter(spans, lambda span: span.kind != CANDIDATE_PATTERN.kind),
            drop_nested_spans(
                F.filter(
                    spans,
                    lambda span: (span.kind == CANDIDATE_PATTERN.kind)
                    & looks_random(span),
                )
            ),
        )

    # Use separate steps, because Spark's analyzer can only resolve a limited number of nested lambdas at once.
    return docs.withColumn(
        output_col, _find_and_score_spans(text, patterns)
    ).withColumn(output_col, let(col(output_col), select_secrets))


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and secret ``spans`` as (kind, start, end, value_start, encoding, p_value) structs.

    ``kind`` is the matching pattern's kind, or "random" for a candidate that passed the tests and is not contained in
    another span. Spans are sorted by start, then kind. Texts of any length are searched in full; null or empty text
    has no spans. Every input row produces one output row and counts towards the thresholds, even with a null or
    duplicate id. Empty input returns no rows. Other columns are ignored.
    """
    return _with_secret_spans(
        docs, "spans", text_col, patterns, false_discovery_rate
    ).select(id_col, "spans")


def redact_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    placeholder: str = "[REDACTED]",
    text_col: str = "text",
) -> DataFrame:
    """Redact the secret values detected by ``find_secrets``, preserving all rows and columns. Null text stays null."""
    temp_col = "_" * (1 + max(map(len, docs.columns)))
    detections = _with_secret_spans(
        docs, temp_col, text_col, patterns, false_discovery_rate
    )
    value_spans = transform(
        temp_col, lambda span: build_struct(start=span.value_start, end=span.end)
    )
    return detections.withColumn(
        text_col, replace_spans(col(text_col), value_spans, placeholder)
    ).drop(temp_col)
