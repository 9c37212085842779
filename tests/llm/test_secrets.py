"""All keys and passwords in these tests are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from stubatlas.llm.queries import secret_report
from stubatlas.llm.randomness import ALPHABETS, randomness, compute_rejection_thresholds
from stubatlas.llm.secrets import find_secrets, redact_secrets
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    get_executed_plan,
    read_texts,
    sha256,
    write_table,
)

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}
WORDS = "get set user account table reader index buffer stream handler factory utf8 int64 v2 request manager".split()


def reference_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_known_patterns_match_reference_without_false_positives_in_prose(
    spark, sample, tmp_path
):
    fragments = [
        *"=: \"'\né😀",
        "token",
        "API_KEY",
        "PassWd=",
        "toKen=",
        "AKIA234567",
        "ABCDEFG1",
        "0123abcd",
        "deadbeef",
    ]
    rng = random.Random(1)
    fuzz_docs = [
        (10_000 + i, "".join(rng.choices(fragments, k=30))) for i in range(1000)
    ]
    long_docs = [(20_000, "0f" * 100_000), (20_001, "token=abcabcabcabc " * 2000)]
    docs = [*read_texts(sample.folder), *EDGE_CASE_DOCUMENTS, *fuzz_docs, *long_docs]
    report_df = secret_report(spark, write_table(tmp_path, "documents", docs))
    rows, texts = report_df.collect(), dict(docs)
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in docs)
    assert all(sum(row[f"n_{kind}"] for row in rows) > 10 for kind in REFERENCE_RULES)
    for row in rows:
        spans = reference_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == sha256(",".join(spans))
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        )
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == spans
        assert "random" not in row.spans or row.doc_id >= 10_000
    assert not re.search("Python|Arrow", get_executed_plan(report_df))


def test_p_values_are_calibrated_on_random_keys_and_small_on_patterns(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in ALPHABETS.values()
        for n in (24, 64) * 150
    ]
    # Non-random inputs: too few distinct symbols, too few uppercase letters, too few runs, and serial correlation.
    patterns = [
        "aB3" * 12,
        "quickbrownFoxjumps0verthelazydog",
        ALPHABETS["base62"],
        "0f1e2d3c4b5a6978" * 3,
    ]
    values_df = spark.createDataFrame(
        [(value,) for value in [*keys, *patterns, "word", "2024", "a+b-c"]],
        "value string",
    )
    results = dict(values_df.select("value", randomness(col("value"))).collect())
    p_values = [results[key].p_value for key in keys if results[key].encoding]
    assert len(p_values) > 0.99 * len(keys)
    for alpha in (0.01, 0.05, 0.2):
        assert (
            alpha / 3
            < sum(p_value <= alpha for p_value in p_values) / len(p_values)
            < 1.5 * alpha
        )
    assert all(results[pattern].p_value < 0.001 for pattern in patterns)
    assert {results[key].encoding for key in keys} >= set(ALPHABETS)
    assert {results[value] for value in ("word", "2024", "a+b-c")} == {(None, None)}


def test_thresholds_match_benjamini_hochberg_per_stratum(spark):
    rng = random.Random(3)
    strata = {
        "keys": [rng.uniform(0.01, 1) for _ in range(300)],
        "mixed": [rng.random() ** 4 for _ in range(2000)],
        "words": [rng.random() ** 40 for _ in range(2000)],
    }
    rows = [
        (name, p_value) for name, p_values in strata.items() for p_value in p_values
    ]
    thresholds = compute_rejection_thresholds(
        spark.createDataFrame(rows, "stratum string, p_value double"), 0.05
    )
    assert set(thresholds) == {"mixed", "words"}
    for name, threshold in thresholds.items():
        bounds = (
            (p_value, 0.05 * rank / 2000)
            for rank, p_value in enumerate(sorted(strata[name]), 1)
        )
        assert threshold == pytest.approx(
            max(bound for p_value, bound in bounds if p_value <= bound), rel=0.15
        )


def test_distinguishes_random_keys_from_identifiers(spark):
    rng = random.Random(4)
    keys = [
        "".join(rng.choices(ALPHABETS[name], k=40))
        for name in ("base62", "base64", "upper_hex", "base32") * 50
    ]
    identifiers = [
        separator.join(map(convert_case, rng.choices(WORDS, k=7)))
        for separator, convert_case in [
            ("", str.title),
            ("_", str.lower),
            ("/", str.lower),
            ("_", str.upper),
        ]
        * 100
    ]
    docs_df = spark.createDataFrame(
        enumerate(f"é {value}." for value in keys + identifiers),
        "doc_id long, text string",
    )
    spans = dict(find_secrets(docs_df).collect())
    assert sum(
        [span[:3] for span in spans[i]] == [("random", 2, 42)] for i in range(len(keys))
    ) >= 0.97 * len(keys)
    assert sum(bool(spans[i]) for i in range(len(keys), len(spans))) <= 0.02 * len(
        identifiers
    )


def test_detects_full_keys_in_paths_with_mixed_separators(spark):
    # The keys and URLs are synthetic test data.
    key = "".join(random.Random(5).choices(ALPHABETS["base62"], k=40))
    cases = [
        ("é https://example.com/my-team/hooks/", key, ""),
        (
            "example.com/my-team/hooks/",
            f"{key[:13]}-{key[13:26]}_{key[26:]}",
            "/send now",
        ),
        ("my-team-", f"{key[:25]}/{key[25:]}==", " end"),
        ("aA" * 20 + "_", key, "/" + "bB" * 20),
    ]
    clean_url = (
        "example.com/my-team/request_handler_factory_index/user/account/table/reader"
    )
    docs_df = spark.createDataFrame(
        enumerate([*map("".join, cases), clean_url]), "doc_id long, text string"
    )
    spans_by_doc = [
        [span[:3] for span in row.spans]
        for row in sorted(find_secrets(docs_df).collect())
    ]
    assert spans_by_doc == [
        *([("random", len(prefix), len(prefix + value))] for prefix, value, _ in cases),
        [],
    ]
    redacted = [row.text for row in sorted(redact_secrets(docs_df).collect())]
    assert redacted == [
        *(f"{prefix}[REDACTED]{suffix}" for prefix, _, suffix in cases),
        clean_url,
    ]


def test_redaction_replaces_only_secret_values(spark):
    key = "".join(random.Random(5).choices(ALPHABETS["base62"], k=40))
    cases = {
        None: None,
        "nothing here": "nothing here",
        f'é token = "{"0a1b" * 10}" and {key}': 'é token = "[REDACTED]" and [REDACTED]',
        "password: correct-horse-battery; token=short": "password: [REDACTED]; token=short",
    }
    docs_df = spark.createDataFrame(
        [(text, text) for text in cases], "candidate string, text string"
    )
    assert dict(redact_secrets(docs_df).collect()) == cases
