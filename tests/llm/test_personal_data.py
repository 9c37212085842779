"""All addresses, numbers and accounts in these tests are synthetic."""

import random
import re
from collections import Counter

from stubatlas.llm.personal_data import find_personal_data, redact_personal_data
from stubatlas.llm.queries import personal_data_report
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    get_executed_plan,
    read_texts,
    sha256,
    write_table,
)


def is_card(value: str) -> bool:
    digits = [int(digit) for digit in reversed(re.findall("[0-9]", value))]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def detect_spans(spark, *texts: str) -> list[list[tuple[str, str, float]]]:
    rows = find_personal_data(
        spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    ).collect()
    return [
        [(span.kind, texts[i][span.start : span.end], span.score) for span in spans]
        for i, spans in sorted(rows)
    ]


def test_core_pii_types_match_reference_implementation(spark, sample, tmp_path):
    fragments = [
        *"a.@-_ +()\n😀é",
        "b.c",
        "x@y.z",
        "1",
        "255",
        "256",
        "0000000000007",
        "1.2.3",
    ]
    fragments += ["4111 1111 1111 1111", "+1 555"]
    rng = random.Random(1)
    fuzz_docs = [
        (10_000 + i, "".join(rng.choices(fragments, k=40))) for i in range(1500)
    ]
    docs = [
        *read_texts(sample.folder),
        *EDGE_CASE_DOCUMENTS,
        *fuzz_docs,
        (20_000, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1"),
    ]
    rows = personal_data_report(
        spark, write_table(tmp_path, "documents", docs)
    ).collect()
    texts = dict(docs)
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in docs)
    assert all(sum(row[f"n_{kind}"] for row in rows) > 20 for kind in REFERENCE_RULES)
    for row in rows:
        spans = reference_spans(texts[row.doc_id] or "")
        assert row.base_sha256 == sha256(",".join(spans)) and row.spans.startswith(
            ",".join(spans)
        )
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_RULES
        )


def test_detection_uses_checksum_validation_and_context_scoring(spark):
    cases = {
        "pay to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.9)
        ],
        "IBAN BE68 5390 0754 7034 BIC": [("iban", "BE68 5390 0754 7034", 1.0)],
        "pay to GB83 WEST 1234 5698 7654 32 today": [],
        "her SSN is 219-09-9999": [("ssn", "219-09-9999", 0.85)],
        "order 219-09-9999": [],
        "ssn 666-09-9999": [],
        "call (202) 555-0143": [("local_phone", "(202) 555-0143", 0.65)],
        "row (202) 555-0143": [],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 1.0)],
        "routing 123456780": [("routing", "123456780", 0.55)],
        "routing 123456789": [],
        "just 123456780": [],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "😀" * 505 + " host 1.2.3.4": [("ip", "1.2.3.4", 1.0)],
    }
    assert detect_spans(spark, *cases) == list(cases.values())


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "+1" + "(" * 200_000,
        "a@" + "b." * 100_000 + "c",
    ]
    spans_by_doc = detect_spans(spark, *long_runs, "é a@b.cd " * 20_000)
    assert list(map(len, spans_by_doc)) == [0, 0, 0, 0, 1, 20_000]
    assert set(spans_by_doc[-1]) == {("email", "a@b.cd", 0.9)}


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [
        None,
        "",
        "clean",
        "é a@b.cd, +4111111111119 and 10.0.0.1@b.cd!",
        "x" * 600 + " a@b.cd " + "😀" * 600,
    ]
    rows = [(i, text, "own") for i, text in enumerate(texts)]
    redacted_df = redact_personal_data(
        spark.createDataFrame(rows, "n long, text string, spans string")
    )
    expected = [
        *texts[:3],
        "é [REDACTED], [REDACTED] and [REDACTED]!",
        texts[4].replace("a@b.cd", "[REDACTED]"),
    ]
    assert sorted(redacted_df.collect()) == [
        (i, text, "own") for i, text in enumerate(expected)
    ]
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(redacted_df))
