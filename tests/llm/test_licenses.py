import random
import re
from collections import Counter

import pytest

from stubatlas.llm.license_templates import (
    TEMPLATES,
    make_mention_template,
    make_notice_template,
)
from stubatlas.llm.licenses import select_index_positions, scan_licenses, tokenize_words
from stubatlas.llm.queries import license_report
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    get_executed_plan,
    read_texts,
    write_table,
)

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
NOTICES = {template.label: template.text for template in TEMPLATES if template.slack}


def reference_license_report(text: str) -> tuple:
    words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.encode().lower().decode())
    matches = [
        (i, label)
        for label, phrase in PHRASES.items()
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    starts = [i for i, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_core_phrases_match_reference_implementation(spark, sample, tmp_path):
    fragments = [
        "MIT ",
        "mit-",
        "License ",
        "license",
        "licenses ",
        "Apache\n",
        "general_public ",
        "public ",
    ]
    fragments += ["é", "MİT ", "."]
    rng = random.Random(1)
    fuzz_docs = [
        (10_000 + i, "".join(rng.choices(fragments, k=25))) for i in range(1000)
    ]
    docs = [
        *read_texts(sample.folder),
        *EDGE_CASE_DOCUMENTS,
        *fuzz_docs,
        (20_000, "MIT License, " * 10_000),
    ]
    report_df = license_report(spark, write_table(tmp_path, "documents", docs))
    rows = report_df.collect()
    assert Counter(row[:6] for row in rows) == Counter(
        (doc_id, *reference_license_report(text or "")) for doc_id, text in docs
    )
    for row in rows:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 < row.score <= 1 if row.labels else row.score == 0
    assert {"cc-by-nc", "all-rights-reserved"} <= {row.labels for row in rows}
    assert not re.search("Python|Arrow", get_executed_plan(report_df))


def test_tokenizer_splits_only_on_ascii_controls_spaces_and_punctuation(spark):
    text = "x".join(
        map(
            chr,
            [*range(0x300), 0x2028, 0x212A, 0xD7FF, 0xE000, 0xFFFF, 0x10000, 0x10FFFF],
        )
    )
    docs_df = spark.createDataFrame([(text,)], "text string")
    expected = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )
    assert docs_df.select(tokenize_words(docs_df.text)).first()[0] == expected


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    texts = {
        label: "/* " + text.upper().replace("\n", "\n * ")
        for label, text in NOTICES.items()
    }
    texts["edited"] = "Intro. " + NOTICES["mit"].replace(
        "any person obtaining", "whoever at Example Ltd gets"
    )
    texts["restricted"] = NOTICES["mit"].replace("without restriction", "at home")
    texts["scattered"] = NOTICES["mit"].replace("to deal", "and so on " * 30)
    texts["shuffled"] = " ".join(reversed(NOTICES["mit"].split()))
    docs_df = spark.createDataFrame(texts.items(), ["name", "text"])
    matches = {
        row.name: row.matches for row in scan_licenses(docs_df, id_col="name").collect()
    }
    for label in NOTICES:
        assert [
            (match.label, match.start) for match in matches[label] if match.score == 1
        ] == [(label, 0)]
    [edited_match] = matches["edited"]
    assert edited_match.label == "mit" and 0.8 < edited_match.score < 1
    assert matches["restricted"] == matches["scattered"] == matches["shuffled"] == []


def test_template_is_indexed_by_rarest_required_words():
    text = "you may keep this quaint little old thing forever"
    template = make_notice_template(
        "own", text, "you may", "this quaint little old thing"
    )
    idf = dict.fromkeys(text.split(), 1.0) | {
        "forever": 9.0,
        "quaint": 5.0,
        "thing": 3.0,
        "old": 2.0,
    }
    assert select_index_positions(template, idf) == [4, 7, 6]
    with pytest.raises(ValueError, match="key phrases"):
        select_index_positions(make_notice_template("own", "you may", "keep"), idf)


def test_custom_template_matches_can_overlap(spark):
    docs_df = spark.createDataFrame(
        [(1, "Très très très libre")], "doc_id long, text string"
    )
    [row] = scan_licenses(
        docs_df, [make_mention_template("own", "très très")]
    ).collect()
    assert [(match.start, match.end) for match in row.matches] == [(0, 2), (1, 3)]
