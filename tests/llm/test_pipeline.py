import inspect
from collections import Counter

import pytest

import corpus_pipeline
from stubatlas.llm import queries
from stubatlas.llm.simhash import simhash_groups
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    read_rows,
    read_texts,
    write_table,
)
from tests.support import find_broadcast_explodes, written_plans

QUERIES = [
    function
    for function in vars(queries).values()
    if inspect.isfunction(function)
    and inspect.getfullargspec(function).args == ["spark", "data_dir"]
]


def test_each_stage_processes_previous_stage_output(spark, sample, tmp_path):
    texts = dict(read_texts(sample.folder))
    labels = read_rows(sample.folder, "labels", "doc_id", "quality")
    positive_ids, negative_ids = (
        {doc_id for doc_id, label in labels if label == target} for target in (1, 0)
    )
    longest_id = max(positive_ids, key=lambda doc_id: len(texts[doc_id]))
    # The password is synthetic test data.
    secret_text = (
        " ".join(reversed(texts[longest_id].split())) + " password = made-up-password"
    )
    extra_docs = [
        (longest_id, texts[longest_id]),
        (9100, texts[longest_id]),
        (9101, texts[longest_id] + " Extra."),
        (9102, secret_text),
    ]
    write_table(tmp_path, "labels", labels)
    data_dir = write_table(
        tmp_path, "documents", [*texts.items(), *EDGE_CASE_DOCUMENTS, *extra_docs]
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    assert all(df.schema == stage_dfs[0].schema for df in stage_dfs[:-1])
    accepted, deduplicated, redacted, pieces = (df.collect() for df in stage_dfs[1:])

    accepted_ids = {row.doc_id for row in accepted}
    assert len(positive_ids - accepted_ids) <= 0.01 * len(positive_ids) and len(
        negative_ids & accepted_ids
    ) <= 0.05 * len(negative_ids)
    component_ids = {
        row.component_id for row in simhash_groups(stage_dfs[1]).collect()
    } - {None}
    assert sorted(row.doc_id for row in deduplicated) == sorted(component_ids)
    assert {9100, 9101} <= accepted_ids - component_ids

    before, after = (
        {row.doc_id: row.text for row in rows} for rows in (deduplicated, redacted)
    )
    assert after.keys() == before.keys() and after[9102].endswith(
        " password = [REDACTED]"
    )
    assert all(
        text == before[doc_id] or "[REDACTED]" in text for doc_id, text in after.items()
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in redacted
    )

    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += len(piece.ids) // 4
    assert (
        token_counts == {piece.doc_id: piece.doc_tokens for piece in pieces}
        and token_counts.keys() == after.keys()
    )
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == sorted(pieces)


def test_deduplication_does_not_broadcast_probes(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "documents", [(i, f"text number {i % 50}") for i in range(60)]
    )
    with written_plans() as plans:
        deduplicated_df = corpus_pipeline.drop_near_duplicates(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        )
    assert plans and find_broadcast_explodes(plans) == []
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(50))


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    for name in SCHEMAS:
        write_table(tmp_path, name, [])
    assert query(spark, str(tmp_path)).collect() == []
