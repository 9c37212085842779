import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stubatlas.llm.quality import TrainingConfig, run_sgd, train_classifier
from stubatlas.llm.queries import quality_scores
from stubatlas.llm.subwords import Subwords
from tests.llm.support import EDGE_CASE_DOCUMENTS, read_rows, read_texts, write_table


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    texts = read_texts(sample.folder)
    labels = dict(read_rows(sample.folder, "labels", "doc_id", "quality"))
    scores = {row.doc_id: row for row in quality_scores(spark, sample.folder).collect()}
    for label in (0, 1):
        held_out_ids = [
            doc_id
            for doc_id in labels
            if is_held_out(doc_id) and labels[doc_id] == label
        ]
        assert (
            np.mean([scores[doc_id].predicted == label for doc_id in held_out_ids])
            >= 0.95
        )

    docs = [*texts, *EDGE_CASE_DOCUMENTS, (9100, texts[5][1])]
    corrupted_labels = [
        (doc_id, 1 - label if is_held_out(doc_id) else label)
        for doc_id, label in labels.items()
    ]
    write_table(
        tmp_path,
        "labels",
        [
            *corrupted_labels,
            *corrupted_labels[:50],
            (None, 1),
            (9002, None),
            (9004, 7),
            (123_456, 0),
        ],
    )
    rows = quality_scores(spark, write_table(tmp_path, "documents", docs)).collect()
    rescored = {row.doc_id: row for row in rows}
    assert Counter(row.doc_id for row in rows) == Counter(doc_id for doc_id, _ in docs)
    assert all(
        rescored[doc_id] == row and row.held_out == is_held_out(doc_id)
        for doc_id, row in scores.items()
    )
    assert (
        rescored[9100].score == scores[texts[5][0]].score
        and rescored[9001].score == rescored[9002].score
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


def test_score_is_softmax_of_mean_embedding_and_generalizes_to_unseen_words(spark):
    stems = "walk talk jump read play look work call".split()
    rows = [(i, f"{stems[i // 2]}{'ing' if i % 2 else 'ed'}", i % 2) for i in range(16)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_classifier(
        docs_df,
        docs_df,
        training=TrainingConfig(buckets=4096, min_steps=2000, max_rows=12),
    )
    texts = ["singing", "wanted", "", "é😀 é😀"]
    scores = model.probabilities(pa.array(texts))
    assert scores[0] > 0.9 > 0.1 > scores[1]
    for text, score in zip(texts, scores):
        buckets, weights = Subwords.of(
            pa.array([text]), model.char_ngrams, 4096
        ).shares()
        exp_logits = np.exp(model.output @ (weights @ model.embeddings[buckets]))
        assert score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-5)


def test_features_include_words_bigrams_and_char_ngrams_with_boundary_markers():
    features = Subwords.of(pa.array([" éa  b éa\n"]), (3,), 2**20)
    assert (
        features.words.tolist() == [0, 1, 0, 2] and len(set(features.pair_buckets)) == 4
    )
    assert np.bincount(features.owners).tolist() == [1 + 2, 1 + 1, 1 + 4]


def test_model_parameters_stay_finite_with_conflicting_labels():
    buckets, weights = Subwords.of(pa.array([""]), (), 16).shares()
    layers = run_sgd(
        [(buckets, weights, 0), (buckets, weights, 1)],
        TrainingConfig(buckets=16, min_steps=3000),
    )
    assert all(np.isfinite(layer).all() for layer in layers)
