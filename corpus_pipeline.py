"""Build training sequences from raw documents: quality filtering, near-deduplication, secret redaction and packing.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the table directory, and processes the full output of the
previous stage. All stages except the last preserve the input columns, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stubatlas.llm import quality, queries, secrets, simhash
from stubatlas.sources.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored below 0.5 by a classifier trained on the labels in ``sf_dir``.

    Null text is scored as an empty string, and duplicates get the same result. Without labels, all rows are kept.
    """
    return quality.filter_by_score(docs, queries.quality_classifier(docs, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ``doc_id`` in each SimHash cluster (3-word shingles, linked within Hamming distance 3).

    Null and empty texts form one cluster. Duplicate rows are kept once, unrelated texts that share an ID are
    evaluated separately, and rows with a null ID are dropped.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, max_distance=3)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return secrets.redact_secrets(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences, one row per document chunk. Null text is treated as empty."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality_filter", filter_by_quality),
    ("simhash_dedup", drop_near_duplicates),
    ("secret_redaction", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to the cluster's shared storage."""
    (_, first_stage), *remaining_stages = STAGES
    docs = first_stage(spark, queries.read_table(spark, sf_dir, "documents"), sf_dir)
    for _, stage in remaining_stages:
        docs = stage(spark, materialize(docs), sf_dir)
    return docs
