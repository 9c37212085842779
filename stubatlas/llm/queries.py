"""Queries that run each operator with its production settings on a directory of Parquet tables.

The results are compact reports of counts and digests derived from the operators' full outputs.
"""

import os
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from stubatlas.llm import bpe, personal_data, quality, secrets
from stubatlas.llm.articles import extract_articles
from stubatlas.llm.embedding_duplicates import group_similar_embeddings
from stubatlas.llm.expressions import build_struct
from stubatlas.llm.licenses import scan_licenses
from stubatlas.llm.neighbours import nearest_neighbours
from stubatlas.llm.packing import pack_documents
from stubatlas.llm.simhash import simhash_groups
from stubatlas.scaling.tasks import rebalance_partitions

CORE_LICENSE_PHRASES = ("mit license", "apache license", "general public license")
CORE_PERSONAL_DATA = ("email", "ip", "card", "phone")
BYTE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# Brute-force DuckDB equivalent of ``nearest_embeddings``.
NEAREST_EMBEDDINGS_SQL = (
    files(__package__) / "sql" / "nearest_embeddings.sql"
).read_text()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, rebalancing it if it is small and has too few files to use all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return (
        rebalance_partitions(df)
        if len(df.inputFiles()) < spark.sparkContext.defaultParallelism
        else df
    )


def _tokenizer_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _build_span_report(
    detections: DataFrame,
    kinds: Sequence[str],
    core_kinds: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Report span counts and a digest for ``core_kinds``, plus all spans as kind:start:end sorted by ``order``."""

    def to_sort_struct(span: Column) -> Column:
        keys = {
            "start": span.start,
            "kind": array_position(lit(list(kinds)), span.kind),
        }
        return build_struct(
            **{key: keys[key] for key in order},
            text=concat_ws(":", span.kind, span.start, span.end),
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_sort_struct)).text, ",")

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*selected_kinds))

    return detections.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ),
        sha2(format_spans(filter_by_kind(*core_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, core license phrase positions, license labels and highest match score."""

    def format_labels(matches_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_col}.label")), ",")

    detections = scan_licenses(read_table(spark, data_dir, "documents"))
    return detections.withColumn(
        "core",
        F.filter("matches", lambda match: match.template.isin(*CORE_LICENSE_PHRASES)),
    ).select(
        "doc_id",
        "n_words",
        size("core").cast("long").alias("n_base"),
        array_min("core.start").cast("long").alias("first_word"),
        array_max("core.start").cast("long").alias("last_word"),
        format_labels("core").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's URL, extracted article text and text length."""
    return extract_articles(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of known-pattern secrets per document, plus all secret spans sorted by start."""
    known_kinds = [pattern.kind for pattern in secrets.KNOWN_PATTERNS]
    detections = secrets.find_secrets(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        detections,
        [*known_kinds, secrets.CANDIDATE_PATTERN.kind],
        known_kinds,
        ["start", "kind"],
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a digest of the core PII kinds per document, plus all spans sorted by kind."""
    kinds = [recognizer.kind for recognizer in personal_data.RECOGNIZERS]
    detections = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _build_span_report(detections, kinds, CORE_PERSONAL_DATA, ["kind", "start"])


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each vector whose id is divisible by 100.

    Self-matches are excluded, and the distance is returned as ``score``.
    """
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    neighbours = nearest_neighbours(
        vectors.filter(col("vec_id") % 100 == 0), vectors, k=10
    )
    return neighbours.withColumnRenamed("distance", "score")


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.9, its group, and whether deduplication keeps it."""
    groups = group_similar_embeddings(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.9
    )
    return groups.withColumn("kept", col("vec_id") == col("component_id"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of up to 4,096 tokens, returning each chunk with its token ids and their CRC32."""
    chunks = pack_documents(
        docs, _tokenizer_path(tokenizer_dir, PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        *chunks.columns[3:],
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position within its document, packed sequence and training step."""
    return pack_for_training(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def token_report(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's byte-level token count and digests of its token ids and decoded text."""
    tokenizer = bpe.ByteLevelBpe(_tokenizer_path(tokenizer_dir, BYTE_TOKENIZER))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def is_held_out() -> Column:
    """Return a predicate selecting the third of the documents held out for classifier evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def quality_classifier(docs: DataFrame, data_dir: str) -> quality.Classifier:
    """Train a classifier on the quality labels, excluding held-out documents."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return quality.train_classifier(docs, labels.filter(~is_held_out()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's held-out flag, probability of being high quality, and predicted label."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_documents(docs, quality_classifier(docs, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )
