"""Group near-duplicate texts using SimHash fingerprints and multi-index hashing.

Fingerprints within Hamming distance r differ by at most r // m bits in one of m segments (Norouzi et al., 2012).
Each distinct fingerprint is therefore indexed in one hash table per segment. Candidates are found by probing a small
Hamming ball around each segment, then verified against the full distance. Identical fingerprints are searched once,
skewed buckets are split into pages across tasks, and each task contracts its edges to star graphs before output.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from stubatlas.llm.components import (
    STAR_EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from stubatlas.llm.expressions import text_or_empty
from stubatlas.scaling.skew import lookup_join
from stubatlas.sources.storage import materialize

FINGERPRINT_BITS = 64
_SHINGLES_PER_STEP = 2**15


@dataclass(frozen=True)
class SimHashConfig:
    shingle_words: int = 3
    seed: int = 42
    # Maximum Hamming distance at which two fingerprints match.
    max_distance: int = 3
    # Must be 2, 4 or 8. Two 32-bit segments keep random collisions rare for up to billions of distinct texts.
    segments: int = 2
    # Buckets with more fingerprints than this are split into pages of about this size.
    page_size: int = 256

    def __post_init__(self):
        if self.segments not in (2, 4, 8):
            raise ValueError("segments must be 2, 4 or 8")

    @property
    def segment_bits(self) -> int:
        return FINGERPRINT_BITS // self.segments

    @property
    def ball(self) -> list[int]:
        """XOR masks for a segment's Hamming ball of radius ``max_distance // segments``."""
        radii = range(self.max_distance // self.segments + 1)
        bits = range(self.segment_bits)
        return [
            sum(1 << bit for bit in flipped)
            for radius in radii
            for flipped in combinations(bits, radius)
        ]


def _compute_fingerprint(text: bytes, config: SimHashConfig) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, shift, None)
        for shift in range(min(config.shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(config.seed))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def simhash_fingerprint(
    text: Column, config: SimHashConfig = SimHashConfig()
) -> Column:
    """Compute a 64-bit SimHash as a long. Each bit is set if it is set in more than half the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Text with fewer than ``shingle_words`` words
    forms a single shingle. Null text and text with no words have fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_fingerprint(text.as_py(), config)
            for text in texts.cast(pa.large_binary())
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return fingerprint(text_or_empty(text))


def _explode_segments(distinct_df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return one row per fingerprint and segment. ``key`` packs the segment index (high bits) and value (low bits)."""
    width = config.segment_bits
    keys = (
        shiftrightunsigned("fingerprint", index * width).bitwiseAND((1 << width) - 1)
        + (index << width)
        for index in range(config.segments)
    )
    return distinct_df.withColumn("key", explode(array(*keys)))


def _contract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        probe_fingerprints = batch["fingerprint"].take(
            pc.list_parent_indices(batch["matches"])
        )
        yield build_star_edges(
            probe_fingerprints.to_numpy(), batch["matches"].flatten().to_numpy()
        )


def _link_similar_fingerprints(
    distinct_df: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return star graph edges that connect every pair of distinct fingerprints within ``max_distance``."""
    entries = _explode_segments(distinct_df, config)
    # Hamming distance is symmetric, so only the larger of two different keys needs to probe the other.
    probe_key = col("key").bitwiseXOR(col("mask"))
    probes = entries.withColumn("mask", explode(lit(config.ball))).filter(
        probe_key <= col("key")
    )
    probes = probes.select(probe_key.alias("key"), "fingerprint")

    page_counts = entries.groupBy("key").agg(
        ceil(count("*") / config.page_size).alias("n_pages")
    )
    skewed_keys = materialize(page_counts.filter(col("n_pages") > 1))
    join_keys = ["key"]
    if not skewed_keys.isEmpty():
        n_pages = coalesce("n_pages", lit(1))
        join_keys = ["key", "page"]
        entries, probes = (
            lookup_join(df, skewed_keys, ["key"], "left") for df in (entries, probes)
        )
        entries = entries.withColumn("page", pmod(xxhash64("fingerprint"), n_pages))
        probes = probes.withColumn("page", explode(sequence(lit(0), n_pages - 1)))
    # Spark estimates both join sides from the materialized fingerprints, ignoring that each explodes into dozens of
    # rows. Without the sort-merge hint it would collect one side on the driver for a broadcast join.
    buckets = (
        entries.groupBy(*join_keys)
        .agg(collect_list("fingerprint").alias("held"))
        .hint("merge")
    )

    def is_within_distance(candidate: Column) -> Column:
        return bit_count(candidate.bitwiseXOR(col("fingerprint"))).between(
            1, config.max_distance
        )

    matches = lookup_join(probes, buckets, join_keys).select(
        "fingerprint", F.filter("held", is_within_distance).alias("matches")
    )
    return matches.mapInArrow(_contract_matches, STAR_EDGE_SCHEMA)


def _label_components(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Label each row with its component's smallest fingerprint (``root``) and smallest id (``component_id``).

    Edges connect fingerprints rather than ids, so unrelated texts that share an id stay in separate components.
    """
    valid_df = fingerprints.filter(isnotnull("id"))
    distinct_df = materialize(
        valid_df.groupBy("fingerprint").agg(F.min("id").cast("long").alias("first_id"))
    )
    components = connected_components(
        _link_similar_fingerprints(distinct_df.select("fingerprint"), config)
    )
    # Force sort-merge joins: each lookup table has up to one row per distinct text. These narrow rows look small
    # enough to broadcast, but take several times as much memory in a hash table.
    with_roots = distinct_df.join(
        components.withColumnRenamed("node", "fingerprint").hint("merge"),
        "fingerprint",
        "left",
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    groups = lookup_join(with_roots, component_ids.hint("merge"), ["root"])
    return lookup_join(
        fingerprints, groups.hint("merge"), ["fingerprint"], "left"
    ).select(
        "id",
        "fingerprint",
        "root",
        when(isnotnull("id"), col("component_id")).alias("component_id"),
    )


def group_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to materialized (id, fingerprint) rows."""
    return _label_components(fingerprints, config).drop("root")


def _materialize_fingerprints(
    docs: DataFrame, config: SimHashConfig, id_col: str, text_col: str
) -> DataFrame:
    fingerprint = simhash_fingerprint(col(text_col), config)
    return materialize(
        docs.select(col(id_col).alias("id"), fingerprint.alias("fingerprint"))
    )


def simhash_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's integer id, ``fingerprint`` and ``component_id``, the smallest id in its near-duplicate group.

    The search is exact: no matching fingerprints are missed. Texts of any length are hashed in full, and tied bits
    resolve to 0. Null and empty texts have fingerprint 0 and are grouped together. Returns one row per input row,
    including duplicates; sharing an id does not connect rows. Rows with a null id match nothing and have a null
    component. Empty input returns no rows. Other columns are ignored.
    """
    fingerprints = _materialize_fingerprints(docs, config, id_col, text_col)
    return group_fingerprints(fingerprints, config).withColumnRenamed("id", id_col)


def _select_representative_rows(
    rows: DataFrame, target_keys: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return the first ``row`` by text for each target (id, fingerprint). Only texts with those ids are rehashed."""
    candidates = rows.join(target_keys, "id", "left_semi").withColumn(
        "fingerprint", simhash_fingerprint(col("text"), config)
    )
    row_num = row_number().over(Window.partitionBy("id", "fingerprint").orderBy("text"))
    deduplicated = materialize(
        candidates.withColumn("copy", row_num)
        .filter(col("copy") == 1)
        .select("id", "fingerprint", "row")
    )
    return deduplicated.join(target_keys, ["id", "fingerprint"], "left_semi").select(
        "row"
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group, the one with the smallest id, preserving all columns.

    Rows with a null id are dropped. Ties on id within a group are broken by fingerprint, then text. An id that
    represents several groups is kept once per group. The texts are joined only against the excluded ids, which are
    materialized so that Spark knows their size. This avoids shuffling the texts as long as the ids can be broadcast.
    """
    labelled = materialize(
        _label_components(
            _materialize_fingerprints(docs, config, id_col, text_col), config
        )
    )
    is_representative = col("id") == col("component_id")
    id_flags = labelled.groupBy("id").agg(
        ((count("*") == 1) & every(is_representative)).alias("is_sole_head")
    )
    excluded_ids = materialize(id_flags.filter(~col("is_sole_head")).select("id"))
    representatives = labelled.filter(is_representative).join(
        excluded_ids, "id", "left_semi"
    )
    keys_to_restore = materialize(
        representatives.groupBy("id", "root")
        .agg(F.min("fingerprint").alias("fingerprint"))
        .drop("root")
    )

    rows = docs.select(
        col(id_col).alias("id"), col(text_col).alias("text"), struct("*").alias("row")
    )
    retained = (
        rows.filter(isnotnull("id")).join(excluded_ids, "id", "left_anti").select("row")
    )
    return (
        retained
        if keys_to_restore.isEmpty()
        else retained.union(_select_representative_rows(rows, keys_to_restore, config))
    ).select("row.*")
