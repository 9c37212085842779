"""Hot key detection and skew-tolerant joins."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from stubatlas.sources.storage import materialize


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Equi-join to a lookup table so that adaptive query execution (AQE) can split skewed partitions of ``df``.

    Spark splits a skewed partition only if both join sides come directly from a shuffle. A lookup table just
    aggregated by ``join_keys`` would reuse that shuffle and prevent the split. Adding a hash of the keys to the join
    gives each side its own shuffle. No broadcast hint is set; Spark decides based on the size of each side.
    """
    df, lookup_df = (
        side.withColumn("_hash", xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    return df.join(lookup_df, ["_hash", *join_keys], how).drop("_hash")


def find_oversized_groups(df: DataFrame, keys: list[str], max_rows: int) -> DataFrame:
    """Return the keys of groups with more than ``max_rows`` rows."""
    return df.groupBy(*keys).count().filter(col("count") > max_rows).select(*keys)


def split_by_group_size(
    df: DataFrame, keys: list[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split a materialized DataFrame into groups of at most ``max_rows`` rows and oversized groups.

    The second result is None if no group is oversized.
    """
    oversized_keys = find_oversized_groups(df, keys, max_rows)
    if oversized_keys.isEmpty():
        return df, None
    oversized_keys = materialize(oversized_keys)
    return df.join(oversized_keys, keys, "left_anti"), df.join(
        oversized_keys, keys, "left_semi"
    )
