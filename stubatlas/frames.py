"""General-purpose DataFrame utilities."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, lower, xxhash64


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the same columns as ``df``, which may be a streaming DataFrame."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
    return df.sparkSession.range(1).select(*columns).limit(0)


def fingerprint_agg(*columns: str) -> Column:
    """Return an aggregate expression that hashes the values in ``columns``, independent of row order."""
    hash_sum = F.sum(xxhash64(*columns).cast("decimal(20, 0)"))
    return lower(F.hex(xxhash64(count("*"), hash_sum)))


def fingerprint(df: DataFrame, *columns: str) -> str:
    """Return a short content hash of a batch, so that a restarted job can detect already processed input."""
    return df.agg(fingerprint_agg(*columns)).first()[0]


def fingerprint_input_files(df: DataFrame) -> str:
    """Return a short hash of a table's input file metadata without reading any data columns."""
    return fingerprint(
        df,
        *(
            f"_metadata.{field}"
            for field in ("file_name", "file_size", "file_modification_time")
        ),
    )
