"""Progress and backlog metrics by library, workspace and team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    lit,
    size,
    try_divide,
    when,
)

from stubatlas.frames import union_all
from stubatlas.functions.definitions import count_tests, is_stub
from stubatlas.functions.paths import is_test_path
from stubatlas.keys import FILE_KEY, LIBRARY_KEY, ROOT_KEY
from stubatlas.operators.discovery import explode_ancestor_paths
from stubatlas.sources.storage import materialize


def library_progress(facts: DataFrame, libraries: DataFrame) -> DataFrame:
    """Compute progress metrics for every library. Counts are pre-aggregated per directory to avoid join skew."""
    counts = {
        "n_files": lit(1),
        "n_bad_files": (col("status") != "ok").cast("int"),
        "n_functions": size(F.filter("functions", lambda func: ~func["is_async"])),
        "n_stub_defs": size(F.filter("functions", is_stub)),
        "n_stub_files": exists("functions", is_stub).cast("int"),
        "n_tests": when(is_test_path("path"), count_tests("functions")).otherwise(0),
    }
    file_counts = facts.withColumns(counts).select(*FILE_KEY, *counts).distinct()
    directory_counts = (
        explode_ancestor_paths(file_counts)
        .groupBy(*LIBRARY_KEY)
        .agg(*(F.sum(name).alias(name) for name in counts))
    )
    done_share = try_divide(col("n_functions") - col("n_stub_defs"), "n_functions")
    return (
        libraries.select(*LIBRARY_KEY)
        .join(directory_counts, LIBRARY_KEY, "left")
        .fillna(0)
        .withColumn("done_share", done_share)
    )


def count_per_root(roots: DataFrame, **tables: DataFrame) -> DataFrame:
    """Count the rows of each named table for every root, using a single shuffle of partial counts."""
    tagged = [
        table.select(*ROOT_KEY, lit(1).alias(name)) for name, table in tables.items()
    ]
    return (
        union_all([roots.select(*ROOT_KEY), *tagged])
        .groupBy(*ROOT_KEY)
        .agg(*(count(name).alias(name) for name in tables))
    )


def compute_team_backlog(
    files: DataFrame, workspaces: DataFrame, libraries: DataFrame, stub_files: DataFrame
) -> DataFrame:
    """Aggregate the backlog at three grains: per root, per owning team, and overall."""
    inputs = [
        files.select(*ROOT_KEY),
        workspaces.select(*ROOT_KEY),
        libraries.select(*ROOT_KEY, lit(1).alias("n_libraries")),
        stub_files.select(
            *ROOT_KEY, lit(1).alias("n_stub_files"), size("stubs").alias("n_stubs")
        ),
    ]
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("n_libraries", "n_stub_files", "n_stubs")
    ]
    root_totals = union_all(inputs).groupBy(*ROOT_KEY).agg(*sums)
    root_totals = materialize(
        root_totals.join(workspaces.select(*ROOT_KEY, "team"), ROOT_KEY, "left")
    )
    # Aggregate each grain separately, because a rollup would produce no grand total row for an empty corpus.
    grains = {"root": ["team", "root_id"], "team": ["team"], "all": []}
    totals = [
        root_totals.groupBy(*keys)
        .agg(count("*").alias("n_roots"), *sums)
        .select(lit(grain).alias("grain"), "*")
        for grain, keys in grains.items()
    ]
    return union_all(totals)
