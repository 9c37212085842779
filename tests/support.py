"""Helpers for building small test tables and comparing results."""

import re
from collections import Counter, namedtuple
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import takewhile
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from stubatlas.settings import (
    GRAPH_ROWS_PER_TASK,
    LISTED_ENTRIES_PER_TASK,
    WINDOW_ROWS_PER_TASK,
)
from stubatlas.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# Message wording is unspecified, so these columns are only compared by whether they are non-empty.
_FREE_TEXT_COLUMNS = ("read_error", "detail")
# Disable automatic broadcast joins so that joins are planned as they would be on a large corpus.
NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.autoBroadcastJoinThreshold": -1,
}


def timestamp_at(minutes: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def load_tables(folder: str) -> dict[str, list]:
    def load_table(name: str) -> list:
        table = pq.read_table(f"{folder}/{name}.parquet")
        row_type = namedtuple(name, table.column_names)
        return [row_type(**row) for row in table.to_pylist()]

    return {name: load_table(name) for name in SCHEMAS}


def source_files(root_id: str, content_by_path: dict[str, str]) -> list[tuple]:
    return [
        (root_id, path, False, content, None)
        for path, content in content_by_path.items()
    ]


def _to_hashable(value):
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(map(_to_hashable, table.to_pylist()))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, ignoring order and comparing floats with a tolerance."""

    def split_exact_and_floats(rows: Iterable[tuple]) -> tuple[Counter, list]:
        rows = [
            [
                bool(v) if name in _FREE_TEXT_COLUMNS else v
                for name, v in zip(columns, row, strict=True)
            ]
            for row in rows
        ]
        exact = [
            tuple("float" if isinstance(value, float) else value for value in row)
            for row in rows
        ]
        floats = [[value for value in row if isinstance(value, float)] for row in rows]
        return Counter(exact), [
            value
            for _, values in sorted(zip(map(repr, exact), floats))
            for value in values
        ]

    columns = result.schema.names
    (actual_counts, actual_floats), (expected_counts, expected_floats) = (
        split_exact_and_floats(collect_rows(result)),
        split_exact_and_floats(map(_to_hashable, expected)),
    )
    assert {
        "surplus": list(actual_counts - expected_counts)[:3],
        "missing": list(expected_counts - actual_counts)[:3],
    } == {"surplus": [], "missing": []}
    assert actual_floats == pytest.approx(expected_floats, rel=1e-9)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write inside the context, including scratch tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **options)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def find_broadcast_explodes(plans: Iterable[str]) -> list[str]:
    """Return the Generate (explode) nodes under a BroadcastExchange. Spark's size estimates ignore their fan-out."""
    nodes = [
        re.match(r"(\W*)(.*)", line).groups()
        for plan in plans
        for line in plan.splitlines()
    ]
    explodes = []
    for index, (indent, operator) in enumerate(nodes):
        if operator.startswith("BroadcastExchange"):
            descendants = takewhile(
                lambda node: len(node[0]) > len(indent), nodes[index + 1 :]
            )
            explodes += [text for _, text in descendants if text.startswith("Generate")]
    return explodes


def lower_task_limits(spark: SparkSession, graph_rows: int = 30):
    """Lower the per-task limits so that small test data exercises the code paths for oversized groups."""
    limits = {
        GRAPH_ROWS_PER_TASK.key: graph_rows,
        WINDOW_ROWS_PER_TASK.key: 1,
        LISTED_ENTRIES_PER_TASK.key: 5,
    }
    return settings(
        spark, limits | {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )


@contextmanager
def in_parallel(
    spark: SparkSession, runs: dict[Hashable, Callable[[SparkSession], DataFrame]]
) -> Iterator[Callable]:
    """Run jobs concurrently in separate sessions and yield a function that blocks on a job's result by key.

    On small tables, single-threaded query planning dominates the runtime, so several jobs can run at once.
    """
    with ThreadPoolExecutor(4) as pool:
        futures = {
            key: pool.submit(lambda job: job(spark.newSession()).toArrow(), job)
            for key, job in runs.items()
        }
        try:
            yield lambda *key: futures[key].result()
        finally:
            pool.shutdown(cancel_futures=True)
