"""Helpers for running Python functions in Spark tasks over Arrow record batches."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stubatlas.sources.storage import estimate_input_bytes

# Output rows can contain entire files, so batches are limited by size rather than row count.
_BYTES_PER_BATCH = 1024 * 1024
# Below this many on-disk bytes per core, a scan has too few row groups to keep every core busy.
_SMALL_SCAN_BYTES_PER_CORE = 128 * 1024 * 1024
# A scan is balanced if no task reads more than this multiple of the average row count per core.
_MAX_TASK_SKEW_RATIO = 1.5

RecordFunction = Callable[[Iterator[tuple]], Iterable[tuple]]


def _is_balanced(scan: DataFrame, n_cores: int) -> bool:
    """Return whether a scan's partitions distribute its rows evenly across all cores.

    A scan with fewer files than cores is treated as unbalanced without counting its rows.
    """
    if len(scan.inputFiles()) < n_cores:
        return False
    max_rows, total_rows = (
        scan.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"), F.sum("count"))
        .first()
    )
    return total_rows is None or max_rows <= _MAX_TASK_SKEW_RATIO * total_rows / n_cores


def rebalance_partitions(
    rows: DataFrame, dedup_keys: Sequence[str] = (), scan: DataFrame | None = None
) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A large scan is shuffled only to deduplicate on ``dedup_keys``. For a small scan, one shuffle does both.
    If the source ``scan`` of ``rows`` is given and is already balanced, it is treated as large.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_input_bytes(rows) < n_cores * _SMALL_SCAN_BYTES_PER_CORE
    n_tasks = (
        [n_cores]
        if is_small and (scan is None or not _is_balanced(scan, n_cores))
        else []
    )
    if dedup_keys:
        return rows.repartition(*n_tasks, *dedup_keys).dropDuplicates(list(dedup_keys))
    return rows.repartition(*n_tasks) if n_tasks else rows


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to Python values. Structs become tuples to match Spark's comparison semantics."""
    if pa.types.is_struct(column.type):
        return list(zip(*map(_to_python_values, column.flatten())))
    if pa.types.is_string(column.type) or (
        pa.types.is_integer(column.type) and not column.null_count
    ):
        return column.to_numpy(zero_copy_only=False).tolist()
    return column.to_pylist()


def _chunks(records: Iterable[tuple]) -> Iterator[list[tuple]]:
    chunk, n_bytes = [], 0
    for record in records:
        chunk.append(record)
        n_bytes += sum(map(sys.getsizeof, record))
        if n_bytes >= _BYTES_PER_BATCH:
            yield chunk
            chunk, n_bytes = [], 0
    if chunk:
        yield chunk


def map_partitions(
    rows: DataFrame, func: RecordFunction, added: str, kept: Sequence[str] = ()
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of tuples.

    Each output tuple must contain the passthrough columns ``kept``, then the columns in the DDL schema ``added``.
    """
    schema = StructType(
        [rows.schema[name] for name in kept] + StructType.fromDDL(added).fields
    ).toNullable()
    use_large_types = (
        rows.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes")
        == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*map(_to_python_values, batch.columns))
        )
        for chunk in _chunks(func(records)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def map_rows(
    rows: DataFrame, input_cols: list[str], func: Callable[..., tuple], added: str
) -> DataFrame:
    """Apply ``func`` to each row's ``input_cols``, replacing them with the columns in the DDL schema ``added``."""
    passthrough_cols = [name for name in rows.columns if name not in input_cols]
    n_passthrough = len(passthrough_cols)

    def process_records(records: Iterator[tuple]) -> Iterator[tuple]:
        return (
            record[:n_passthrough] + func(*record[n_passthrough:]) for record in records
        )

    return map_partitions(
        rows.select(*passthrough_cols, *input_cols),
        process_records,
        added,
        passthrough_cols,
    )


def map_groups(
    rows: DataFrame,
    keys: list[str],
    func: RecordFunction,
    added: str,
    order: Sequence[str] = (),
    n_tasks: int | None = None,
) -> DataFrame:
    """Stream each group's non-key columns through ``func``, returning ``keys`` and the columns in ``added``.

    Unlike ``applyInPandas``, this has no per-group overhead, which matters with millions of tiny workspaces.
    Each group is processed by a single task, so the caller must bound its size. Set ``n_tasks`` for small but
    compute-heavy inputs, which adaptive query execution would otherwise coalesce into too few partitions.
    """
    partitioning = [n_tasks, *keys] if n_tasks else keys
    return map_sorted_groups(
        rows.repartition(*partitioning).sortWithinPartitions(*keys, *order),
        keys,
        func,
        added,
    )


def map_sorted_groups(
    rows: DataFrame, keys: list[str], func: RecordFunction, added: str
) -> DataFrame:
    """Like ``map_groups``, for input already partitioned and sorted so that each group's rows are contiguous."""
    value_cols = [name for name in rows.columns if name not in keys]
    get_key = itemgetter(slice(len(keys)))
    get_values = itemgetter(slice(len(keys), None))

    def process_groups(records: Iterator[tuple]) -> Iterator[tuple]:
        return (
            key + result
            for key, group in groupby(records, get_key)
            for result in func(map(get_values, group))
        )

    return map_partitions(rows.select(*keys, *value_cols), process_groups, added, keys)
