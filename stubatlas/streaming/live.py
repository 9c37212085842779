"""Run streaming queries and read the tables they maintain."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stubatlas.frames import empty_like
from stubatlas.sources.keyed_table import KeyedTable
from stubatlas.sources.tables import Output, table_location

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Keep state on local disk instead of the heap, use one store per join, and checkpoint only each batch's changelog.
_ROCKSDB_SETTINGS = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Prevents queries that start concurrently from unsetting each other's session config.
_QUERY_START_LOCK = Lock()


@contextmanager
def _apply_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session config keys. A query copies the config when it starts."""
    # AQE cannot resize stateful partitions, so default their number to the cluster's parallelism.
    defaults = {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
    if spark.conf.get(_STATE_PROVIDER, None) is None:
        defaults |= _ROCKSDB_SETTINGS
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@dataclass(frozen=True)
class LiveTable:
    """Checkpointed stream writers and a reader for the table they maintain."""

    spark: SparkSession
    writers: list[DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> list[StreamingQuery]:
        """Start the queries from their checkpoints with the given trigger, e.g. ``processingTime="1 minute"``."""
        with _QUERY_START_LOCK, _apply_state_store_defaults(self.spark):
            return [writer.trigger(**trigger).start() for writer in self.writers]

    def catch_up(self) -> None:
        """Start the queries, process all available data, and stop."""
        queries = self.start(availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def _create_checkpointed_writer(
    stream_df: DataFrame, output: Output, name: str
) -> DataStreamWriter:
    return stream_df.writeStream.option(
        "checkpointLocation", output.location(f"positions/{name}")
    )


def append_to(stream_df: DataFrame, output: Output, name: str) -> LiveTable:
    """Append a stream to a Parquet table. The file sink's metadata log hides files from uncommitted batches."""
    location = table_location(output.folder, name)
    writer = (
        _create_checkpointed_writer(stream_df, output, name)
        .format("parquet")
        .option("path", location)
    )
    return LiveTable(
        output.spark,
        [writer],
        lambda: output.spark.read.schema(stream_df.schema).parquet(location),
    )


def upsert_into(
    stream_df: DataFrame,
    output: Output,
    name: str,
    table: KeyedTable,
    compute_changes: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Upsert each micro-batch into a keyed table. Batches replayed after a restart are deduplicated by batch ID."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(f"batch{batch_id}"):
            # Stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(f"batch{batch_id}", compute_changes(batch_df))

    return (
        _create_checkpointed_writer(stream_df, output, name)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )


def upsert_aggregate(
    aggregate: DataFrame, keys: list[str], output: Output, name: str
) -> LiveTable:
    """Upsert a streaming aggregate into a keyed table, writing only the groups updated in each micro-batch."""
    table = KeyedTable(output.spark, output.location(name), keys)
    table.create(lambda: empty_like(aggregate))
    return LiveTable(
        output.spark, [upsert_into(aggregate, output, name, table)], table.read
    )
