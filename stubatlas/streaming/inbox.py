"""Stream Parquet logs from landing directories (inboxes), and replay stored logs into them."""

from pyspark.sql import DataFrame, SparkSession

from stubatlas.sources import storage
from stubatlas.sources.logs import compute_log_extent
from stubatlas.sources.tables import SCHEMAS, Output, read_table
from stubatlas.streaming.live import LiveTable


def read_inbox(
    spark: SparkSession, folder: str, name: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream Parquet files recursively from ``folder``, using the schema of the table ``name``.

    Any backlog is processed in micro-batches of about ``batch_bytes``.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet(folder)


class Replay:
    """A stored log, partitioned by arrival time into batches that can be delivered to an inbox one at a time."""

    def __init__(self, output: Output, data_dir: str, name: str, n_batches: int):
        self.spark = output.spark
        self.n_batches = n_batches
        log = read_table(self.spark, data_dir, name)
        extent = compute_log_extent(log, log.columns[0])
        self._waiting = output.location(
            f"replay/{name}/{extent.fingerprint}of{n_batches}"
        )
        if not storage.is_complete(self.spark, self._waiting):
            batches = log.withColumn("batch", extent.batch_number(n_batches))
            storage.create_writer_with_success_marker(batches, "overwrite").partitionBy(
                "batch"
            ).parquet(self._waiting)
        inbox_dir = output.location(f"inbox/{name}")
        storage.make_folder(self.spark, inbox_dir)
        self._delivered = f"{inbox_dir}/{extent.fingerprint}of{n_batches}"
        self.stream = read_inbox(self.spark, inbox_dir, name)

    def deliver(self, batch_id: int) -> None:
        """Move a batch into the inbox, unless it is empty or an earlier run delivered it."""
        if storage.exists(self.spark, f"{self._waiting}/batch={batch_id}"):
            storage.move_folder(
                self.spark,
                f"{self._waiting}/batch={batch_id}",
                f"{self._delivered}/{batch_id}",
            )


def replay_logs(table: LiveTable, *replays: Replay) -> DataFrame:
    """Replay the logs batch by batch, and return the final table.

    Like a scheduled job, the queries stop after each batch and restart from their checkpoints for the next.
    """
    for batch_id in range(max(replay.n_batches for replay in replays)):
        for replay in replays:
            replay.deliver(batch_id)
        table.catch_up()
    return table.read()
