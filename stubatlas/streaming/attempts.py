"""Live tables over a stream of the coding assistant's attempts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    isnotnull,
    timestamp_micros,
    unix_micros,
)

from stubatlas.frames import empty_like
from stubatlas.functions.instants import MICROS_PER_HOUR, truncate_to_utc_hour
from stubatlas.functions.run_output import succeeded
from stubatlas.keys import ASSIGNMENT_KEY, LIBRARY_KEY
from stubatlas.operators.attempts import ATTEMPT_COLUMNS, compute_assignment_outcomes
from stubatlas.operators.runs import filter_suite_runs
from stubatlas.sources.keyed_table import KeyedTable
from stubatlas.sources.tables import Output
from stubatlas.streaming.live import LiveTable, append_to, upsert_into


def retry_queue(attempts: DataFrame, output: Output) -> LiveTable:
    """Maintain a table of the files that are due for a retry or have failed twice.

    The table doubles as the state: each row stores its earliest attempts, and a completed file is kept as a
    tombstone, because a late-arriving earlier attempt can requeue it.
    """
    table = KeyedTable(output.spark, output.location("retry_queue"), ASSIGNMENT_KEY)
    incoming = attempts.select(*ASSIGNMENT_KEY, *ATTEMPT_COLUMNS)

    def build_queue_rows(attempt_history: DataFrame) -> DataFrame:
        return compute_assignment_outcomes(attempt_history).select(
            *ASSIGNMENT_KEY,
            col("outcome").alias("state"),
            col("last.attempt_id").alias("last_attempt_id"),
            col("last.exit_code").alias("last_exit_code"),
            "first_attempts",
            (col("outcome") == "done").alias("is_delete"),
        )

    def compute_changes(batch_df: DataFrame) -> DataFrame:
        existing = table.read_with_deleted(
            among=batch_df.select(*ASSIGNMENT_KEY).distinct()
        )
        return build_queue_rows(
            batch_df.unionByName(
                existing.select(*ASSIGNMENT_KEY, inline("first_attempts"))
            )
        )

    table.create(lambda: build_queue_rows(empty_like(incoming)))
    writer = upsert_into(incoming, output, "retry_queue", table, compute_changes)
    return LiveTable(
        output.spark, [writer], lambda: table.read().drop("first_attempts")
    )


def attempt_checks(attempts: DataFrame, runs: DataFrame, output: Output) -> LiveTable:
    """Join each successful attempt to its library's suite runs starting within the next hour, and append the pairs.

    The UTC hour is part of the join key, and each attempt is exploded into the two hourly buckets its window overlaps.
    This reduces skew from busy libraries, and a new row is compared only with the state for its own hour.
    """
    deadline = timestamp_micros(unix_micros("ended_at") + MICROS_PER_HOUR)
    successful_attempts = (
        attempts.filter(succeeded("exit_code") & isnotnull("ended_at"))
        .select(
            "attempt_id",
            *LIBRARY_KEY,
            "rel_path",
            "ended_at",
            deadline.alias("deadline"),
        )
        .dropDuplicates(["attempt_id"])
        .withColumn(
            "hour",
            explode(
                array(
                    truncate_to_utc_hour("ended_at"), truncate_to_utc_hour("deadline")
                )
            ),
        )
    )
    suite_runs = (
        filter_suite_runs(runs)
        .select(
            "run_id", *LIBRARY_KEY, "started_at", succeeded("exit_code").alias("passed")
        )
        .dropDuplicates(["run_id"])
        .withColumn("hour", truncate_to_utc_hour("started_at"))
    )
    pairs = successful_attempts.join(suite_runs, [*LIBRARY_KEY, "hour"]).filter(
        col("started_at").between(col("ended_at"), col("deadline"))
    )
    return append_to(
        pairs.select("attempt_id", "run_id", *LIBRARY_KEY, "rel_path", "passed"),
        output,
        "attempt_checks",
    )
