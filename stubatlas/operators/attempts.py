"""Evaluate the coding assistant's attempts by exit code, within the two-attempt limit, and by the resulting file."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from stubatlas.functions.definitions import get_stub_names
from stubatlas.functions.run_output import succeeded
from stubatlas.keys import ASSIGNMENT_KEY, FILE_KEY
from stubatlas.operators.facts import parse_sources
from stubatlas.operators.planning import with_path

# Each file gets one initial attempt and one retry per launch.
MAX_ATTEMPTS = 2
# Columns required by the retry policy; the first two define the attempt order.
ATTEMPT_COLUMNS = ["started_at", "attempt_id", "exit_code"]


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.select(*ASSIGNMENT_KEY, *ATTEMPT_COLUMNS).distinct()


def compute_assignment_outcomes(attempts: DataFrame) -> DataFrame:
    """Return ``first_attempts``, the ``last`` counted attempt, attempts_used and outcome per launch and file.

    The result depends only on ``first_attempts``, so incremental updates can use them instead of the full history.
    """
    # Filtering on the row number lets Spark drop a file's excess attempts before the shuffle.
    row_number = F.row_number().over(
        Window.partitionBy(*ASSIGNMENT_KEY).orderBy("started_at", "attempt_id")
    )
    ranked = (
        distinct_attempts(attempts)
        .withColumn("number", row_number)
        .filter(col("number") <= MAX_ATTEMPTS)
    )
    first_success = F.min(when(succeeded("exit_code"), col("number")))
    failure_outcome = when(F.max("number") < MAX_ATTEMPTS, "retry").otherwise("failed")
    outcome = when(first_success.isNotNull(), "done").otherwise(failure_outcome)
    outcomes = ranked.groupBy(*ASSIGNMENT_KEY).agg(
        sort_array(collect_list(struct(*ATTEMPT_COLUMNS))).alias("first_attempts"),
        coalesce(first_success, F.max("number")).alias("attempts_used"),
        outcome.alias("outcome"),
    )
    return outcomes.withColumn(
        "last", element_at("first_attempts", col("attempts_used"))
    )


def attempt_outcomes(attempts: DataFrame) -> DataFrame:
    """Return the outcome (done, failed or retry) and the number of excess attempts per launch and file."""
    totals = distinct_attempts(attempts).groupBy(*ASSIGNMENT_KEY).count()
    return (
        compute_assignment_outcomes(attempts)
        .join(totals, ASSIGNMENT_KEY)
        .select(
            *ASSIGNMENT_KEY,
            "outcome",
            "attempts_used",
            col("last.attempt_id").alias("last_attempt_id"),
            (col("count") - col("attempts_used")).alias("extra_attempts"),
        )
    )


def summarize_attempted_files(attempts: DataFrame) -> DataFrame:
    """Summarize each attempted file across launches: whether any finished it, and how many attempts failed."""
    done = compute_assignment_outcomes(attempts).filter(col("outcome") == "done")
    failed = distinct_attempts(attempts).filter(~succeeded("exit_code"))
    flagged = with_path(done).select(*FILE_KEY, lit(True).alias("is_done"))
    flagged = flagged.unionByName(
        with_path(failed).select(*FILE_KEY, lit(False).alias("is_done"))
    )
    return flagged.groupBy(*FILE_KEY).agg(
        bool_or("is_done").alias("is_finished"),
        count_if(~col("is_done")).alias("failed_attempts"),
    )


def audit_attempts(attempts: DataFrame, edits: DataFrame) -> DataFrame:
    """Classify each attempt that exited with 0 by its latest edit to the file (complete, stubs_left, deleted, etc.)."""
    attempt_key = ["attempt_id", *FILE_KEY]
    successful = (
        with_path(attempts.filter(succeeded("exit_code")))
        .select(*attempt_key)
        .distinct()
    )
    passthrough_cols = [*attempt_key, "edited_at", "edit_id", "is_delete"]
    facts = parse_sources(
        edits.filter(isnotnull("attempt_id")), "functions", keep=passthrough_cols
    )
    stubs_left = when(
        ~col("is_delete") & (col("status") == "ok"), get_stub_names("functions")
    )
    finding = (
        when(col("is_delete"), "deleted")
        .when(col("status") == "read_error", "unreadable")
        .when(col("status") != "ok", "unparsable")
        .when(size("stubs_left") > 0, "stubs_left")
        .otherwise("complete")
    )
    latest_edits = (
        facts.withColumn("stubs_left", stubs_left)
        .groupBy(*attempt_key)
        .agg(
            F.max(
                struct("edited_at", "edit_id", finding.alias("finding"), "stubs_left")
            ).alias("edit")
        )
    )
    audited = successful.join(latest_edits, attempt_key, "left").select(
        *attempt_key, "edit.edit_id", "edit.finding", "edit.stubs_left"
    )
    return audited.fillna({"finding": "no_edit"})
