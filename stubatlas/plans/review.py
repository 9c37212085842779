"""Final review jobs that report code changes, broken imports and library completion status."""

from pyspark.sql import DataFrame, SparkSession

from stubatlas.operators import review
from stubatlas.operators.attempts import summarize_attempted_files
from stubatlas.operators.runs import suite_evaluation
from stubatlas.plans.corpus import Corpus
from stubatlas.settings import Exclusions
from stubatlas.sources.tables import Output, read_table, read_tables


def evaluate_workspaces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Write each planned library's completion status, based on its edited files and latest suite run.

    The ``planned_files`` table records each file's state and whether an attempt reported it as complete.
    """
    corpus = Corpus.read(spark, data_dir, exclusions)
    output = Output(spark, output_dir)
    attempts, edits, runs = read_tables(
        spark, data_dir, "fill_attempts", "file_edits", "test_runs"
    )
    states = review.compute_planned_file_states(
        corpus.stub_files(), edits, summarize_attempted_files(attempts)
    )
    states = output.write("planned_files", states)
    return output.write(
        "evaluation",
        review.evaluate_acceptance(
            states, suite_evaluation(corpus.libraries, runs), edits
        ),
    )


def function_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each edit's function-level changes, flagging where the coding assistant modified implemented code."""
    return review.find_function_changes(
        *read_tables(spark, data_dir, "source_files", "file_edits")
    )


def broken_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find imports of missing modules or names in the edited corpus, flagging the newly broken ones."""
    snapshot = Corpus.read(spark, data_dir).facts(*review.IMPORT_CHECK_PARTS)
    return review.find_broken_imports(
        snapshot, read_table(spark, data_dir, "file_edits")
    )
