"""Jobs that plan stub implementation work."""

from pyspark.sql import DataFrame, SparkSession

from stubatlas.functions import definitions
from stubatlas.keys import FILE_KEY
from stubatlas.operators import planning
from stubatlas.operators.attempts import summarize_attempted_files
from stubatlas.plans.corpus import Corpus
from stubatlas.settings import TASK_TEMPLATE, Exclusions
from stubatlas.sources.tables import Output, read_table


def work_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exclusions: Exclusions = Exclusions(),
    template: str = TASK_TEMPLATE,
) -> DataFrame:
    """Write the work plan: every stub file with its stubs, dependencies and task prompt, in dependency order."""
    plan = planning.work_plan(
        Corpus.read(spark, data_dir, exclusions).files_to_plan(), template
    )
    return Output(spark, output_dir).write("work_plan", plan)


def resume_work_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exclusions: Exclusions = Exclusions(),
    template: str = TASK_TEMPLATE,
) -> DataFrame:
    """Write the remaining steps and their blockers, reusing any existing plan in the output directory."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    output = Output(spark, output_dir)
    plan = output.write_once(
        "work_plan", lambda: planning.work_plan(corpus.files_to_plan(), template)
    )
    attempted_files = summarize_attempted_files(
        read_table(spark, data_dir, "fill_attempts")
    )
    return output.write(
        "remaining_steps", planning.get_remaining_steps(plan, attempted_files)
    )


def work_items(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Build one work item per unimplemented function, with its library and the stub files its file depends on."""
    return planning.build_work_items(
        Corpus.read(spark, data_dir, exclusions).files_to_plan()
    )


def ordered_stub_files(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return stub files in plan order, flagging those whose dependencies were dropped to break a cycle."""
    files = Corpus.read(spark, data_dir, exclusions).files_to_plan()
    return planning.order_stub_files(files).select(
        *FILE_KEY, "level", "step", "cycle_broken"
    )


def number_steps(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return each stub file's step number and the total number of steps in its plan."""
    files = Corpus.read(spark, data_dir, exclusions).files_to_plan()
    return planning.order_stub_files(files).select(*FILE_KEY, "step", "n_steps")


def task_text(
    spark: SparkSession,
    data_dir: str,
    *,
    exclusions: Exclusions = Exclusions(),
    template: str = TASK_TEMPLATE,
) -> DataFrame:
    """Render the task prompt for each stub file without ordering the files."""
    files = Corpus.read(spark, data_dir, exclusions).stub_files()
    return files.select(
        *FILE_KEY,
        definitions.task_text("rel_path", "stubs", template).alias("task_text"),
    )


def plan_waves(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Group the plan into waves of files that can be implemented in parallel."""
    return planning.compute_waves(
        Corpus.read(spark, data_dir, exclusions).files_to_plan()
    )


def plan_critical_path(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Compute each stub file's earliest finish time and the plan's critical path, at one time unit per stub."""
    return planning.plan_critical_path(
        Corpus.read(spark, data_dir, exclusions).files_to_plan()
    )
