"""Build a dependency-ordered work plan for stub files, and views derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, explode, size

from stubatlas.functions.definitions import task_text
from stubatlas.functions.paths import join_path
from stubatlas.graph.breaking import (
    find_cycle_break_nodes,
    drop_break_node_dependencies,
)
from stubatlas.graph.model import Graph, add_dep_prefix, with_dependency_lists
from stubatlas.graph.ordering import (
    compute_critical_path,
    compute_levels,
    build_order_report,
)
from stubatlas.keys import DEPENDENCY_KEY, FILE_KEY, ROOT_KEY
from stubatlas.operators.dependencies import dependency_edges
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.windows import (
    sum_after,
    sum_before,
    with_row_number,
    with_running_aggregates,
)
from stubatlas.settings import TASK_TEMPLATE
from stubatlas.sources.storage import materialize


def stub_graph(stub_files: DataFrame) -> Graph:
    """Build the dependency graph of materialized stub files, excluding dependencies through finished files."""
    return Graph.of(stub_files, dependency_edges(stub_files))


def _build_acyclic_stub_graph(stub_files: DataFrame) -> Graph:
    graph = stub_graph(stub_files)
    return drop_break_node_dependencies(
        graph, materialize(find_cycle_break_nodes(graph))
    )


def order_stub_files(stub_files: DataFrame) -> DataFrame:
    """Add level, step, n_steps (per root), dependencies and cycle_broken to materialized stub files."""
    order = build_order_report(stub_graph(stub_files)).withColumnsRenamed(
        {"position": "step", "n_nodes": "n_steps"}
    )
    return stub_files.join(order, FILE_KEY)


def work_plan(stub_files: DataFrame, template: str = TASK_TEMPLATE) -> DataFrame:
    """Return materialized stub files as numbered steps, dependencies first, each with a task description."""
    return order_stub_files(stub_files).select(
        "root_id",
        "step",
        "n_steps",
        "level",
        "library_path",
        "rel_path",
        col("stubs").alias("functions"),
        "dependencies",
        task_text("rel_path", "stubs", template).alias("task_text"),
    )


def with_path(df: DataFrame) -> DataFrame:
    """Add the root-relative ``path``, built from library_path and rel_path."""
    return df.withColumn("path", join_path("library_path", "rel_path"))


def build_work_items(stub_files: DataFrame) -> DataFrame:
    """Explode materialized stub files into one row per stub name, with the stub files each file depends on."""
    files = with_dependency_lists(stub_files, dependency_edges(stub_files))
    return files.select(
        *FILE_KEY, explode("stubs").alias("function"), "library_path", "dependencies"
    )


def compute_waves(stub_files: DataFrame) -> DataFrame:
    """Summarize the plan by root and level. Steps are ordered by level, so cumulative file counts give the step ranges."""
    graph = _build_acyclic_stub_graph(stub_files)
    waves = (
        stub_files.join(compute_levels(graph), FILE_KEY)
        .groupBy("root_id", "level")
        .agg(
            count("*").alias("n_files"),
            F.sum(size("stubs")).alias("n_stubs"),
            count_distinct("library_path").alias("n_libraries"),
        )
    )
    n_files = col("n_files")
    n_stubs = col("n_stubs")
    running_sums = {
        "files_before": sum_before(n_files),
        "stubs_before": sum_before(n_stubs),
        "stubs_after": sum_after(n_stubs),
    }
    cumulative_stubs = col("stubs_before") + n_stubs
    return with_running_aggregates(
        waves, ROOT_KEY, ["level"], graph.fits, **running_sums
    ).select(
        *waves.columns,
        (col("files_before") + 1).alias("first_step"),
        (col("files_before") + n_files).alias("last_step"),
        (cumulative_stubs / (cumulative_stubs + col("stubs_after"))).alias(
            "share_done_after"
        ),
    )


def plan_critical_path(stub_files: DataFrame) -> DataFrame:
    """Compute the earliest finish and slack of each materialized stub file, using its stub name count as effort."""
    efforts = stub_files.select(*FILE_KEY, size("stubs").cast("long").alias("effort"))
    return compute_critical_path(_build_acyclic_stub_graph(stub_files), efforts)


def get_remaining_steps(plan: DataFrame, attempted_files: DataFrame) -> DataFrame:
    """Return the unfinished steps of a materialized plan, renumbered, with the earlier steps that block them.

    ``attempted_files`` has one row per attempted file, with is_finished and failed_attempts.
    """
    steps = (
        with_path(plan)
        .join(attempted_files, FILE_KEY, "left")
        .fillna({"is_finished": False, "failed_attempts": 0})
    )
    steps = steps.filter(~col("is_finished")).select(
        *FILE_KEY, "step", "task_text", "failed_attempts", "dependencies"
    )
    remaining = with_row_number(steps, ROOT_KEY, ["step"], "resume_step")
    dependencies = remaining.select(
        *FILE_KEY, "step", explode("dependencies").alias("dep_path")
    )
    pending_deps = lookup_join(
        dependencies,
        add_dep_prefix(remaining.select(*FILE_KEY, "step")),
        DEPENDENCY_KEY,
    )
    remaining = with_dependency_lists(
        remaining, pending_deps.filter(col("dep_step") < col("step")), "waiting_on"
    )
    return remaining.select(
        *FILE_KEY, "step", "resume_step", "task_text", "failed_attempts", "waiting_on"
    )


def compare_plans(new_plan: DataFrame, old_plan: DataFrame) -> DataFrame:
    """Return each file in the new plan with its step and level from the old plan, if any."""
    old_steps = with_path(old_plan).select(
        *FILE_KEY, col("step").alias("old_step"), col("level").alias("old_level")
    )
    return (
        with_path(new_plan)
        .select(*FILE_KEY, "step", "level", "functions")
        .join(old_steps, FILE_KEY, "left")
    )
