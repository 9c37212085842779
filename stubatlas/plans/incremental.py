"""Jobs that incrementally update persisted tables from ``file_edits``.

The first run in an output directory initializes the tables from the snapshot. Every run, including the first, then
writes only the changes caused by the edits. Runs are restartable, and applying edits is idempotent. A different
snapshot rebuilds all tables; different arguments rebuild only the tables that depend on them.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, struct, when

from stubatlas.frames import fingerprint
from stubatlas.functions.paths import is_python_path
from stubatlas.keys import EDGE_KEY, FILE_KEY, LIBRARY_KEY, ROOT_KEY
from stubatlas.operators import planning, stubs
from stubatlas.operators.dependencies import dependency_edges
from stubatlas.operators.discovery import find_libraries, filter_python_sources
from stubatlas.operators.edits import (
    VERSION_ORDER,
    diff_by_key,
    edits_to_versions,
    latest_versions,
    snapshot_to_versions,
)
from stubatlas.operators.exclusions import apply_exclusions
from stubatlas.operators.facts import parse_sources, summarize_facts
from stubatlas.operators.ingestion import deduplicate_files
from stubatlas.plans.corpus import NAME_PARTS, PLANNING_PARTS
from stubatlas.scaling.skew import lookup_join
from stubatlas.settings import TASK_TEMPLATE, Exclusions
from stubatlas.sources.keyed_table import KeyedTable
from stubatlas.sources.logs import compute_log_extent
from stubatlas.sources.storage import materialize
from stubatlas.sources.tables import Output, read_tables


def merged_corpus(output: Output) -> KeyedTable:
    """Return the table that ``merge_file_edits`` maintains in the output directory."""
    return KeyedTable(
        output.spark, output.location("current_files"), FILE_KEY, VERSION_ORDER
    )


def merge_file_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_batches: int = 3,
) -> DataFrame:
    """Merge file inserts, updates and deletes into the persisted corpus, batched in arrival order."""
    files, edits = read_tables(spark, data_dir, "source_files", "file_edits")
    output = Output(spark, output_dir)
    corpus = merged_corpus(output)
    corpus.create(
        lambda: snapshot_to_versions(deduplicate_files(files)),
        output.signature([files]),
    )
    extent = compute_log_extent(edits, "edit_id")
    for batch in range(n_batches):
        batch_versions = edits_to_versions(
            edits.filter(extent.batch_number(n_batches) == batch)
        )
        corpus.upsert(
            f"{extent.fingerprint}-{batch}of{n_batches}",
            latest_versions(batch_versions),
        )
    return corpus.read().drop("edited_at")


@dataclass(frozen=True)
class _DerivedTable:
    """A persisted table derived, per workspace root, from persisted summaries of every path.

    A refresh parses only newly edited files, upserts their summaries and recomputes only the affected roots.
    Recomputing a whole root also captures effects on other files, such as a new library or a module name that now
    resolves to a different file.
    """

    output: Output
    name: str
    keys: list[str]
    parts: tuple[str, ...]
    is_worth_parsing: Column
    derive: Callable[[DataFrame], DataFrame]
    # Values that ``derive`` depends on in addition to the summaries.
    arguments: tuple = ()

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(self.output.spark, self.output.location(self.name), self.keys)

    @cached_property
    def summaries(self) -> KeyedTable:
        return KeyedTable(
            self.output.spark,
            self.output.location(f"{self.name}_summaries"),
            FILE_KEY,
            VERSION_ORDER,
        )

    def refresh(self, files: DataFrame, edits: DataFrame) -> None:
        snapshot = self.summaries.create(
            lambda: self._summarize(snapshot_to_versions(files)).distinct(),
            self.output.signature([files]),
        )
        signature = self.output.signature([], snapshot, self.arguments)
        self.table.create(
            lambda: self.derive(self.summaries.read_as_created()), signature
        )
        self.summaries.upsert(
            fingerprint(edits, "edit_id"), self._summarize(self._unapplied(edits))
        )
        # After an interrupted run, the table may lag the summaries by several batches.
        if pending := list(
            takewhile(
                lambda name: not self.table.has(name),
                reversed(self.summaries.change_names()),
            )
        ):
            self.table.upsert(
                pending[0],
                self._upserts(
                    self.summaries.read_changes(pending).select(*ROOT_KEY).distinct()
                ),
            )

    def edited_files(self) -> DataFrame:
        return (
            self.summaries.read_with_deleted()
            .filter(isnotnull("edit_id"))
            .select(*FILE_KEY)
        )

    def changes_since_snapshot(self) -> DataFrame:
        """Return the cumulative changes from all applied edits, as computed by ``diff_by_key``."""
        roots = materialize(self.edited_files().select(*ROOT_KEY).distinct())
        return diff_by_key(
            self.table.read_as_created(roots), self.table.read(roots), self.keys
        )

    def _unapplied(self, edits: DataFrame) -> DataFrame:
        """Return the latest version of each path if it is newer than the version in the summaries."""
        edited_summaries = self.summaries.read_with_deleted().filter(
            isnotnull("edit_id")
        )
        versions = edits_to_versions(edits)
        version_key = struct(*VERSION_ORDER)
        joined = lookup_join(
            versions,
            edited_summaries.select(*FILE_KEY, version_key.alias("applied")),
            FILE_KEY,
            "left",
        )
        return latest_versions(
            joined.filter(isnull("applied") | (version_key > col("applied"))).drop(
                "applied"
            )
        )

    def _summarize(self, versions: DataFrame) -> DataFrame:
        is_source = ~col("is_dir") & ~col("is_delete") & is_python_path("path")
        sources = versions.withColumn(
            "content", when(is_source & self.is_worth_parsing, col("content"))
        )
        return summarize_facts(
            parse_sources(
                sources,
                *self.parts,
                keep=[*FILE_KEY, "is_dir", "is_delete", *VERSION_ORDER],
            )
        )

    def _upserts(self, roots: DataFrame) -> DataFrame:
        existing_rows = self.table.read(roots)
        changes = diff_by_key(
            existing_rows,
            self.derive(materialize(self.summaries.read(roots))),
            self.keys,
        )
        return changes.select(
            *existing_rows.columns, (col("change") == "removed").alias("is_delete")
        )


def refresh_stub_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exclusions: Exclusions = Exclusions(),
) -> DataFrame:
    """Update the persisted stub report, parsing only edited files, and return the changes since the snapshot."""

    def build_report(summaries: DataFrame) -> DataFrame:
        modules = apply_exclusions(summaries, exclusions)
        libraries = find_libraries(summaries, exclusions)
        return stubs.stub_report(stubs.stubs_by_library(modules, libraries))

    output = Output(spark, output_dir)
    keys = [*LIBRARY_KEY, "rel_path"]
    parts = ("functions",)
    report_table = _DerivedTable(
        output,
        "current_stub_report",
        keys,
        parts,
        stubs.may_contain_stubs(),
        build_report,
        (exclusions,),
    )
    report_table.refresh(*read_tables(spark, data_dir, "source_files", "file_edits"))
    changes = report_table.changes_since_snapshot().withColumnRenamed(
        "functions", "new_functions"
    )
    return output.write(
        "stub_report_changes",
        changes.select(*keys, "change", "old_functions", "new_functions"),
    )


def refresh_dependency_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the persisted dependency graph, parsing only edited files, and return added and removed edges."""

    def build_edges(summaries: DataFrame) -> DataFrame:
        return dependency_edges(filter_python_sources(summaries))

    output = Output(spark, output_dir)
    edge_table = _DerivedTable(
        output, "current_edges", EDGE_KEY, NAME_PARTS, lit(True), build_edges
    )
    edge_table.refresh(*read_tables(spark, data_dir, "source_files", "file_edits"))
    edited_files = edge_table.edited_files().withColumn("importer_edited", lit(True))
    changes = (
        edge_table.changes_since_snapshot()
        .join(edited_files, FILE_KEY, "left")
        .fillna({"importer_edited": False})
    )
    return output.write("edge_changes", changes)


def replan_after_edits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exclusions: Exclusions = Exclusions(),
    template: str = TASK_TEMPLATE,
) -> DataFrame:
    """Recompute plans for edited workspaces only, and compare each file's position with the initial plan."""

    def build_plan(summaries: DataFrame) -> DataFrame:
        modules = apply_exclusions(summaries, exclusions).select(
            *FILE_KEY, "stubs", "names"
        )
        files = stubs.stub_files(modules, find_libraries(summaries, exclusions))
        return planning.work_plan(materialize(files), template)

    output = Output(spark, output_dir)
    keys = [*LIBRARY_KEY, "rel_path"]
    arguments = (exclusions, template)
    plan_table = _DerivedTable(
        output,
        "current_plan",
        keys,
        PLANNING_PARTS,
        stubs.may_contain_stubs(),
        build_plan,
        arguments,
    )
    plan_table.refresh(*read_tables(spark, data_dir, "source_files", "file_edits"))
    return planning.compare_plans(
        plan_table.table.read(), plan_table.table.read_as_created()
    )
