"""Shared loading and parsing steps for jobs that process source files."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stubatlas.frames import fingerprint_input_files
from stubatlas.functions.definitions import STUB_EXCEPTION
from stubatlas.functions.text import may_contain_identifier
from stubatlas.graph.model import Graph
from stubatlas.keys import FILE_KEY
from stubatlas.operators import dependencies, discovery, stubs, suites
from stubatlas.operators.exclusions import apply_exclusions
from stubatlas.operators.facts import parse_sources, select_parts, summarize_facts
from stubatlas.settings import Exclusions
from stubatlas.sources import storage
from stubatlas.sources.storage import materialize
from stubatlas.sources.tables import read_table, table_location

# NAME_PARTS provides a file's dependency names; PLANNING_PARTS also provides its stubs and tests.
NAME_PARTS = ("imports", "refs")
PLANNING_PARTS = ("functions", *NAME_PARTS)
_PARSED_FOLDER = "parsed_files"


def get_parsed_table_name(files: DataFrame) -> str:
    """Return the parsed table name, keyed by a fingerprint of the input Parquet files to prevent stale reads."""
    return f"{_PARSED_FOLDER}/{fingerprint_input_files(files)}"


class AnnotatedGraph(NamedTuple):
    graph: Graph
    stub_files: DataFrame
    test_files: DataFrame


@dataclass(frozen=True)
class Corpus:
    """A ``source_files`` table with its exclusions and, if available, its persisted parse results."""

    files: DataFrame
    exclusions: Exclusions = Exclusions()
    parsed: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, exclusions: Exclusions = Exclusions()
    ) -> Self:
        files = read_table(spark, data_dir, "source_files")
        if storage.exists(spark, f"{data_dir}/{_PARSED_FOLDER}"):
            location = table_location(data_dir, get_parsed_table_name(files))
            if storage.is_complete(spark, location):
                return cls(files, exclusions, spark.read.parquet(location))
        return cls(files, exclusions)

    @cached_property
    def sources(self) -> DataFrame:
        """All ``.py`` files."""
        return discovery.filter_python_sources(self.files)

    @cached_property
    def libraries(self) -> DataFrame:
        return discovery.find_libraries(self.files, self.exclusions)

    def not_excluded(self, rows: DataFrame) -> DataFrame:
        return apply_exclusions(rows, self.exclusions)

    def named_like_tests(self, rows: DataFrame) -> DataFrame:
        return suites.named_like_tests(rows, self.exclusions)

    def owners(self) -> DataFrame:
        """Map each Python file in a library to its outermost containing library."""
        return discovery.join_owning_library(
            self.not_excluded(self.sources).select(*FILE_KEY), self.libraries
        )

    def facts(
        self,
        *parts: str,
        only: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        about: str | None = None,
        keep: list[str] = FILE_KEY,
    ) -> DataFrame:
        """Return facts for the ``.py`` files that pass the path filter ``only``. Duplicate rows may remain.

        Uses the persisted parse results if available. Otherwise the files are parsed on demand, and ``about`` can
        specify an identifier to prefilter on, so that files without it are skipped.
        """
        if self.parsed is not None:
            return select_parts(only(self.parsed), *parts, keep=keep)
        candidates = only(self.sources)
        candidates = (
            candidates.filter(may_contain_identifier(col("content"), about))
            if about
            else candidates
        )
        return parse_sources(candidates, *parts, keep=keep, scan=self.sources)

    def collected_tests(self) -> DataFrame:
        return suites.collect_tests(
            self.facts(suites.TEST_PART, only=self.named_like_tests), self.libraries
        )

    def stubs_by_library(self) -> DataFrame:
        return stubs.stubs_by_library(
            self._stub_candidates("functions"), self.libraries
        )

    def stub_files(self) -> DataFrame:
        return stubs.stub_files(self._stub_candidates("functions"), self.libraries)

    def files_to_plan(self) -> DataFrame:
        """Return stub files with their dependency names, materialized because planning reads them repeatedly."""
        return materialize(
            stubs.stub_files(self._stub_candidates(*PLANNING_PARTS), self.libraries)
        )

    def edges(self) -> DataFrame:
        """Return the dependency edges between all ``.py`` files."""
        return dependencies.dependency_edges(
            summarize_facts(self.facts(*NAME_PARTS)), self.sources
        ).distinct()

    def graph(self) -> Graph:
        return Graph.of(self.sources.select(*FILE_KEY).distinct(), self.edges())

    def annotated_graph(self) -> AnnotatedGraph:
        """Build the graph of all ``.py`` files and identify its stub and test files from a single parse."""
        modules = materialize(summarize_facts(self.facts(*PLANNING_PARTS)).distinct())
        return AnnotatedGraph(
            Graph.of(modules, dependencies.dependency_edges(modules)),
            stubs.stub_files(self.not_excluded(modules), self.libraries),
            suites.get_cataloged_files(self.named_like_tests(modules), self.libraries),
        )

    def _stub_candidates(self, *parts: str) -> DataFrame:
        return summarize_facts(
            self.facts(*parts, only=self.not_excluded, about=STUB_EXCEPTION)
        )
