"""End-to-end analysis pipeline: reads sources and writes catalogs, rewritten sources and a work plan.

Every stage writes a table. When rerun with the same output directory, input and arguments, a job skips its completed
stages. If the input or arguments have changed, it starts over and overwrites every table.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    least,
    size,
    struct,
    when,
    zeroifnull,
)

from stubatlas.frames import fingerprint
from stubatlas.functions.paths import has_segment
from stubatlas.keys import FILE_KEY, LIBRARY_KEY
from stubatlas.operators import planning, rewriting, stubs, suites
from stubatlas.operators.discovery import library_dirs
from stubatlas.operators.exclusions import apply_workspace_rules, apply_exclusions
from stubatlas.operators.facts import file_errors, parse_sources, summarize_facts
from stubatlas.operators.ingestion import deduplicate_files
from stubatlas.operators.progress import count_per_root
from stubatlas.plans.corpus import NAME_PARTS, PLANNING_PARTS, Corpus
from stubatlas.plans.ingestion import list_folders, unpack
from stubatlas.settings import (
    TASK_TEMPLATE,
    Exclusions,
    ImportLine,
    RiskRule,
    ScanScope,
)
from stubatlas.sources.storage import materialize
from stubatlas.sources.tables import Output, Stage, read_table, read_tables


class _AnalysisTables(NamedTuple):
    libraries: DataFrame
    test_report: DataFrame
    stub_report: DataFrame
    rewrites: DataFrame
    plan: DataFrame


@dataclass(frozen=True)
class _Analysis:
    test_exclusions: Exclusions
    stub_exclusions: Exclusions
    rule: RiskRule
    line: ImportLine
    template: str

    def run(
        self,
        corpus: Corpus,
        run_stage: Stage,
        has_repeats: bool = False,
        may_be_planned: Callable[[DataFrame], DataFrame] = lambda files: files,
    ) -> _AnalysisTables:
        in_test_scope, in_stub_scope = (
            ~has_segment("library_path", exclusions.library_dirs)
            for exclusions in (self.test_exclusions, self.stub_exclusions)
        )
        libraries = run_stage(
            "libraries",
            lambda: library_dirs(corpus.files).filter(in_test_scope | in_stub_scope),
        )

        def parse_facts() -> DataFrame:
            parsed = corpus.facts(
                suites.TEST_PART, *NAME_PARTS, keep=[*FILE_KEY, "read_error"]
            )
            return parsed.distinct() if has_repeats else parsed

        facts = run_stage("facts", parse_facts)
        tests = suites.collect_tests(
            suites.named_like_tests(facts, self.test_exclusions),
            libraries.filter(in_test_scope),
        )
        get_test_files = cache(lambda: suites.with_report_offsets(tests))
        test_report = run_stage(
            "test_report", lambda: suites.number_tests(get_test_files())
        )
        run_stage("test_catalog", lambda: suites.nest_tests(get_test_files()))

        def find_stub_files() -> DataFrame:
            modules = summarize_facts(
                rewriting.mark_risky(
                    apply_exclusions(facts, self.stub_exclusions), self.rule
                )
            )
            stub_modules = may_be_planned(
                modules.filter(size("stubs") > 0).drop("read_error")
            )
            return stubs.stub_files(stub_modules, libraries.filter(in_stub_scope))

        get_stub_files = cache(lambda: materialize(find_stub_files()))
        stub_report = run_stage(
            "stub_report",
            lambda: stubs.stub_report(
                stubs.stubs_by_library(
                    get_stub_files(), libraries.filter(in_stub_scope)
                )
            ),
        )
        run_stage(
            "stub_catalog",
            lambda: stubs.build_stub_catalog(stubs.report_to_rows(stub_report)),
        )

        def localize_imports() -> DataFrame:
            risky_files = get_stub_files().filter("is_risky").select(*FILE_KEY)
            return rewriting.localize_import(
                corpus.sources.join(risky_files, FILE_KEY, "left_semi"), self.line
            )

        rewrites = run_stage("rewrites", localize_imports)
        files = deduplicate_files(corpus.files) if has_repeats else corpus.files
        run_stage(
            "rewritten/source_files",
            lambda: rewriting.build_rewritten_corpus(files, rewrites),
        )
        plan = run_stage(
            "work_plan",
            lambda: planning.work_plan(
                _refresh_rewritten_stub_files(get_stub_files(), rewrites), self.template
            ),
        )
        run_stage("file_errors", lambda: file_errors(facts, rewrites))
        return _AnalysisTables(libraries, test_report, stub_report, rewrites, plan)


def _refresh_rewritten_stub_files(
    stub_files: DataFrame, rewrites: DataFrame
) -> DataFrame:
    """Materialize the stub files with updated stubs and dependency names, reparsing only the rewritten files."""
    new_sources = rewrites.filter(isnotnull("new_content")).select(
        *FILE_KEY, col("new_content").alias("content")
    )
    reparsed = summarize_facts(parse_sources(new_sources, *PLANNING_PARTS)).select(
        *FILE_KEY, struct("stubs", "names").alias("new")
    )
    updated_columns = {
        name: coalesce(f"new.{name}", name) for name in ("stubs", "names")
    }
    return materialize(
        stub_files.join(reparsed, FILE_KEY, "left")
        .withColumns(updated_columns)
        .drop("new")
    )


def _summarize_root_outcomes(
    roots: DataFrame, files: DataFrame, tables: _AnalysisTables
) -> DataFrame:
    counts = count_per_root(
        roots,
        n_files=files.filter(~col("is_dir")),
        n_libraries=tables.libraries,
        n_tests=tables.test_report,
        n_stub_files=tables.stub_report,
        n_rewritten=tables.rewrites.filter(col("rewrite_status") == "rewritten"),
        n_steps=tables.plan,
        n_levels=tables.plan.select("root_id", "level").distinct(),
    )
    return counts.withColumn(
        "outcome", when(col("n_libraries") == 0, "no_libraries").otherwise("planned")
    )


def analyze_workspaces(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_exclusions: Exclusions = Exclusions(),
    stub_exclusions: Exclusions = Exclusions(),
    rule: RiskRule = RiskRule(),
    line: ImportLine = ImportLine(),
    template: str = TASK_TEMPLATE,
) -> DataFrame:
    """Unpack the uploaded workspaces, run the full analysis and return summary counts per workspace."""
    entries = read_table(spark, data_dir, "tree_entries")
    output = Output(spark, output_dir)
    analysis = _Analysis(test_exclusions, stub_exclusions, rule, line, template)
    run_stage = output.stages(output.signature([entries], analysis))
    files = run_stage("source_files", lambda: unpack(entries, output).texts())
    tables = analysis.run(Corpus(files), run_stage)
    return run_stage(
        "summary", lambda: _summarize_root_outcomes(entries, files, tables)
    )


def analyze_folders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_exclusions: Exclusions = Exclusions(),
    stub_exclusions: Exclusions = Exclusions(),
    rule: RiskRule = RiskRule(),
    line: ImportLine = ImportLine(),
    template: str = TASK_TEMPLATE,
    scope: ScanScope = ScanScope(),
) -> DataFrame:
    """Run the full analysis on existing folders. ``data_dir`` holds one folder per workspace instead of tables."""
    output = Output(spark, output_dir)
    analysis = _Analysis(test_exclusions, stub_exclusions, rule, line, template)
    listing = list_folders(data_dir, output, scope)
    run_stage = output.stages(
        output.signature(
            [], fingerprint(listing.rows, "entry", "n_bytes", "modified_at"), analysis
        )
    )
    files = run_stage("source_files", listing.texts)
    tables = analysis.run(Corpus(files), run_stage)
    return run_stage("summary", lambda: _summarize_root_outcomes(files, files, tables))


def analyze_with_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    test_exclusions: Exclusions = Exclusions(),
    stub_exclusions: Exclusions = Exclusions(names=(), dirs=(), globs=()),
    rule: RiskRule = RiskRule(),
    line: ImportLine = ImportLine(),
    template: str = TASK_TEMPLATE,
) -> DataFrame:
    """Analyze a stored corpus, applying each workspace's exclusion rules to its work plan but not to its tests.

    ``stub_exclusions`` apply to all workspaces in addition to their ``exclusion_rules``. Returns one row per test
    file or stub file, with its outermost library, its test count and, for stub files, its position in the plan.
    """
    corpus = Corpus.read(spark, data_dir)
    output = Output(spark, output_dir)
    output.subfolder("rewritten").apart_from(data_dir)
    rule_tables = read_tables(spark, data_dir, "workspaces", "exclusion_rules")
    analysis = _Analysis(test_exclusions, stub_exclusions, rule, line, template)
    run_stage = output.stages(output.signature([corpus.files, *rule_tables], analysis))
    tables = analysis.run(
        corpus,
        run_stage,
        has_repeats=True,
        may_be_planned=lambda files: apply_workspace_rules(files, *rule_tables),
    )

    # A file has the same tests in every enclosing library, and the outermost library's path sorts first.
    test_counts = planning.with_path(
        tables.test_report.groupBy(*LIBRARY_KEY, "rel_path").count()
    )
    test_files = test_counts.groupBy(*FILE_KEY).agg(
        F.min("library_path").alias("tested_in"), F.min("count").alias("n_tests")
    )
    planned_files = rewriting.with_rewrite_status(
        planning.with_path(tables.plan), tables.rewrites
    )
    files = planned_files.join(test_files, FILE_KEY, "full").select(
        *FILE_KEY,
        least("library_path", "tested_in").alias("library_path"),
        zeroifnull("n_tests").alias("n_tests"),
        "functions",
        "rewrite_status",
        "step",
        "level",
    )
    return run_stage("analyzed_files", lambda: files)
