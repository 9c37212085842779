"""Jobs that catalog source facts, stubs and tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stubatlas.functions.definitions import STUB_EXCEPTION, TEST_PREFIX
from stubatlas.keys import FILE_KEY, LIBRARY_KEY, TEST_KEY
from stubatlas.operators import discovery, progress, stubs, suites
from stubatlas.operators.facts import parse_sources, select_parts
from stubatlas.plans.corpus import Corpus, get_parsed_table_name
from stubatlas.settings import Exclusions
from stubatlas.sources.tables import Output, read_table
from stubatlas.syntax.outline import ALL_PARTS


def source_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the corpus once and write each file's functions, classes, imports and name references.

    The table is written under ``parsed_files`` and contains everything jobs need from the source text. If the output
    directory is the data directory, analysis jobs reuse the table instead of reparsing until the corpus changes.
    """
    corpus = Corpus.read(spark, data_dir)
    parsed = Output(spark, output_dir).write_once(
        get_parsed_table_name(corpus.files),
        lambda: parse_sources(
            corpus.sources, *ALL_PARTS, keep=[*FILE_KEY, "read_error"], distinct=True
        ),
    )
    return select_parts(parsed, "functions", "classes", "imports", "refs").drop("error")


def parse_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``source_facts`` output and count files by workspace and parse status."""
    return (
        source_facts(spark, data_dir, output_dir)
        .groupBy("root_id", "status")
        .agg(count("*").alias("n_files"))
    )


def stub_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stub function with its line number and class. No path exclusions are applied."""
    return stubs.stub_functions(
        Corpus.read(spark, data_dir).facts("functions+owner", about=STUB_EXCEPTION)
    )


def placeholder_functions(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Find library functions that appear unimplemented but do not match the stub rule."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    placeholders = stubs.placeholder_functions(
        corpus.facts("functions+raised_names+has_empty_body", only=corpus.not_excluded)
    )
    return discovery.filter_in_any_library(placeholders, corpus.libraries)


def stubs_by_file(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return the sorted stub names for each library file that contains stubs."""
    return (
        Corpus.read(spark, data_dir, exclusions)
        .stub_files()
        .select(*FILE_KEY, col("stubs").alias("functions"))
    )


def all_stub_files(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return the distinct stub files across all libraries, each with its owning library."""
    return (
        Corpus.read(spark, data_dir, exclusions)
        .stub_files()
        .select(*FILE_KEY, "library_path")
    )


def stub_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Write a report of stub functions by library and file."""
    report = stubs.stub_report(
        Corpus.read(spark, data_dir, exclusions).stubs_by_library()
    )
    return Output(spark, output_dir).write("stub_report", report)


def stub_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Write one nested record per library listing its stub files and their stubs."""
    catalog = stubs.build_stub_catalog(
        Corpus.read(spark, data_dir, exclusions).stubs_by_library()
    )
    return Output(spark, output_dir).write("stub_catalog", catalog)


def candidate_test_files(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return each library's ``test_*.py`` files, flagging those that contain tests."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    facts = corpus.facts("functions", "classes", only=corpus.named_like_tests)
    return suites.candidate_test_files(facts, corpus.libraries)


def files_with_tests(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return each library's test files that contain a test or a TestCase class."""
    return (
        candidate_test_files(spark, data_dir, exclusions=exclusions)
        .filter("has_tests")
        .drop("has_tests")
    )


def testcase_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every class declared as a TestCase with its test method count. No path exclusions are applied."""
    return suites.find_declared_testcases(
        Corpus.read(spark, data_dir).facts(
            "functions+owner", "classes", about="TestCase"
        )
    )


def inherited_testcases(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Find classes that inherit from TestCase directly or through other classes in the same library."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    facts = corpus.facts("classes+base_names", only=corpus.not_excluded, about="class")
    return suites.inherited_testcases(facts, corpus.libraries)


def _load_tests(
    spark: SparkSession, data_dir: str, exclusions: Exclusions
) -> DataFrame:
    return suites.flatten_tests(
        Corpus.read(spark, data_dir, exclusions).collected_tests()
    )


def class_tests(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return each library's test methods defined directly in a TestCase class, with line numbers."""
    methods = _load_tests(spark, data_dir, exclusions).filter(col("kind") == "class")
    return methods.select(*LIBRARY_KEY, "rel_path", "line", "class_name", "test_name")


def function_tests(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return each library's test functions and methods at any nesting depth, with line numbers."""
    functions = _load_tests(spark, data_dir, exclusions).filter(
        col("kind") == "function"
    )
    return functions.select(
        *LIBRARY_KEY, "rel_path", "line", "test_name", "is_top_level"
    )


def test_identifier(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return the distinct identifiers used to select each library's tests."""
    return _load_tests(spark, data_dir, exclusions).select(*TEST_KEY).distinct()


def test_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Write a numbered list of each library's tests."""
    report = suites.number_tests(
        suites.with_report_offsets(
            Corpus.read(spark, data_dir, exclusions).collected_tests()
        )
    )
    return Output(spark, output_dir).write("test_report", report)


def test_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Write a catalog of tests nested by library, file and class, for test selection tools."""
    catalog = suites.nest_tests(
        Corpus.read(spark, data_dir, exclusions).collected_tests()
    )
    return Output(spark, output_dir).write("test_catalog", catalog)


def uncollected_tests(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return the test functions omitted from the catalog, with the reason for each."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    return suites.uncollected_tests(
        corpus.facts("functions", about=TEST_PREFIX), corpus.libraries, exclusions
    )


def stub_test_mentions(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Count the tests in the same library that reference each stub by name; 0 indicates an untested stub."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    test_facts = corpus.facts("functions+mentions", only=corpus.named_like_tests)
    return suites.stub_test_mentions(corpus.stub_files(), test_facts, corpus.libraries)


def library_progress(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Compute each library's file, function, stub and test counts and its completion rate."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    return progress.library_progress(
        corpus.facts("functions", only=corpus.not_excluded), corpus.libraries
    )


def team_backlog(
    spark: SparkSession, data_dir: str, *, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Aggregate the stub backlog by workspace, by owning team and overall."""
    corpus = Corpus.read(spark, data_dir, exclusions)
    workspaces = read_table(spark, data_dir, "workspaces")
    return progress.compute_team_backlog(
        corpus.files, workspaces, corpus.libraries, corpus.stub_files()
    )
