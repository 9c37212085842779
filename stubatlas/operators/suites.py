"""Catalog each library's tests, find uncollected tests, and count test references to stubs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    exists,
    explode,
    flatten,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from stubatlas.functions.definitions import (
    TEST_PREFIX,
    has_testcase_base,
    build_test_id,
    is_test,
)
from stubatlas.functions.paths import has_segment, is_test_path, join_path
from stubatlas.graph.model import Graph, add_dep_prefix
from stubatlas.graph.propagation import MIN_HOPS, propagate
from stubatlas.keys import DEPENDENCY_KEY, EDGE_KEY, FILE_KEY, LIBRARY_KEY
from stubatlas.operators.discovery import (
    filter_in_any_library,
    join_libraries,
    join_owning_library,
    mark_in_library,
)
from stubatlas.operators.exclusions import is_excluded_name, apply_exclusions
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.windows import sum_before, with_running_aggregates
from stubatlas.settings import Exclusions
from stubatlas.sources.storage import materialize

# The fact part that must be parsed to list tests in report order.
TEST_PART = "functions+owner+depth"


def named_like_tests(
    files: DataFrame, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Select the files to search for tests: non-excluded ``test_*`` files anywhere, not only under ``tests``."""
    return apply_exclusions(files.filter(is_test_path("path")), exclusions)


def get_cataloged_files(test_modules: DataFrame, libraries: DataFrame) -> DataFrame:
    """Return one row per summarized test file that appears in the test report, with ``n_tests``."""
    files_with_tests = test_modules.filter(col("n_tests") > 0).select(
        *FILE_KEY, "n_tests"
    )
    return filter_in_any_library(files_with_tests, libraries)


def candidate_test_files(facts: DataFrame, libraries: DataFrame) -> DataFrame:
    """Return one row per parsed file and enclosing library, flagging files with a test or a test case class."""
    has_tests = exists("functions", is_test) | exists(
        "classes", lambda class_def: has_testcase_base(class_def["bases"])
    )
    files = join_libraries(
        facts.select(*FILE_KEY, has_tests.alias("has_tests")), libraries
    )
    return files.select(*LIBRARY_KEY, "path", "rel_path", "has_tests").distinct()


def find_declared_testcases(facts: DataFrame) -> DataFrame:
    """Return every class with a ``TestCase`` base and the number of tests defined directly in its body."""
    owner_lines = F.filter("functions", is_test)["owner"]["line"]
    classes = facts.select(*FILE_KEY, owner_lines.alias("owner_lines"), "classes")
    classes = classes.select(*FILE_KEY, "owner_lines", inline("classes")).filter(
        has_testcase_base(col("bases"))
    )
    n_tests = size(F.filter("owner_lines", lambda line: line == col("line"))).cast(
        "long"
    )
    return classes.select(
        *FILE_KEY, "line", col("name").alias("class_name"), n_tests.alias("n_tests")
    ).distinct()


def _build_ordered_tests(functions_column: str) -> Column:
    """Build a file's test array in report order: test case methods, then all tests as functions, each breadth-first."""

    def build_entries(kind: str, tests: Column) -> Column:
        def build_entry(test: Column) -> Column:
            class_name = (
                test["owner"]["name"] if kind == "class" else lit(None).cast("string")
            )
            return struct(
                lit(kind).alias("kind"),
                test["depth"].alias("depth"),
                test["line"].alias("line"),
                class_name.alias("class_name"),
                test["name"].alias("test_name"),
                test["is_top_level"].alias("is_top_level"),
            )

        return transform(tests, build_entry)

    tests = F.filter(functions_column, is_test)
    methods = F.filter(tests, lambda test: has_testcase_base(test["owner"]["bases"]))
    return sort_array(
        concat(build_entries("class", methods), build_entries("function", tests))
    )


def collect_tests(facts: DataFrame, libraries: DataFrame) -> DataFrame:
    """Return one row per library and file that has tests, with an ordered ``tests`` array."""
    files = facts.filter(exists("functions", is_test)).select(
        *FILE_KEY, _build_ordered_tests("functions").alias("tests")
    )
    return join_libraries(files.distinct(), libraries)


def flatten_tests(test_files: DataFrame) -> DataFrame:
    """Explode to one row per test, with its ``index`` in the file and its ``test_id``."""
    tests = test_files.select("*", posexplode("tests").alias("index", "test")).select(
        "*", "test.*"
    )
    return tests.withColumn(
        "test_id", build_test_id("rel_path", "class_name", "test_name")
    ).drop("tests", "test")


def with_report_offsets(test_files: DataFrame) -> DataFrame:
    """Materialize the files and add ``n_earlier``, the number of tests in the library's preceding files.

    Computing offsets per file avoids sorting individual tests.
    """
    return with_running_aggregates(
        test_files, LIBRARY_KEY, ["rel_path"], n_earlier=sum_before(size("tests"))
    )


def number_tests(files_with_offsets: DataFrame) -> DataFrame:
    """Build the numbered test report from the output of ``with_report_offsets``."""
    tests = flatten_tests(files_with_offsets)
    position = (col("n_earlier") + col("index") + 1).alias("position")
    return tests.select(
        *LIBRARY_KEY,
        position,
        "library",
        "rel_path",
        "kind",
        "class_name",
        "test_name",
        "test_id"
    )


def nest_tests(test_files: DataFrame) -> DataFrame:
    """Build the test catalog: one row per file, with tests grouped by class name and all tests in ``functions``."""

    def build_class_entry(class_name: Column) -> Column:
        test_names = F.filter("tests", lambda test: test["class_name"] == class_name)[
            "test_name"
        ]
        return struct(class_name.alias("class_name"), test_names.alias("tests"))

    class_names = sort_array(array_distinct(array_compact("tests.class_name")))
    functions = F.filter("tests", lambda test: test["kind"] == "function")["test_name"]
    return test_files.select(
        *LIBRARY_KEY,
        "rel_path",
        transform(class_names, build_class_entry).alias("classes"),
        functions.alias("functions")
    )


def uncollected_tests(
    facts: DataFrame, libraries: DataFrame, exclusions: Exclusions = Exclusions()
) -> DataFrame:
    """Return the ``test_*`` functions omitted from the report, each with the first ``reason`` that applies."""
    test_functions = F.filter(
        "functions", lambda func: func["name"].startswith(TEST_PREFIX)
    )
    defs = transform(
        test_functions,
        lambda func: struct(
            *(func[field].alias(field) for field in ("line", "name", "is_async"))
        ),
    )
    files = facts.select(*FILE_KEY, defs.alias("defs")).filter(size("defs") > 0)
    reason = (
        when(~col("in_library"), "no_library")
        .when(has_segment("path", exclusions.dirs), "excluded_directory")
        .when(~is_test_path("path") | is_excluded_name("path", exclusions), "file_name")
        .when(col("is_async"), "async")
    )
    tests = mark_in_library(files, libraries).select(
        *FILE_KEY, "in_library", inline("defs")
    )
    tests = tests.select(
        *FILE_KEY, "line", col("name").alias("test_name"), reason.alias("reason")
    )
    return tests.filter(isnotnull("reason"))


def inherited_testcases(facts: DataFrame, libraries: DataFrame) -> DataFrame:
    """Return direct and indirect ``TestCase`` subclasses, with the number of intermediate classes as ``depth``.

    A base class name matches every class with that name in the library. The graph therefore links names rather
    than classes, so a name that thousands of classes share or extend is still a single node.
    """
    library_files = join_owning_library(
        facts.filter(size("classes") > 0).select(*FILE_KEY, "classes"), libraries
    )
    classes = library_files.select(
        "root_id", "library_path", col("path").alias("file"), inline("classes")
    ).select(
        "root_id",
        "file",
        "line",
        col("name").alias("class_name"),
        has_testcase_base(col("bases")).alias("is_direct"),
        join_path("library_path", "name").alias("path"),
        explode(
            transform("base_names", lambda base: join_path("library_path", base))
        ).alias("dep_path"),
    )
    classes = materialize(classes)
    direct_subclasses = (
        classes.filter("is_direct").select(*FILE_KEY, lit(0).alias("value")).distinct()
    )
    name_depths = propagate(
        Graph.from_edges(classes.select(*EDGE_KEY).distinct()).reversed(),
        direct_subclasses,
        MIN_HOPS,
    )
    depth = when(col("is_direct"), 0).otherwise(col("dep_value") + 1)
    return (
        lookup_join(classes, add_dep_prefix(name_depths), DEPENDENCY_KEY, "left")
        .filter(depth.isNotNull())
        .groupBy("root_id", col("file").alias("path"), "line", "class_name")
        .agg(F.min(depth).alias("depth"))
    )


def stub_test_mentions(
    stub_files: DataFrame, test_facts: DataFrame, libraries: DataFrame
) -> DataFrame:
    """For each stub, count the tests and test files in its library that mention its name."""
    mentions = flatten(F.filter("functions", is_test)["mentions"])
    files = join_owning_library(
        test_facts.select(*FILE_KEY, mentions.alias("mentions")), libraries
    )
    file_mentions = files.select(
        *LIBRARY_KEY, "path", explode("mentions").alias("function")
    )
    file_mentions = file_mentions.groupBy(*file_mentions.columns).count()
    join_key = [*LIBRARY_KEY, "function"]
    counts = file_mentions.groupBy(*join_key).agg(
        F.sum("count").alias("n_tests"), count("*").alias("n_test_files")
    )
    stubs = stub_files.select(
        *FILE_KEY, explode("stubs").alias("function"), "library_path"
    )
    return (
        lookup_join(stubs, counts, join_key, "left")
        .select(*stubs.columns, "n_tests", "n_test_files")
        .fillna(0)
    )
