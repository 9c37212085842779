"""Column expressions that identify stubs and tests in a file's parsed ``functions`` and ``classes``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    arrays_overlap,
    concat_ws,
    format_string,
    lit,
    size,
    sort_array,
    when,
)

from stubatlas.settings import TASK_TEMPLATE

# The exception that marks a stub, and the methods excluded from stub detection.
STUB_EXCEPTION = "NotImplementedError"
SPECIAL_METHODS = ("__init__", "__call__", "__str__", "__repr__")
# The test name prefix, and the base class names that identify a test case.
TEST_PREFIX = "test_"
TESTCASE_BASES = ("TestCase", "unittest.TestCase")
NAME_SEPARATOR = ", "


def _raises_stub_exception(function: Column) -> Column:
    return array_contains(function["raised_calls"], STUB_EXCEPTION)


def is_stub(function: Column) -> Column:
    """Check whether a non-async function outside ``SPECIAL_METHODS`` directly raises ``NotImplementedError(...)``."""
    return (
        _raises_stub_exception(function)
        & ~function["is_async"]
        & ~function["name"].isin(*SPECIAL_METHODS)
    )


def get_stub_names(functions: Column | str) -> Column:
    """Return a file's distinct stub names in sorted order."""
    return sort_array(array_distinct(F.filter(functions, is_stub)["name"]))


def classify_placeholder(function: Column) -> Column:
    """Return the placeholder category of a function, or null if it is a stub or appears to be implemented."""
    return (
        when(is_stub(function), None)
        .when(_raises_stub_exception(function) & function["is_async"], "async")
        .when(_raises_stub_exception(function), "special_method")
        .when(array_contains(function["raised_names"], STUB_EXCEPTION), "bare_raise")
        .when(function["has_empty_body"], "empty_body")
    )


def is_test(function: Column) -> Column:
    return function["name"].startswith(TEST_PREFIX) & ~function["is_async"]


def count_tests(functions: Column | str) -> Column:
    return size(F.filter(functions, is_test)).cast("long")


def has_testcase_base(bases: Column) -> Column:
    """Check for a ``TestCase`` base by exact name. Aliases, longer dotted names and indirect bases do not match."""
    return arrays_overlap(bases, lit(list(TESTCASE_BASES)))


def build_test_id(
    rel_path: Column | str, class_name: Column | str, test_name: Column | str
) -> Column:
    """Return ``file::Class::test``, or ``file::test`` if the class name is null."""
    return concat_ws("::", rel_path, class_name, test_name)


def join_names(names: Column | str) -> Column:
    return array_join(names, NAME_SEPARATOR)


def task_text(
    rel_path: Column | str, function_names: Column | str, template: str = TASK_TEMPLATE
) -> Column:
    """Format the implementation task for a file. ``template`` takes a ``%s`` for the path, then one for the names."""
    return format_string(template, rel_path, join_names(function_names))
