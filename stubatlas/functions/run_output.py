"""Column expressions that parse the captured output and exit code of a test run."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    equal_null,
    get,
    lit,
    regexp_replace,
    regexp_substr,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

# A summary line contains a digit followed by a space and one of these words.
SUMMARY_WORDS = ("failed", "passed", "xfailed", "warnings")
# Failure line format: "FAILED <test> - <reason>".
FAILURE_PREFIX = "FAILED "
REASON_SEPARATOR = " - "

# Unicode decimal digits. The three explicit ranges cover scripts newer than Java 17's Unicode tables.
_DIGIT = r"[\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}]"
_RESULT_COUNT = rf"{_DIGIT} (?:{'|'.join(SUMMARY_WORDS)})"
_WHITE_SPACE = "".join(
    filter(str.isspace, map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)))
)
_NUMBER = "(?<![0-9])[0-9]{1,9}"


def succeeded(exit_code: Column | str) -> Column:
    """Check whether the exit code is 0. A null exit code (the process never started) counts as a failure."""
    return equal_null(exit_code, lit(0))


def is_summary_line(line: Column) -> Column:
    return line.rlike(_RESULT_COUNT)


def extract_summary_line(stdout: Column | str, stderr: Column | str) -> Column:
    """Return the last summary line of stdout followed by stderr, trimmed, or an empty string if there is none."""
    lines = split(concat_ws("", stdout, stderr), "\n")
    last_summary = try_element_at(F.filter(lines, is_summary_line), lit(-1))
    return coalesce(btrim(last_summary, lit(_WHITE_SPACE)), lit(""))


def parse_summary_count(summary: Column, outcome: str) -> Column:
    """Return the first count followed by ``outcome``, 0 if there is none, or null if the summary is empty."""
    count = regexp_substr(summary, lit(f"{_NUMBER}(?= {outcome})")).cast("long")
    return when(summary != "", coalesce(count, lit(0)))


def parse_summary_seconds(summary: Column) -> Column:
    """Return the duration in seconds from ``... in 0.31s``, or null if there is none."""
    return regexp_substr(summary, lit(rf"(?<= in ){_NUMBER}(?:\.[0-9]+)?(?=s)")).cast(
        "double"
    )


def parse_failure_reason(line: Column) -> Column:
    """Return the reason that follows the test ID in a ``FAILED`` line, or null if there is none."""
    return get(_split_failure_line(line), 1)


def parse_failures(stdout: Column | str) -> Column:
    """Parse the ``FAILED`` lines in stdout into ``array<struct<failed_test, reason>>``."""

    def parse_line(line: Column) -> Column:
        line = regexp_replace(line, r"\r\z", "")
        return struct(
            _split_failure_line(line)[0].alias("failed_test"),
            parse_failure_reason(line).alias("reason"),
        )

    failure_lines = F.filter(
        split(stdout, "\n"), lambda line: line.startswith(FAILURE_PREFIX)
    )
    return F.filter(
        transform(failure_lines, parse_line),
        lambda failure: failure["failed_test"] != "",
    )


def _split_failure_line(line: Column) -> Column:
    return split(substr(line, lit(len(FAILURE_PREFIX) + 1)), REASON_SEPARATOR, 2)


def strip_test_parameters(test_id: Column | str) -> Column:
    """Remove the parameter suffix from a test ID: ``file::test[3-a]`` becomes ``file::test``."""
    return regexp_replace(test_id, r"\[[^\[\]]*\]\z", "")
