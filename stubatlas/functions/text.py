"""Column expressions for the full text of source files."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    split,
    try_validate_utf8,
    when,
)

from stubatlas.functions.globs import escape_regex


def decode_source(raw_bytes: Column) -> Column:
    """Decode bytes as strict UTF-8 and normalize CRLF and CR to LF. Return null for invalid UTF-8."""
    text = try_validate_utf8(raw_bytes.cast("string"))
    return replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))


def may_contain_identifier(content: Column, name: str) -> Column:
    """Cheaply prefilter files before parsing. Return false only if no identifier can contain ``name``.

    Python normalizes identifiers (NFKC), so non-ASCII text may contain an equivalent spelling of the name.
    """
    return content.contains(name) | (octet_length(content) != length(content))


def remove_statement(content: Column, statement: str) -> Column:
    """Remove every unindented line that equals ``statement``, ignoring trailing spaces, tabs and comments."""
    line_pattern = rf"(?s)\A{escape_regex(statement)}[ \t]*(#.*)?\z"
    remaining_lines = F.filter(
        split(content, "\n"), lambda line: ~line.rlike(line_pattern)
    )
    return when(
        content.contains(statement), array_join(remaining_lines, "\n")
    ).otherwise(content)


def count_statement(content: Column, statement: str) -> Column:
    """Count the lines that ``remove_statement`` would remove. Return 0 for null content."""
    multiline_pattern = rf"(?dm)^{escape_regex(statement)}[ \t]*(#.*)?$"
    n_matches = when(
        content.contains(statement), regexp_count(content, lit(multiline_pattern))
    )
    return n_matches.otherwise(0).cast("long")
