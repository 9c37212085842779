"""Column expressions for root-relative, ``/``-separated paths."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    call_function,
    concat_ws,
    contains,
    endswith,
    exists,
    length,
    lit,
    octet_length,
    size,
    split,
    substr,
    substring_index,
    transform,
)

# Maximum segment and path lengths that can be written, in UTF-8 bytes.
MAX_SEGMENT_BYTES = 255
MAX_PATH_BYTES = 1024


def segments(path: Column | str) -> Column:
    return split(path, "/")


def base_name(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def parent_directories(path: Column | str) -> Column:
    """Return a path's ancestor directories, outermost first: ``[a, a/b]`` for ``a/b/c.py``."""
    parts = segments(path)
    prefixes = transform(
        parts, lambda _, i: call_function("substring_index", path, lit("/"), i + 1)
    )
    return F.slice(prefixes, 1, size(parts) - 1)


def has_segment(path: Column | str, names: Iterable[str]) -> Column:
    return arrays_overlap(segments(path), lit(list(names)).cast("array<string>"))


def relative_path(path: Column | str, directory: Column | str) -> Column:
    """Return ``path`` relative to ``directory``, which must be one of its ancestors."""
    return substr(path, length(directory) + 2)


def join_path(directory: Column | str, rel_path: Column | str) -> Column:
    return concat_ws("/", directory, rel_path)


def is_python_path(path: Column | str) -> Column:
    return endswith(path, lit(".py"))


def is_test_path(path: Column | str) -> Column:
    """Check whether the base name starts with ``test_``. Names like ``x_test.py`` do not match."""
    return base_name(path).startswith("test_")


def is_invalid_path(path: Column | str) -> Column:
    """Check whether the path is invalid on a file system or could escape the target directory (path traversal)."""
    has_invalid_segment = exists(
        segments(path),
        lambda part: part.isin("", ".", "..")
        | (octet_length(part) > MAX_SEGMENT_BYTES),
    )
    return (
        has_invalid_segment
        | contains(path, lit("\0"))
        | (octet_length(path) > MAX_PATH_BYTES)
    )
