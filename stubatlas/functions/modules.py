"""Column expressions that convert paths and parsed imports to dotted module names."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_union,
    concat_ws,
    exists,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

from stubatlas.settings import RiskRule


def to_dotted_name(path: Column | str) -> Column:
    return replace(path, lit("/"), lit("."))


def module_name(path: Column | str) -> Column:
    """Convert ``a/b/c.py`` to ``a.b.c``. A package's ``__init__.py`` keeps the ``__init__`` suffix."""
    return to_dotted_name(F.left(path, length(path) - len(".py")))


def top_package(module: Column | str) -> Column:
    return substring_index(module, ".", 1)


def resolve_relative_import(
    path: Column | str, module: Column, level: Column
) -> Column:
    """Return the absolute name of ``module`` when the file at ``path`` imports it with ``level`` leading dots.

    Each dot removes one trailing part of the importing module's name. Return null if there are more dots than parts.
    """
    parts = split(module_name(path), r"\.")
    prefix_length = size(parts) - level
    return when(level == 0, module).when(
        prefix_length >= 0, concat_ws(".", F.slice(parts, 1, prefix_length), module)
    )


def get_imported_modules(path: Column | str, imports: Column | str) -> Column:
    """Return a file's distinct imported modules: ``a`` for ``import a.b`` and ``a.b`` for ``from a.b import c``."""

    def resolve_module(item: Column) -> Column:
        absolute_name = resolve_relative_import(path, item["module"], item["level"])
        return when(item["is_from"], absolute_name).otherwise(
            top_package(item["module"])
        )

    return array_distinct(array_compact(transform(imports, resolve_module)))


def dependency_names(
    path: Column | str, imports: Column | str, refs: Column | str
) -> Column:
    """Return a file's candidate dependency names: its imported modules and the bare names it references."""
    return array_union(get_imported_modules(path, imports), refs)


def get_modules_with_prefix(imports: Column | str, prefix: str) -> Column:
    """Return the sorted, distinct ``from`` import modules that start with ``prefix``, ignoring leading dots."""
    matching_imports = F.filter(
        imports, lambda item: item["is_from"] & item["module"].startswith(prefix)
    )
    return sort_array(array_distinct(matching_imports["module"]))


def matches_risk_rule(imports: Column | str, rule: RiskRule) -> Column:
    """Check whether each of the rule's substrings occurs in at least one module imported under its prefix."""
    modules = get_modules_with_prefix(imports, rule.prefix)

    def any_module_contains(substring: str) -> Column:
        return exists(modules, lambda module: module.contains(substring))

    return reduce(
        lambda left, right: left & right,
        map(any_module_contains, rule.substrings),
        size(modules) > 0,
    )
