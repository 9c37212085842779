"""Flatten an AST into plain records for downstream Spark expressions to interpret."""

import ast
from collections.abc import Callable, Iterator
from operator import attrgetter
from types import EllipsisType
from typing import Any, NamedTuple

from stubatlas.syntax.scopes import (
    iter_attribute_reads,
    get_module_scope_nodes,
    get_assigned_names,
)
from stubatlas.syntax.trees import (
    FUNCTION_DEF_TYPES,
    FileIndex,
    skip_docstring,
    is_constant,
    get_unqualified_name,
    compute_syntax_digest,
)

Parents = dict[ast.AST, ast.AST]
_POSITION = attrgetter("lineno", "col_offset")
_NAMED_NODE_TYPES = {ast.Name, ast.Attribute}


class Field(NamedTuple):
    """A record field's Spark type and extractor. ``on_request`` fields cost extra to compute, so they are opt-in."""

    spark_type: str
    extract: Callable[[Any, FileIndex], Any]
    on_request: bool = False


def _find_nodes_in_source_order(parents: Parents, *node_types: type) -> list:
    return sorted([node for node in parents if type(node) in node_types], key=_POSITION)


def _iter_ancestors(
    node: ast.AST, parents: Parents
) -> Iterator[tuple[ast.AST, ast.AST]]:
    """Yield (child, parent) pairs from a statement up to the module."""
    while node in parents:
        yield node, (node := parents[node])


def _get_unqualified_names(nodes: list) -> list[str]:
    return [
        node.id if type(node) is ast.Name else node.attr
        for node in nodes
        if type(node) in _NAMED_NODE_TYPES
    ]


def _get_bare_names(nodes: list) -> list[str]:
    return sorted({node.id for node in nodes if type(node) is ast.Name})


def _get_callees(nodes: list) -> list:
    return [node.func for node in nodes if type(node) is ast.Call]


def _get_raised_exceptions(function: ast.AST) -> list:
    return [
        statement.exc for statement in function.body if type(statement) is ast.Raise
    ]


def _has_empty_body(function: ast.AST, _: FileIndex) -> bool:
    if type(function.body[-1]) not in (ast.Pass, ast.Expr):
        return False
    return all(
        type(stmt) is ast.Pass or is_constant(stmt, EllipsisType)
        for stmt in skip_docstring(function.body)
    )


def _get_short_base_names(node: ast.ClassDef) -> list[str]:
    """Return the names of base classes written as ``A`` or ``a.B``."""
    bases = []
    for base in node.bases:
        match base:
            case ast.Name(name):
                bases.append(name)
            case ast.Attribute(ast.Name(qualifier), name):
                bases.append(f"{qualifier}.{name}")
    return bases


def _get_owner_class(function: ast.AST, file: FileIndex) -> tuple | None:
    parent = file.parents[function]
    return (
        (parent.name, parent.lineno, _get_short_base_names(parent))
        if type(parent) is ast.ClassDef
        else None
    )


def _iter_imports(parents: Parents) -> Iterator[tuple[ast.stmt, str | None]]:
    """Yield (statement, module) for each from-import and for each module in a plain import."""
    for node in _find_nodes_in_source_order(parents, ast.Import, ast.ImportFrom):
        for module in (
            [node.module]
            if type(node) is ast.ImportFrom
            else [alias.name for alias in node.names]
        ):
            yield node, module


def _get_imported_names(statement: ast.stmt) -> list[str]:
    return (
        [alias.name for alias in statement.names]
        if type(statement) is ast.ImportFrom
        else []
    )


def _runs_on_load(statement: ast.stmt, parents: Parents) -> bool:
    return not any(
        type(parent) in FUNCTION_DEF_TYPES
        or (
            type(parent) is ast.If
            and get_unqualified_name(parent.test) == "TYPE_CHECKING"
            and child in parent.body
        )
        for child, parent in _iter_ancestors(statement, parents)
    )


def _get_function_path(node: ast.AST, parents: Parents) -> list[ast.AST]:
    """Return the scope chain, outermost first, ending at the outermost function that is or contains ``node``."""
    scopes = [
        child
        for child, _ in _iter_ancestors(node, parents)
        if isinstance(child, (*FUNCTION_DEF_TYPES, ast.ClassDef))
    ][::-1]
    return scopes[
        : 1
        + next(
            i for i, scope in enumerate(scopes) if isinstance(scope, FUNCTION_DEF_TYPES)
        )
    ]


def _compute_outermost_digest(node: ast.AST, file: FileIndex) -> bytes | None:
    return (
        compute_syntax_digest(node)
        if _get_function_path(node, file.parents)[-1] is node
        else None
    )


_FUNCTION_FIELDS = {
    "name": Field("string", lambda node, _: node.name),
    "line": Field("int", lambda node, _: node.lineno),
    "is_top_level": Field(
        "boolean", lambda node, file: type(file.parents[node]) is ast.Module
    ),
    "is_async": Field("boolean", lambda node, _: type(node) is ast.AsyncFunctionDef),
    # The name F from each "raise F(...)" and "raise F", respectively, directly in the function body.
    "raised_calls": Field(
        "array<string>",
        lambda node, _: _get_unqualified_names(
            _get_callees(_get_raised_exceptions(node))
        ),
    ),
    "raised_names": Field(
        "array<string>",
        lambda node, _: _get_unqualified_names(_get_raised_exceptions(node)),
        on_request=True,
    ),
    "has_empty_body": Field("boolean", _has_empty_body, on_request=True),
    "depth": Field(
        "int",
        lambda node, file: len(list(_iter_ancestors(node, file.parents))),
        on_request=True,
    ),
    # The class that directly contains the function.
    "owner": Field(
        "struct<name:string, line:int, bases:array<string>>",
        _get_owner_class,
        on_request=True,
    ),
    # Bare names called, and names and attributes referenced, anywhere in the function, including its signature.
    "calls": Field(
        "array<string>",
        lambda node, file: _get_bare_names(_get_callees(file.uses_in(node))),
        on_request=True,
    ),
    "mentions": Field(
        "array<string>",
        lambda node, file: sorted({*_get_unqualified_names(file.uses_in(node))}),
        on_request=True,
    ),
}
_CLASS_FIELDS = {
    "name": Field("string", lambda node, _: node.name),
    "line": Field("int", lambda node, _: node.lineno),
    "bases": Field("array<string>", lambda node, _: _get_short_base_names(node)),
    # The unqualified name of each base class, regardless of the length of its dotted path.
    "base_names": Field(
        "array<string>",
        lambda node, _: _get_unqualified_names(node.bases),
        on_request=True,
    ),
}
_IMPORT_FIELDS = {
    "is_from": Field("boolean", lambda item, _: type(item[0]) is ast.ImportFrom),
    "module": Field("string", lambda item, _: item[1]),
    "level": Field("int", lambda item, _: getattr(item[0], "level", 0)),
    "names": Field(
        "array<string>", lambda item, _: _get_imported_names(item[0]), on_request=True
    ),
    "line": Field("int", lambda item, _: item[0].lineno, on_request=True),
    # False inside a function or an "if TYPE_CHECKING" block.
    "runs_on_load": Field(
        "boolean",
        lambda item, file: _runs_on_load(item[0], file.parents),
        on_request=True,
    ),
}
_DEFINITION_FIELDS = {
    key: _FUNCTION_FIELDS[key] for key in ("name", "line", "is_async", "raised_calls")
} | {
    # The qualified name of the outermost function that is or contains this one. Only that function has a digest.
    "function": Field(
        "string",
        lambda node, file: ".".join(
            scope.name for scope in _get_function_path(node, file.parents)
        ),
    ),
    "digest": Field("binary", _compute_outermost_digest),
}
_STORED_LISTS = {
    "functions": (
        lambda parents: _find_nodes_in_source_order(parents, *FUNCTION_DEF_TYPES),
        _FUNCTION_FIELDS,
    ),
    "classes": (
        lambda parents: _find_nodes_in_source_order(parents, ast.ClassDef),
        _CLASS_FIELDS,
    ),
    "imports": (_iter_imports, _IMPORT_FIELDS),
}
_RECORD_LISTS = _STORED_LISTS | {
    "definitions": (
        lambda parents: _find_nodes_in_source_order(parents, *FUNCTION_DEF_TYPES),
        _DEFINITION_FIELDS,
    )
}


def _extract_refs(_: ast.Module, file: FileIndex) -> list[str]:
    return _get_bare_names(
        _get_callees(file.uses)
        + [node.value for node in file.uses if type(node) is ast.Attribute]
    )


def _extract_attributes(_: ast.Module, file: FileIndex) -> list[tuple[str, str]]:
    return sorted({*iter_attribute_reads(file.uses)})


def _extract_bindings(tree: ast.Module, _: FileIndex) -> list[str]:
    return sorted(
        {
            name
            for node in get_module_scope_nodes(tree)
            for name in get_assigned_names(node)
        }
        - {"*"}
    )


_SORTED_SETS = {
    # Bare names that are called or used as the base of an attribute access.
    "refs": Field("array<string>", _extract_refs),
    # Names bound at module scope.
    "bindings": Field("array<string>", _extract_bindings),
    "attributes": Field(
        "array<struct<owner:string, name:string>>", _extract_attributes
    ),
}
# Contents of a persisted parse result: every part that describes a single file version, with all of its fields.
ALL_PARTS = (
    *("+".join([name, *fields]) for name, (_, fields) in _STORED_LISTS.items()),
    *_SORTED_SETS,
)


def outline_column(part: str) -> tuple[str, Field]:
    """Return the name of an array column and the ``Field`` that extracts it from an AST.

    ``part`` is either ``refs``, ``bindings`` or ``attributes``, or one of ``functions``, ``classes``, ``imports`` or
    ``definitions`` followed by any opt-in fields, e.g. ``functions+owner+depth``.
    """
    name, *requested_fields = part.split("+")
    if name in _SORTED_SETS:
        return name, _SORTED_SETS[name]
    find_items, available_fields = _RECORD_LISTS[name]
    fields = {
        key: field for key, field in available_fields.items() if not field.on_request
    }
    fields |= {key: available_fields[key] for key in requested_fields}
    extractors = [field.extract for field in fields.values()]

    def extract_records(_: ast.Module, file: FileIndex) -> list[tuple]:
        return [
            tuple([extract(item, file) for extract in extractors])
            for item in find_items(file.parents)
        ]

    struct_ddl = ", ".join(f"{key}:{field.spark_type}" for key, field in fields.items())
    return name, Field(f"array<struct<{struct_ddl}>>", extract_records)
