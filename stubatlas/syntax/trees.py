"""Fault-tolerant parsing and iterative AST traversal that is safe at any nesting depth."""

import ast
import hashlib
import warnings
from collections.abc import Iterable
from functools import cached_property
from typing import NamedTuple

FUNCTION_DEF_TYPES = (ast.FunctionDef, ast.AsyncFunctionDef)

# Block fields hold nested statements and are listed in grammar order. Leaf fields are never traversed.
_BLOCK_FIELDS = ("body", "handlers", "cases", "orelse", "finalbody")
_LEAF_FIELDS = {
    "ctx",
    "op",
    "ops",
    "id",
    "attr",
    "arg",
    "module",
    "names",
    "level",
    "type_comment",
}
_NODE_TYPES = [
    kind
    for kind in vars(ast).values()
    if isinstance(kind, type)
    and issubclass(kind, ast.AST)
    and not issubclass(kind, ast.Constant)
]
_BLOCK_FIELDS_BY_TYPE = {
    kind: [field for field in _BLOCK_FIELDS if field in kind._fields]
    for kind in _NODE_TYPES
}
CHILD_FIELDS = {
    kind: [field for field in kind._fields if field not in _LEAF_FIELDS]
    for kind in _NODE_TYPES
}
_CHILD_FIELDS_OUTSIDE_DEFS = CHILD_FIELDS | dict.fromkeys(FUNCTION_DEF_TYPES, [])
_USAGE_NODE_TYPES = {ast.Name, ast.Attribute, ast.Call, ast.Constant}


class ParseResult(NamedTuple):
    tree: ast.Module | None
    status: str
    error: str | None


def parse(content: str | None) -> ParseResult:
    if content is None:
        return ParseResult(None, "read_error", "the file has no readable content")
    try:
        with warnings.catch_warnings(action="ignore"):
            return ParseResult(ast.parse(content), "ok", None)
    except (RecursionError, MemoryError) as error:
        return ParseResult(None, "too_complex", f"{type(error).__name__}: {error}")
    except (SyntaxError, ValueError) as error:
        return ParseResult(None, "syntax_error", f"{type(error).__name__}: {error}")


def build_parent_map(root: ast.AST) -> dict[ast.AST, ast.AST]:
    """Map each statement under ``root`` to its parent, in breadth-first order. Expressions are not traversed."""
    parents, queue = {}, [root]
    for node in queue:
        for field in _BLOCK_FIELDS_BY_TYPE[type(node)]:
            for child in getattr(node, field):
                parents[child] = node
                queue.append(child)
    return parents


def descendants(
    roots: Iterable[ast.AST], fields: dict[type, list[str]] = CHILD_FIELDS
) -> list:
    """Return ``roots`` and all descendants reachable through ``fields``. Several times faster than ``ast.walk``."""
    nodes = list(roots)
    for node in nodes:
        for field in fields.get(type(node), ()):
            child = getattr(node, field)
            if type(child) is list:
                nodes += child
            elif child is not None:
                nodes.append(child)
    return nodes


class FileIndex:
    """A file's AST, its statement-to-parent map and its usage nodes.

    Usage nodes are names, attributes, calls and literals. They are collected lazily and cached, so all extractors
    share one traversal.
    """

    def __init__(self, tree: ast.Module):
        self.tree = tree
        self.parents = build_parent_map(tree)
        self._uses_by_def = {}

    def uses_in(self, function: ast.AST) -> list:
        if function not in self._uses_by_def:
            self._uses_by_def[function] = [
                node
                for node in descendants([function])
                if type(node) in _USAGE_NODE_TYPES
            ]
        return self._uses_by_def[function]

    @cached_property
    def uses(self) -> list:
        """All usage nodes in the file, in no particular order."""
        usage_nodes = []
        for node in descendants([self.tree], _CHILD_FIELDS_OUTSIDE_DEFS):
            if type(node) in _USAGE_NODE_TYPES:
                usage_nodes.append(node)
            elif type(node) in FUNCTION_DEF_TYPES:
                usage_nodes += self.uses_in(node)
        return usage_nodes


def compute_syntax_digest(root: ast.AST) -> bytes:
    """Return a hash of the AST that ignores comments, formatting and source positions."""
    queue, tokens = [root], []
    for value in queue:
        if isinstance(value, ast.AST):
            tokens.append(type(value).__name__)
            queue += (getattr(value, field, None) for field in value._fields)
        elif isinstance(value, list):
            tokens.append(f"[{len(value)}")
            queue += value
        else:
            # Use hex to avoid Python's digit limit on converting integers to decimal strings.
            tokens.append(hex(value) if type(value) is int else ascii(value))
    return hashlib.blake2b("\n".join(tokens).encode(), digest_size=16).digest()


def get_unqualified_name(node: ast.AST | None) -> str | None:
    """Return ``B`` for the expressions ``B`` and ``anything.B``, otherwise None."""
    kind = type(node)
    return node.id if kind is ast.Name else node.attr if kind is ast.Attribute else None


def is_constant(statement: ast.stmt, kind: type) -> bool:
    """Return whether a statement is a bare literal of the given type, such as a docstring or ``...``."""
    literal = statement.value if isinstance(statement, ast.Expr) else None
    return isinstance(literal, ast.Constant) and isinstance(literal.value, kind)


def skip_docstring(body: list[ast.stmt]) -> list[ast.stmt]:
    return body[1:] if is_constant(body[0], str) else body
