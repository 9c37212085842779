"""Analyze a module's name bindings, attribute reads and import-time execution."""

import ast
from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise

from stubatlas.syntax.trees import (
    FUNCTION_DEF_TYPES,
    CHILD_FIELDS,
    descendants,
    get_unqualified_name,
)

# Child fields by node type, excluding those that belong to a nested scope.
_SAME_SCOPE_FIELDS = CHILD_FIELDS | {
    ast.Lambda: ["args"],
    ast.comprehension: ["iter", "ifs"],
}
_SAME_SCOPE_FIELDS |= {
    kind: [
        field for field in CHILD_FIELDS[kind] if field not in ("body", "type_params")
    ]
    for kind in (*FUNCTION_DEF_TYPES, ast.ClassDef, ast.TypeAlias)
}
# The field holding the name bound by a function, class, exception handler, match pattern or type parameter.
_BOUND_NAME_FIELDS = {
    kind: "name"
    for kind in CHILD_FIELDS
    if "name" in kind._fields and kind not in (ast.alias, ast.TypeAlias)
}
_BOUND_NAME_FIELDS[ast.MatchMapping] = "rest"


def get_module_scope_nodes(tree: ast.Module) -> list:
    """Return the nodes evaluated at module scope, excluding names that are annotated but not assigned."""
    nodes = [tree]
    for node in nodes:
        kind = type(node)
        for field in (
            ["annotation"]
            if kind is ast.AnnAssign and node.value is None
            else _SAME_SCOPE_FIELDS.get(kind, ())
        ):
            child = getattr(node, field)
            if type(child) is list:
                nodes += child
            elif isinstance(child, ast.AST):
                nodes.append(child)
    return nodes


def get_assigned_names(node: object) -> list[str]:
    # This runs for every node, so a match statement with class patterns would cost as much as parsing.
    kind = type(node)
    if kind is ast.Name:
        return [node.id] if type(node.ctx) is ast.Store else []
    if kind is ast.Import or kind is ast.ImportFrom:
        return [alias.asname or alias.name.partition(".")[0] for alias in node.names]
    return (
        [name]
        if kind in _BOUND_NAME_FIELDS
        and (name := getattr(node, _BOUND_NAME_FIELDS[kind]))
        else []
    )


def iter_attribute_reads(nodes: list) -> Iterator[tuple[str, str]]:
    """Yield (owner, name) for ``x.owner.name``, calls like ``getattr(owner, "name")`` and "x.owner.name" strings."""
    for node in nodes:
        kind = type(node)
        if kind is ast.Attribute:
            yield get_unqualified_name(node.value) or "", node.attr
        elif (
            kind is ast.Call
            and len(node.args) > 1
            and type(node.args[1]) is ast.Constant
        ):
            if isinstance(name := node.args[1].value, str) and name.isidentifier():
                yield get_unqualified_name(node.args[0]) or "", name
        elif kind is ast.Constant and isinstance(node.value, str) and "." in node.value:
            if node.value.replace(".", "_").isidentifier():
                yield from pairwise(node.value.split("."))


def _is_main_guard(statement: ast.stmt) -> bool:
    match statement:
        case ast.If(
            ast.Compare(ast.Name("__name__"), [ast.Eq()], [ast.Constant("__main__")]),
            _,
            [],
        ):
            return True
    return False


def find_load_time_defs(
    tree: ast.Module, outermost_def_by_node: dict[ast.AST, ast.AST]
) -> set[ast.AST]:
    """Return the outermost functions that may run at import time.

    ``outermost_def_by_node`` maps each node in a function body to its outermost enclosing function. The analysis is
    conservative: a function is included if reachable code references its name or, for a special method, its class.
    Functions with a decorator defined in the same file are also included.
    """
    defs_by_name = defaultdict(set)
    outermost_defs = set(outermost_def_by_node.values())
    for function in outermost_defs:
        defs_by_name[function.name].add(function)
    candidate_nodes = descendants(
        statement for statement in tree.body if not _is_main_guard(statement)
    )
    reachable_nodes = [
        node for node in candidate_nodes if node not in outermost_def_by_node
    ]
    for node in reachable_nodes:
        if isinstance(node, ast.ClassDef):
            defs_by_name[node.name] |= {
                method
                for method in outermost_defs.intersection(node.body)
                if method.name[:2] == "__"
            }
    load_time_defs = set()
    for node in reachable_nodes:
        decorators = (
            (getattr(decorator, "func", decorator) for decorator in node.decorator_list)
            if node in outermost_defs
            else ()
        )
        has_local_decorator = any(
            type(decorator) is ast.Name and decorator.id in defs_by_name
            for decorator in decorators
        )
        for function in (
            {node}
            if has_local_decorator
            else defs_by_name.get(get_unqualified_name(node), set())
        ) - load_time_defs:
            load_time_defs.add(function)
            reachable_nodes += descendants(function.body)
    return load_time_defs


def find_side_effect_targets(tree: ast.Module) -> set[str]:
    """Return the names of objects that module-level code calls for side effects, uses as decorators or mutates."""
    targets = []
    for node in get_module_scope_nodes(tree):
        match node:
            case ast.Expr(ast.Call(target)) | ast.AugAssign(target):
                targets.append(target)
            case ast.Attribute(target, ctx=ast.Store()) | ast.Subscript(
                target, ctx=ast.Store()
            ):
                targets.append(target)
            case ast.AST(decorator_list=decorators):
                targets += (
                    getattr(decorator, "func", decorator) for decorator in decorators
                )
    return {node.id for node in descendants(targets) if type(node) is ast.Name}
