"""Brute-force syntax analysis of individual files using only ``ast.walk`` for traversal."""

import ast
import re
import warnings
from functools import cache

FUNCTION_DEF_TYPES = (ast.FunctionDef, ast.AsyncFunctionDef)
IMPORT_LINE = "from .tensor import Tensor"


@cache
def parsed(content: str | None) -> tuple[str, ast.Module]:
    empty_module = ast.parse("")
    if content is None:
        return "read_error", empty_module
    try:
        with warnings.catch_warnings(action="ignore"):
            return "ok", ast.parse(content)
    except (MemoryError, RecursionError):
        return "too_complex", empty_module
    except (SyntaxError, ValueError):
        return "syntax_error", empty_module


def get_parse_status(content):
    return parsed(content)[0]


def nodes(content, node_types):
    """Return the AST nodes of the given types in breadth-first order."""
    return [
        node for node in ast.walk(parsed(content)[1]) if isinstance(node, node_types)
    ]


def sort_by_position(ast_nodes):
    return sorted(ast_nodes, key=lambda node: (node.lineno, node.col_offset))


def tail(node):
    return (
        node.id
        if isinstance(node, ast.Name)
        else node.attr if isinstance(node, ast.Attribute) else None
    )


def get_raised_exceptions(function):
    return [
        statement.exc for statement in function.body if isinstance(statement, ast.Raise)
    ]


def raised_calls(function):
    return [
        tail(exc.func)
        for exc in get_raised_exceptions(function)
        if isinstance(exc, ast.Call) and tail(exc.func)
    ]


@cache
def stub_defs(content):
    special_methods = ("__init__", "__call__", "__str__", "__repr__")
    defs = nodes(content, ast.FunctionDef)
    return [
        node
        for node in defs
        if node.name not in special_methods
        and "NotImplementedError" in raised_calls(node)
    ]


@cache
def stubs(content):
    return sorted({node.name for node in stub_defs(content)})


def filter_test_functions(ast_nodes):
    return [
        node
        for node in ast_nodes
        if isinstance(node, ast.FunctionDef) and node.name.startswith("test_")
    ]


def find_test_functions(content):
    return filter_test_functions(nodes(content, FUNCTION_DEF_TYPES))


def get_simple_base_names(node):
    simple_bases = [
        b
        for b in node.bases
        if isinstance(b.value if isinstance(b, ast.Attribute) else b, ast.Name)
    ]
    return [ast.unparse(base) for base in simple_bases]


def is_testcase(node):
    return bool({"TestCase", "unittest.TestCase"} & set(get_simple_base_names(node)))


def find_testcase_classes(content):
    return [node for node in nodes(content, ast.ClassDef) if is_testcase(node)]


def find_references(roots, name):
    return [node for root in roots for node in ast.walk(root) if tail(node) == name]


def parse_imports(content):
    """Return (is_from, module, level, imported names) for each import, in source order."""
    imports = []
    for node in sort_by_position(nodes(content, (ast.Import, ast.ImportFrom))):
        names = [alias.name for alias in node.names]
        if isinstance(node, ast.Import):
            imports += [(False, name, 0, []) for name in names]
        else:
            imports.append((True, node.module, node.level, names))
    return imports


def resolve_relative_import(path, module, level):
    parts = re.split(r"[/.]", path[:-3])
    if level == 0:
        return module
    return (
        None
        if level > len(parts)
        else ".".join(parts[: len(parts) - level] + ([module] if module else []))
    )


def get_imported_names(path, content):
    names = {
        (
            resolve_relative_import(path, module, level)
            if is_from
            else module.split(".")[0]
        )
        for is_from, module, level, _ in parse_imports(content)
    }
    return names - {None}


def get_used_names(content):
    base_exprs = [call.func for call in nodes(content, ast.Call)] + [
        attr.value for attr in nodes(content, ast.Attribute)
    ]
    return {expr.id for expr in base_exprs if isinstance(expr, ast.Name)}


def find_risky_modules(content):
    minitorch_modules = {
        module
        for is_from, module, *_ in parse_imports(content)
        if is_from and (module or "").startswith("minitorch")
    }
    return (
        sorted(minitorch_modules)
        if any("tensor_functions" in module for module in minitorch_modules)
        else []
    )


def classify_placeholder(function):
    if "NotImplementedError" in raised_calls(function):
        return (
            "async" if isinstance(function, ast.AsyncFunctionDef) else "special_method"
        )
    if "NotImplementedError" in map(tail, get_raised_exceptions(function)):
        return "bare_raise"
    body = function.body[ast.get_docstring(function) is not None :]
    return (
        "empty_body"
        if all(ast.unparse(statement) in ("pass", "...") for statement in body)
        else None
    )


def strip_risky_imports(content):
    if content is None:
        return None, 0
    lines = content.split("\n")
    filtered_lines = [
        line for line in lines if line.partition("#")[0].rstrip(" \t") != IMPORT_LINE
    ]
    return "\n".join(filtered_lines), len(lines) - len(filtered_lines)


def localize_imports(content):
    text, n_removed = strip_risky_imports(content)
    if get_parse_status(content) != "ok" or not n_removed:
        return content, "unchanged"
    defs = nodes(text, FUNCTION_DEF_TYPES)
    function_body_refs = {
        node for function in defs for node in find_references(function.body, "Tensor")
    }
    import_time_refs = (
        set(find_references([parsed(text)[1]], "Tensor")) - function_body_refs
    )
    if (
        get_parse_status(text) != "ok"
        or import_time_refs
        or find_references(nodes(text, ast.AsyncFunctionDef), "Tensor")
    ):
        return content, "refused"
    lines = re.split(r"(?<=\n)|(?<=\r)(?!\n)", text)
    referencing_defs = [
        function for function in defs if find_references(function.body, "Tensor")
    ]
    first_statements = [
        function.body[ast.get_docstring(function) is not None]
        for function in referencing_defs
    ]
    for statement in reversed(sort_by_position(first_statements)):
        insert_index = statement.lineno - 1
        indentation = lines[insert_index].encode()[: statement.col_offset].decode()
        if indentation.strip():
            return content, "refused"
        if getattr(statement, "decorator_list", None):
            insert_index = max(
                i
                for i in range(statement.decorator_list[0].lineno)
                if lines[i].strip().startswith("@")
            )
        lines.insert(insert_index, f"{indentation}{IMPORT_LINE}\n")
    return (
        ("".join(lines), "rewritten")
        if get_parse_status("".join(lines)) == "ok"
        else (content, "refused")
    )
