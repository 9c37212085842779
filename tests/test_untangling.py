"""Runtime import cycles are removed where it is safe to do so, and the rewritten code still works."""

import ast
import subprocess
import sys

import pytest

from stubatlas.plans import rewriting
from tests.brute_force import syntax
from tests.support import (
    assert_rows_equal,
    find_broadcast_explodes,
    collect_rows,
    source_files,
    written_plans,
)

# Synthetic package with a failing circular import: "base" uses "shapes" only in a function; "shapes" extends "base".
CIRCULAR_PACKAGE = {
    "pkg/__init__.py": "",
    "pkg/base.py": (
        "from .shapes import (\n    Square as S,\n)\nclass Shape:\n    def unit(self):\n        return S().name\n"
    ),
    "pkg/shapes.py": "from pkg.base import Shape\nclass Square(Shape):\n    name = 'square'\n",
    "pkg/vain.py": "from .vain import f\ndef f():\n    return f\n",
    "pkg/bystander.py": "from .base import Shape\ndef f():\n    return Shape\n",
}
# Synthetic packages where moving an import is unsafe. Each case is (a.py, b.py, program, refusal reason for a.py).
_HELPER_CALLER_SOURCE = "from .b import helper\ndef use():\n    return helper()\n"
_HELPER_SOURCE = (
    "from . import a\nOWNER = a.__name__\ndef helper():\n    return 'helped'\n"
)
_PLUGIN_SOURCE = "from .a import REG\nclass Plugin:\n    pass\nREG.append(Plugin)\n"
_PLUGIN_COUNT_PROGRAM = "from pkg.a import REG\nprint(len(REG))"
_FACTORY_SOURCE = (
    "from .b import B\ndef make():\n    return B()\nX = make()\nclass A:\n    pass\n"
)
_SUBCLASS_SOURCE = "from .a import A\nclass B(A):\n    pass\n"
UNSAFE_REWRITE_CASES = {
    "attribute": (
        _HELPER_CALLER_SOURCE,
        _HELPER_SOURCE,
        "from pkg import a as m\nn = m\nprint(n.helper())",
        "as an attribute",
    ),
    "dotted attribute": (
        _HELPER_CALLER_SOURCE,
        _HELPER_SOURCE,
        "import pkg.first\nprint(pkg.a.helper())",
        "as an attribute",
    ),
    "unread": (
        "REG = []\nfrom .b import Plugin\n",
        _PLUGIN_SOURCE,
        _PLUGIN_COUNT_PROGRAM,
        "only for its side",
    ),
    "registry": (
        "REG = []\nfrom .b import Plugin\ndef default():\n    return Plugin\n",
        _PLUGIN_SOURCE,
        _PLUGIN_COUNT_PROGRAM,
        "side effects on this file",
    ),
    "called on load": (
        _FACTORY_SOURCE,
        _SUBCLASS_SOURCE,
        "import pkg.first",
        "while the module loads",
    ),
}
SHAPES_PROGRAM = "import pkg.vain; from pkg.base import Shape; print(Shape().unit())"


def run_with_package(
    work_dir, sources: dict[str, str], program: str = SHAPES_PROGRAM
) -> subprocess.CompletedProcess:
    for path, content in sources.items():
        (work_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (work_dir / path).write_text(content)
    return subprocess.run(
        [sys.executable, "-c", program],
        cwd=work_dir,
        capture_output=True,
        text=True,
        timeout=60,
    )


def test_rewrite_fixes_circular_import_error(spark, make_dataset, tmp_path):
    input_dir = make_dataset(
        source_files=source_files("r", CIRCULAR_PACKAGE) * 2
    ).folder
    report_df = rewriting.untangle_import_cycles(spark, input_dir, f"{tmp_path}/out")
    expected = [
        ("pkg/base.py", "rewritten", [1], False),
        ("pkg/shapes.py", "unchanged", [], False),
    ]
    expected.append(("pkg/vain.py", "rewritten", [1], False))
    assert_rows_equal(
        report_df.select("path", "rewrite_status", "moved_lines", "still_on_cycle"),
        expected,
    )
    rewritten = dict(
        collect_rows(
            spark.read.parquet(f"{tmp_path}/out/source_files.parquet").select(
                "path", "content"
            )
        )
    )
    assert (
        "circular import"
        in run_with_package(tmp_path / "before", CIRCULAR_PACKAGE).stderr
    )
    assert run_with_package(tmp_path / "after", rewritten).stdout == "square\n"


def test_unsafe_rewrites_are_refused_with_a_reason(spark, make_dataset, tmp_path):
    packages = {
        name: {
            "pkg/__init__.py": "",
            "pkg/first.py": "import pkg.a",
            "pkg/a.py": a,
            "pkg/b.py": b,
            "main.py": program,
        }
        for name, (a, b, program, _) in UNSAFE_REWRITE_CASES.items()
    }
    input_dir = make_dataset(
        source_files=[row for item in packages.items() for row in source_files(*item)]
    ).folder
    report_df = rewriting.untangle_import_cycles(
        spark, input_dir, f"{tmp_path}/out"
    ).filter("path = 'pkg/a.py'")
    refused_df = report_df.filter("rewrite_status = 'refused' AND still_on_cycle")
    refusal_reasons = dict(collect_rows(refused_df.select("root_id", "refusal")))
    output_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/out/source_files.parquet")
    )
    for name, (*_, program, reason) in UNSAFE_REWRITE_CASES.items():
        assert reason in refusal_reasons.get(name, ""), name
        rewritten = {
            path: content
            for root_id, path, _, content, _ in output_rows
            if root_id == name
        }
        baseline = run_with_package(tmp_path / name / "before", packages[name], program)
        assert (
            run_with_package(tmp_path / name / "after", rewritten, program).stdout
            == baseline.stdout
        )
        assert bool(baseline.stdout) == (name != "called on load")


def test_parsed_facts_are_written_without_shuffle_and_not_broadcast_after_explode(
    spark, make_dataset, tmp_path
):
    sources = {
        f"outer/lib/src/{path}": content for path, content in CIRCULAR_PACKAGE.items()
    }
    sources |= {"outer/tests/test_a.py": "", "outer/lib/tests/test_b.py": ""}
    input_dir = make_dataset(source_files=source_files("r", sources) * 2).folder
    with written_plans() as plans:
        report_df = rewriting.untangle_import_cycles(spark, input_dir, str(tmp_path))
    assert (
        "MapInArrow" in plans[0]
        and "Exchange" not in plans[0].partition("MapInArrow")[0]
    )
    fact_columns = ("imports", "attributes", "bindings")
    assert [
        node
        for node in find_broadcast_explodes(plans)
        if any(column in node for column in fact_columns)
    ] == []
    moved_lines = {"base": [1], "shapes": [], "vain": [1]}
    expected = [
        (f"outer/lib/src/pkg/{name}.py", lines) for name, lines in moved_lines.items()
    ]
    assert_rows_equal(report_df.select("path", "moved_lines"), expected)


def dump_ast_without_imports(content: str) -> str:
    tree = ast.parse(content)
    for node in ast.walk(tree):
        if isinstance(node, (ast.Module, *syntax.FUNCTION_DEF_TYPES)):
            node.body = [
                statement
                for statement in node.body
                if not isinstance(statement, (ast.Import, ast.ImportFrom))
            ]
    return ast.dump(tree)


@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
def test_rewrite_moves_only_imports_and_leaves_only_reported_cycles(
    spark, request, tmp_path, tables
):
    dataset = request.getfixturevalue(tables)
    report_df = rewriting.untangle_import_cycles(spark, dataset.folder, str(tmp_path))
    rewritten_df = report_df.filter("rewrite_status = 'rewritten'").select(
        "root_id", "path", "new_content"
    )
    for root_id, path, content in collect_rows(rewritten_df):
        assert dump_ast_without_imports(content) == dump_ast_without_imports(
            dataset.answers.corpus.text[root_id, path]
        )
    rerun_df = rewriting.untangle_import_cycles(spark, str(tmp_path)).select(
        "root_id", "path", "rewrite_status"
    )
    assert_rows_equal(
        rerun_df,
        [
            (*key, "refused")
            for key in collect_rows(
                report_df.filter("still_on_cycle").select("root_id", "path")
            )
        ],
    )
