"""All facts for a file are extracted in a single traversal of its expressions. The source code is synthetic."""

from collections import Counter

from stubatlas.operators.facts import _describe_files
from stubatlas.plans.catalogs import source_facts
from stubatlas.syntax import outline, scopes, trees
from tests.support import assert_rows_equal, source_files, write_tables

_COLUMNS = dict(map(outline.outline_column, outline.ALL_PARTS))


def parse_outline(content: str) -> dict[str, list]:
    ((_, _, *parts),) = _describe_files(list(_COLUMNS.values()), [(content,)])
    return dict(zip(_COLUMNS, parts, strict=True))


def test_no_expression_is_visited_twice(monkeypatch):
    visit_counts = Counter()
    original_descendants = trees.descendants

    def spy_descendants(*args) -> list:
        nodes = original_descendants(*args)
        visit_counts.update(node for node in nodes if trees.get_unqualified_name(node))
        return nodes

    for module in (outline, scopes, trees):
        monkeypatch.setattr(module, "descendants", spy_descendants, raising=False)
    parse_outline(
        "x = f(a.b)\nclass C(B):\n    def m(self):\n        return g(self.y)\nasync def h():\n    i()"
    )
    assert set(visit_counts.values()) == {1}


def test_function_facts_include_names_from_signature_and_nested_functions():
    inner = "def inner(): run(getattr(c, 'd'), 'e.f', 'g')"
    facts = parse_outline(f"@wrap(a.b)\ndef outer(x=default()):\n    {inner}\nh.i()")
    (*_, outer_calls, outer_mentions), (*_, inner_calls, inner_mentions) = facts[
        "functions"
    ]
    assert (inner_calls, inner_mentions) == (
        ["getattr", "run"],
        ["c", "getattr", "run"],
    )
    assert outer_calls == ["default", "getattr", "run", "wrap"]
    assert outer_mentions == ["a", "b", "c", "default", "getattr", "run", "wrap"]
    assert facts["refs"] == ["a", "default", "getattr", "h", "run", "wrap"]
    assert facts["attributes"] == [("a", "b"), ("c", "d"), ("e", "f"), ("h", "i")]


def test_handles_null_keys_null_content_and_duplicate_rows(spark, tmp_path):
    files = (
        source_files(
            "r",
            {
                "empty.py": "",
                "unread.py": None,
                "bad.py": "f(",
                "a.py": "f()",
                None: "g()",
            },
        )
        * 2
    )
    facts = source_facts(
        spark,
        write_tables(
            tmp_path, source_files=files + source_files(None, {"a.py": "h()"})
        ),
    )
    assert_rows_equal(
        facts.select("root_id", "path", "status", "refs"),
        [
            ("r", "empty.py", "ok", []),
            ("r", "unread.py", "read_error", []),
            ("r", "bad.py", "syntax_error", []),
            ("r", "a.py", "ok", ["f"]),
            (None, "a.py", "ok", ["h"]),
        ],
    )
