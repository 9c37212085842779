"""Test that imports are validated before and after edits without shuffling the corpus for each. All files are synthetic."""

import re

from stubatlas.plans.review import broken_imports
from tests.support import (
    NO_BROADCASTS,
    assert_rows_equal,
    timestamp_at,
    settings,
    source_files,
    write_tables,
    written_plans,
)


def make_edit(
    edit_id: int, path: str, content: str | None, is_delete: bool | None = False
) -> tuple:
    return (
        edit_id,
        "r",
        path,
        is_delete,
        content,
        None,
        None,
        timestamp_at(edit_id),
        timestamp_at(edit_id),
    )


def test_fact_arrays_are_not_shuffle_keys_and_bindings_explode_only_for_star_imports(
    spark, odd
):
    with settings(spark, NO_BROADCASTS), written_plans() as plans:
        broken_imports(spark, odd.folder)
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*(imports|bindings)#", "".join(plans)
    )
    (explode_plan,) = [plan for plan in plans if "Generate explode(bindings" in plan]
    assert re.search("Filter .*is_starred", explode_plan)


def test_module_name_resolves_to_shadowed_file_after_delete(spark, tmp_path):
    files = {"a/b.py": "x = 1", "a.b.py": "y = 1", "user.py": "from a.b import x, y, z"}
    deletion = make_edit(1, "a/b.py", "x = 1", is_delete=True)
    folder = write_tables(
        tmp_path, source_files=source_files("r", files), file_edits=[deletion]
    )
    expected = [
        ("r", "user.py", "a.b", name, "name_missing", name == "x") for name in "xz"
    ]
    assert_rows_equal(broken_imports(spark, folder), expected)


def test_handles_null_keys_null_content_and_duplicate_paths(spark, tmp_path):
    importer_source = "from two import x, y, z\nfrom two import *\nfrom unread import a\nfrom left import b\nfrom never import c"
    files = (
        source_files(
            "r",
            {
                "user.py": importer_source,
                "unread.py": None,
                "left.py": "b = 1",
                "empty.py": "",
                None: importer_source,
            },
        )
        * 2
    )
    files += [
        ("r", "two.py", False, content, None) for content in ("x = 1", "y = 1", None)
    ]
    files += source_files(None, {"user.py": importer_source, "unread.py": None})
    files += source_files("unedited", {"user.py": importer_source, "unread.py": None})
    edits = [
        make_edit(1, "left.py", "b = 1", None),
        make_edit(2, "never.py", "from left import b", True),
    ] * 2
    assert_rows_equal(
        broken_imports(
            spark, write_tables(tmp_path, source_files=files, file_edits=edits)
        ),
        [
            ("r", "user.py", "two", "z", "name_missing", False),
            ("r", "user.py", "two", "*", "module_broken", False),
            ("r", "user.py", "unread", "a", "module_broken", False),
            ("r", "user.py", "left", "b", "module_gone", True),
            ("unedited", "user.py", "unread", "a", "module_broken", False),
        ],
    )
