"""Only names that can reveal a missed import are looked up. All source files are synthetic."""

import re

from stubatlas.plans.dependencies import missed_dependencies
from tests.support import (
    NO_BROADCASTS,
    assert_rows_equal,
    settings,
    source_files,
    write_tables,
    written_plans,
)


def test_avoids_shuffling_all_facts_and_expanding_search_paths_for_external_packages(
    spark, odd
):
    with settings(spark, NO_BROADCASTS), written_plans() as plans:
        missed_dependencies(spark, odd.folder)
    assert (
        "MapInArrow" in plans[0]
        and "Exchange" not in plans[0].partition("MapInArrow")[0]
    )
    assert re.search(r"SortMergeJoin .*package#.*LeftSemi", plans[1])
    assert not re.search("Generate explode.(search_paths|prefixes)", plans[1])


def test_excludes_targets_resolved_by_another_import_or_bare_name(spark, tmp_path):
    files = dict.fromkeys(
        [
            "lib/tests/t.py",
            "lib/src/p/__init__.py",
            "lib/src/p/m.py",
            "a.b/c.py",
            "top.py",
        ],
        "",
    )
    files |= {
        "lib/both.py": "import p.m\nfrom lib.src.p.m import f",
        "lib/package.py": "import os\nfrom p import m",
        "lib/plain.py": "import a.b.c, top",
        "called.py": "from . import top\ntop.f()",
        "uncalled.py": "from . import top",
    }
    missed = missed_dependencies(
        spark, write_tables(tmp_path, source_files=source_files("r", files))
    )
    assert_rows_equal(
        missed.drop("root_id"),
        [
            ("lib/package.py", "lib/src/p/__init__.py"),
            ("lib/package.py", "lib/src/p/m.py"),
            ("lib/plain.py", "a.b/c.py"),
            ("uncalled.py", "top.py"),
        ],
    )


def test_handles_null_keys_null_content_and_duplicate_paths(spark, tmp_path):
    files = {
        "lib/tests/t.py": "",
        "lib/m.py": None,
        "top.py": "",
        "lib/user.py": "import m",
        None: "import lib.m",
    }
    rows = source_files("r", files) * 2 + source_files(None, files)
    rows += [
        ("r", "two.py", False, content, None)
        for content in ("from . import top\nimport lib.m", "import top", None)
    ]
    missed = missed_dependencies(spark, write_tables(tmp_path, source_files=rows))
    assert_rows_equal(
        missed, [("r", "lib/user.py", "lib/m.py"), ("r", "two.py", "lib/m.py")]
    )
