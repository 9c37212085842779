"""Edge cases for each rule, with hand-computed expected values."""

from pyspark.sql.functions import col

from stubatlas.plans import (
    catalogs,
    dependencies,
    discovery,
    graphs,
    logs,
    planning,
    rewriting,
)
from stubatlas.settings import Exclusions, ImportLine, RiskRule
from tests.odd_rows import STUB_SOURCE, run
from tests.support import assert_rows_equal, collect_rows, source_files


def filter_first_root(df, **filters):
    for column, value in {"root_id": "one", **filters}.items():
        df = df.filter(col(column) == value).drop(column)
    return df


def test_finds_nested_libraries_and_skips_virtualenvs(spark, odd):
    libraries = {
        path
        for path, _ in collect_rows(
            filter_first_root(discovery.find_libraries(spark, odd.folder))
        )
    }
    assert libraries == {"a", "a/core", "a/build/e", "b/core", "d/"}
    unfiltered = {
        path
        for path, _ in collect_rows(
            filter_first_root(discovery.library_dirs(spark, odd.folder))
        )
    }
    assert unfiltered - libraries == {"a/venv/d"}


def test_stub_detection_requires_direct_raise_of_call_expression(spark, odd):
    report = filter_first_root(
        catalogs.stub_report(spark, odd.folder), rel_path="pkg/forms.py"
    )
    assert_rows_equal(report, [("a", "a", "__len__, dotted, inner, late, plain, run")])


def test_identifiers_follow_python_unicode_normalization(spark, odd):
    assert_rows_equal(
        filter_first_root(
            catalogs.stub_functions(spark, odd.folder), path="a/pkg/_wide.py"
        ),
        [(1, "test_fi", None)],
    )


def test_catalog_lists_methods_twice_in_breadth_first_order(spark, odd):
    catalog = filter_first_root(
        catalogs.test_catalog(spark, odd.folder),
        library_path="a",
        rel_path="tests/test_x.py",
    )
    functions = "top one two one one inner tried else finally conditional deep handler case".split()
    classes = [("A", ["test_one", "test_one"]), ("Inner", ["test_deep"])]
    assert_rows_equal(catalog, [(classes, [f"test_{name}" for name in functions])])


def test_invalid_files_report_a_reason_without_failing_the_job(spark, odd):
    errors = filter_first_root(rewriting.file_errors(spark, odd.folder)).filter(
        col("path").startswith("a/bad/")
    )
    assert {path[6:-3]: reason for path, reason, _ in collect_rows(errors)} == {
        "unreadable": "read_error",
        "silent": "read_error",
        "blank_error": "read_error",
        "syntax": "syntax_error",
        "mark": "syntax_error",
        "nul": "syntax_error",
        "deep": "too_complex",
    }


def test_names_resolve_only_by_exact_module_name(spark, odd):
    def collect_for_importer(job):
        return {
            value
            for (value,) in collect_rows(
                filter_first_root(job(spark, odd.folder), path="a/pkg/m.py")
            )
        }

    assert collect_for_importer(dependencies.module_imports) == {
        "a",
        "os",
        "numpy",
        "a.pkg.x",
        "pkg.p",
        "a.y.z",
        "a.pkg",
        "t",
        "",
        "s",
    }
    # The file ".py" has an empty module name, which is what "from ... import t" resolves to.
    assert collect_for_importer(dependencies.dependency_edges) == {
        "a/pkg/x.py",
        "a/y/z.py",
        "t.py",
        ".py",
    }
    assert collect_for_importer(dependencies.missed_dependencies) == {
        "a/pkg/p.py",
        "a/pkg/q.py",
        "a/pkg/__init__.py",
        "a/src/s/inner.py",
    }


def test_cycle_breaking_drops_all_dependencies_of_smallest_path_in_scc(spark, odd):
    order = sorted(
        collect_rows(graphs.topological_order(spark, odd.folder)),
        key=lambda row: row[3],
    )

    def format_order(root):
        return " ".join(
            f"{path}{level}{'*' * cycle_broken}"
            for root_id, path, level, _, cycle_broken in order
            if root_id == root
        )

    assert format_order("diamond") == "d0 e0 b1 c1 a2"
    assert format_order("victim loses all") == "a0* c0 d0 e0 b1"
    assert format_order("two passes") == "a0* b0* d0 e0 c1"
    assert format_order("bridge") == "a0* d0* c1 e1 b2"


def test_import_is_localized_only_when_safe(spark, odd):
    results = {
        path: (content, status)
        for path, content, status in collect_rows(
            filter_first_root(rewriting.localize_import(spark, odd.folder))
        )
    }
    refused = {
        path[6:-3] for path, (_, status) in results.items() if status == "refused"
    }
    assert refused == {
        "annotation",
        "base",
        "lambda",
        "coroutine",
        "one line",
        "semicolon",
        "continued",
    }
    method_source, _ = results["a/pkg/method.py"]
    assert (
        '"""Doc."""\n        # note\n        from .tensor import Tensor\n        return'
        in method_source
    )
    assert (
        "):\n\tfrom .tensor import Tensor\n\treturn" in results["a/pkg/signature.py"][0]
    )
    assert (
        "def f():\n    from .tensor import Tensor\n    @("
        in results["a/pkg/nested.py"][0]
    )
    assert (
        results["a/pkg/two names.py"][1]
        == results["a/pkg/other name.py"][1]
        == "unchanged"
    )


def test_rewrite_preserves_stubs_and_is_idempotent(spark, odd, tmp_path):
    first_pass = rewriting.rewrite_risky_files(spark, odd.folder, str(tmp_path))
    second_pass = rewriting.rewrite_risky_files(spark, str(tmp_path))
    assert_rows_equal(
        second_pass.drop("rewrite_status"),
        collect_rows(first_pass.drop("rewrite_status")),
    )
    assert_rows_equal(
        catalogs.stub_report(spark, str(tmp_path)), odd.answers.of("stub_report")
    )
    refusals = spark.read.parquet(f"{tmp_path}/rewrites.parquet").select(
        "root_id", "path", "refusal"
    )
    assert_rows_equal(
        filter_first_root(refusals, path="a/pkg/coroutine.py"),
        [("Tensor is mentioned in an async def",)],
    )


def test_summary_is_last_line_with_counts_and_does_not_affect_pass_status(
    spark, make_dataset
):
    runs = [
        run(1, 0, 0, "..\n2 passed in 0.1s\r\n"),
        run(2, 0, 0, "1 failed in 1s\n", "3 warnings emitted\n"),
        run(3, 0, 2, "1 error, 3 skipped, 1 xpassed, 1 warning"),
        run(4, 0, None, "2 passed", "boom"),
    ]
    results = logs.run_results(spark, make_dataset(test_runs=runs).folder).select(
        "run_id", "summary", "passed"
    )
    assert_rows_equal(
        results,
        [
            (1, "2 passed in 0.1s", True),
            (2, "3 warnings emitted", True),
            (3, "", False),
            (4, "2 passedboom", False),
        ],
    )


def test_exclusions_and_task_template_are_configurable(spark, make_dataset):
    paths = [
        "venv/tests/a.py",
        "venv/__init__.py",
        "venv/gen_b.py",
        "venv/old/c.py",
        "vendor/tests/d.py",
    ]
    folder = make_dataset(
        source_files=source_files("one", dict.fromkeys(paths, STUB_SOURCE))
    ).folder
    exclusions = Exclusions(
        library_dirs=("vendor",), names=("a.py",), dirs=("old",), globs=("gen_*",)
    )
    plan = planning.work_plan(
        spark, folder, exclusions=exclusions, template="%2$s of %1$s"
    )
    assert_rows_equal(plan.select("task_text"), [("todo of __init__.py",)])
    assert discovery.python_files(
        spark, folder, exclusions=Exclusions((), (), (), ())
    ).count() == len(paths)


def test_risk_rule_and_import_line_are_configurable(spark, make_dataset):
    header = "from app.db import x\nfrom app.views import y\n"
    import_line = "from app.models import User\n"
    contents = {
        "lib/tests/both.py": f"{header}{import_line}def f():\n    User\n{STUB_SOURCE}",
        "lib/one.py": f"from app.db import x\n{import_line}{STUB_SOURCE}",
    }
    folder = make_dataset(source_files=source_files("one", contents)).folder
    result = rewriting.rewrite_risky_files(
        spark,
        folder,
        rule=RiskRule("app.", ("db", "views")),
        line=ImportLine("app.models", "User"),
    )
    assert_rows_equal(
        result.select("content"),
        [
            (f"{header}def f():\n    {import_line}    User\n{STUB_SOURCE}",),
            (contents["lib/one.py"],),
        ],
    )
