"""Skewed keys are split without changing results, and physical plans have the expected shape."""

import random
import re
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import array_repeat, col, explode, when, xxhash64

from stubatlas.jobs import JOBS
from stubatlas.operators.attempts import compute_assignment_outcomes
from stubatlas.scaling import tasks
from stubatlas.scaling.skew import lookup_join, split_by_group_size
from stubatlas.scaling.windows import (
    first_after,
    last_before,
    sum_before,
    with_running_aggregates,
)
from stubatlas.sources.storage import materialize
from stubatlas.sources.tables import read_table
from tests.brute_force.common import group_by
from tests.support import (
    NO_BROADCASTS,
    make_arrow_table,
    assert_rows_equal,
    settings,
    source_files,
    lower_task_limits,
)


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.parametrize("split", [False, True])
def test_running_aggregates_match_brute_force(spark, split):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaaaaabcd"), time, rng.choice([time] + [None] * 60))
        for time in range(400)
    ]
    rows.append(("a", None, 7))
    expected = []
    for group in group_by(
        sorted(rows, key=lambda row: -1 if row[1] is None else row[1]),
        lambda row: row[0],
    ).values():
        for index, row in enumerate(group):
            preceding, following = (
                [v for *_, v in frame if v is not None]
                for frame in (group[:index], group[index + 1 :])
            )
            expected.append(
                (
                    *row,
                    sum(preceding),
                    preceding[-1] if preceding else None,
                    following[0] if following else None,
                )
            )
    value = col("value")
    with lower_task_limits(spark) if split else nullcontext(), settings(
        spark, {"spark.sql.shuffle.partitions": 16}
    ):
        df = spark.createDataFrame(rows, "key string, time int, value int")
        result = with_running_aggregates(
            df,
            ["key"],
            ["time"],
            total=sum_before(value),
            last=last_before(value),
            next=first_after(value),
        )
        assert_rows_equal(result, expected)
        assert ("_range" in get_final_plan(result)) == split


@pytest.mark.parametrize(
    "job",
    [
        "test_report",
        "flaky_tests",
        "suite_regressions",
        "attempt_effect",
        "stub_lifetimes",
        "ingest_source_trees",
    ],
)
def test_splitting_large_groups_preserves_results(spark, sample, job):
    with lower_task_limits(spark):
        assert_rows_equal(JOBS[job](spark, sample.folder), sample.answers.of(job))


@pytest.mark.parametrize(
    "job",
    [
        "work_plan",
        "relevant_tests",
        "hidden_stub_dependencies",
        "change_impact",
        "blocked_functions",
        "inherited_testcases",
    ],
)
def test_partitioning_large_graphs_preserves_results(spark, sample, job):
    with lower_task_limits(spark, graph_rows=90):
        assert_rows_equal(JOBS[job](spark, sample.folder), sample.answers.of(job))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_applies_when_lookup_is_aggregated(spark, how):
    skew_conf = NO_BROADCASTS | {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    skewed_df = spark.range(90_000, numPartitions=8).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )
    with settings(spark, skew_conf):
        assert "skew=true" in get_final_plan(
            lookup_join(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)
        )


def test_lookup_join_broadcasts_small_lookup_but_not_exploded_rows(spark):
    keys_df = materialize(spark.range(200_000).withColumn("key", xxhash64("id")))
    exploded_df = keys_df.select(explode(array_repeat("key", 3)).alias("key"))

    def get_join_plan(lookup_df: DataFrame) -> str:
        return get_final_plan(
            lookup_join(exploded_df, lookup_df, ["key"]).groupBy().count()
        )

    with settings(spark, {"spark.sql.adaptive.autoBroadcastJoinThreshold": "100k"}):
        assert re.search(
            "BroadcastHashJoin.*BuildRight", get_join_plan(keys_df.filter("id < 200"))
        )
        assert "Broadcast" not in get_join_plan(keys_df)


def test_split_by_group_size_preserves_all_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",), ("b",)], "key string")
    small_df, large_df = split_by_group_size(df, ["key"], 2)
    assert (small_df.count(), large_df.count()) == (2, 3)
    assert split_by_group_size(df, ["key"], 3)[1] is None


@pytest.mark.parametrize(
    "job",
    [
        "find_libraries",
        "python_files",
        "owning_library",
        "module_index",
        "apply_exclusion_rules",
    ],
)
def test_path_jobs_prune_content_column(spark, sample, job):
    plan = get_final_plan(JOBS[job](spark, sample.folder))
    assert not re.search("content|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "job",
    [
        "stub_functions",
        "stubs_by_file",
        "library_progress",
        "dependency_lists",
        "uncollected_tests",
        "library_dependencies",
    ],
)
def test_content_is_parsed_once_and_never_shuffled_by_key(spark, sample, job):
    plan = get_final_plan(JOBS[job](spark, sample.folder))
    assert plan.count("MapInArrow") == 1
    assert not re.search(
        "content|CartesianProduct|NestedLoop", plan.partition("MapInArrow")[0]
    )


@pytest.mark.parametrize(
    ("n_first", "n_other", "is_shuffled"),
    [(3, 3, False), (300, 3, True), (0, 0, False)],
)
def test_content_is_repartitioned_only_when_input_files_are_skewed(
    spark, tmp_path, n_first, n_other, is_shuffled
):
    table_dir = tmp_path / "source_files.parquet"
    expected = []
    table_dir.mkdir()
    for part in range(spark.sparkContext.defaultParallelism):
        contents = {
            f"m{index}.py": "f()" for index in range(n_other if part else n_first)
        }
        edge_cases = (
            {"unread.py": None, "empty.py": "", None: "g()"} if contents else {}
        )
        rows = source_files(f"r{part}", contents | edge_cases) * 2
        pq.write_table(
            make_arrow_table("source_files", rows), table_dir / f"part-{part}.parquet"
        )
        expected += [(f"r{part}", path, "f") for path in contents]
    result = JOBS["name_references"](spark, str(tmp_path))
    assert_rows_equal(result, expected)
    assert (
        "RoundRobin" in result._jdf.queryExecution().sparkPlan().toString()
    ) == is_shuffled


def test_top_n_per_group_limit_is_applied_before_shuffle(spark, sample):
    outcomes = compute_assignment_outcomes(
        read_table(spark, sample.folder, "fill_attempts")
    )
    for result in (outcomes, JOBS["top_blocking_stubs"](spark, sample.folder)):
        assert re.search("WindowGroupLimit.*Partial", get_final_plan(result))


@pytest.mark.parametrize(
    "job",
    [
        "scan_tree",
        "ingest_source_trees",
        "validate_corpus",
        "source_facts",
        "localize_import",
        "write_sources",
        "rewrite_risky_files",
        "analyze_workspaces",
    ],
)
def test_content_is_shuffled_and_sorted_at_most_once(
    spark, odd, monkeypatch, capsys, job
):
    def wrap_with_explain(write):
        return lambda writer, *args: writer._df.explain("formatted") or write(
            writer, *args
        )

    # Force the large-corpus code path, which parses content in the scan stage without repartitioning.
    monkeypatch.setattr(tasks, "_SMALL_SCAN_BYTES_PER_CORE", 0)
    for name in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, name, wrap_with_explain(getattr(DataFrameWriter, name))
        )
    JOBS[job](spark, odd.folder)
    operators = re.findall(
        r"\(\d+\) (Exchange|Sort)\nInput (.*[ \[](?:content|raw_bytes)#.*)",
        capsys.readouterr().out,
    )
    # Ignore operators with a `problems` column, since they only process quarantined rows.
    assert [
        operator for operator, columns in operators if "problems#" not in columns
    ] == ["Exchange", "Sort"]
