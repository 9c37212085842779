import pytest
from pyspark.sql.functions import xxhash64

from stubatlas.llm.sampling import sample_by_hash


@pytest.mark.parametrize(
    ("n_rows", "size"), [(0, 5), (3, 5), (200_000, 1), (200_000, 500)]
)
def test_sample_matches_top_n_of_full_sort(spark, n_rows, size):
    df = spark.range(n_rows, numPartitions=7)
    assert sample_by_hash(df, "id", size, n_rows).collect() == df.orderBy(
        xxhash64("id")
    ).head(size)


def test_prefilter_bounds_sort_input_on_large_table(spark):
    sample_df = sample_by_hash(
        spark.range(2_000_000, numPartitions=40), "id", 500, 2_000_000
    )
    assert len(sample_df.collect()) == 500
    plan_node = sample_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Filter":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numOutputRows").value() < 1500
