"""Test that sketches stay within their error bounds and models predict holdout failures without data leakage."""

import math

import pytest

from stubatlas.plans import dependencies, learning, logs
from tests.brute_force.common import group_by
from tests.brute_force.logs import parse_seconds, get_run_summary
from tests.support import collect_rows

# Model name -> (prediction job, log table, minimum holdout ROC AUC).
MODELS = {
    "attempt_failure": (learning.predict_attempt_failure, "fill_attempts", 0.70),
    "test_failure": (learning.predict_test_failure, "test_runs", 0.65),
}


@pytest.mark.parametrize("tables", ["odd", "sample", "empty"])
def test_approx_distinct_names_is_within_five_percent(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    usages = dataset.answers.of("dependency_names")
    groups = {
        ("all", None): usages,
        **group_by(usages, lambda usage: ("root", usage[0])),
    }
    actual = collect_rows(dependencies.approx_distinct_names(spark, dataset.folder))
    assert len(actual) == len(groups)
    for grain, root, n_uses, n_names in actual:
        assert n_uses == len(groups[grain, root])
        assert n_names == pytest.approx(
            len({usage[2] for usage in groups[grain, root]}), rel=0.05, abs=2
        )


@pytest.mark.parametrize("tables", ["odd", "large_sample", "empty"])
def test_approx_quantiles_are_within_rank_error(spark, request, tables):
    dataset = request.getfixturevalue(tables)
    timed_runs = [
        run
        for run in set(dataset.tables["test_runs"])
        if parse_seconds(get_run_summary(run)) is not None
    ]
    groups = group_by(
        timed_runs,
        lambda run: (run.root_id, "suite" if run.test_id is None else "single"),
    )
    actual = collect_rows(logs.approx_run_seconds(spark, dataset.folder))
    assert len(actual) == len(groups)
    for root, scope, n_runs, *estimates in actual:
        durations = sorted(
            parse_seconds(get_run_summary(run)) for run in groups[root, scope]
        )
        assert n_runs == len(durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * n_runs)
            max_rank = math.ceil((quantile + 0.005) * n_runs)
            assert estimate in durations[max(min_rank - 1, 0) : max_rank]


def held_out(log_rows: list) -> dict[int, bool]:
    holdout_rows = [
        row
        for row in log_rows
        if row.started_at >= learning.DEFAULT_CUTOFF
        and getattr(row, "test_id", "") is not None
    ]
    return {row[0]: row.exit_code != 0 for row in holdout_rows}


@pytest.mark.parametrize("model", MODELS)
def test_holdout_auc_meets_threshold_and_is_reported(
    spark, large_sample, tmp_path, model
):
    job, log_table, min_auc = MODELS[model]
    predictions = collect_rows(job(spark, large_sample.folder, str(tmp_path)))
    assert sorted(row[:2] for row in predictions) == sorted(
        held_out(large_sample.tables[log_table]).items()
    )
    positive_scores, negative_scores = (
        [p_fail for _, failed, p_fail in predictions if failed == label]
        for label in (True, False)
    )
    auc = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    ) / (len(positive_scores) * len(negative_scores))
    assert auc >= min_auc
    assert spark.read.parquet(
        f"{tmp_path}/{model}_quality.parquet"
    ).first().roc_auc == pytest.approx(auc, abs=1e-3)


@pytest.mark.parametrize("model", MODELS)
def test_predictions_have_no_label_leakage_and_ignore_row_order(
    spark, sample, make_dataset, model
):
    job, log_table, _ = MODELS[model]
    start_times = {row[0]: row.started_at for row in sample.tables[log_table]}
    baseline = sorted(
        collect_rows(job(spark, sample.folder)), key=lambda row: start_times[row[0]]
    )
    flip_cutoff = start_times[baseline[len(baseline) // 2][0]]
    flipped_rows = [
        (
            row._replace(exit_code=int(row.exit_code == 0))
            if row.started_at >= flip_cutoff
            else row
        )
        for row in sample.tables[log_table]
    ]
    scores_after_flip = {
        row[0]: row[2]
        for row in collect_rows(
            job(
                spark,
                make_dataset(**sample.tables | {log_table: flipped_rows[::-1]}).folder,
            )
        )
    }
    assert all(
        scores_after_flip[row_id] == p_fail
        for row_id, _, p_fail in baseline
        if start_times[row_id] <= flip_cutoff
    )


@pytest.mark.parametrize("model", MODELS)
def test_predicts_default_probability_without_training_data(
    spark, odd, make_dataset, model
):
    job, log_table, _ = MODELS[model]
    holdout_rows = [
        row
        for row in odd.tables[log_table]
        if row[0] in held_out(odd.tables[log_table])
    ]
    assert [
        row[2]
        for row in collect_rows(
            job(spark, make_dataset(**{log_table: holdout_rows}).folder)
        )
    ] == [0.5]
