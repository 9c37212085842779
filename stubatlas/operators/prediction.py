"""Predict the failure probability of attempts and test runs using logistic regression on point-in-time features.

Each feature is discretized to a few dozen values. Training counts the examples per combination in a single pass,
then fits with those counts as weights. The counts are independent of partitioning, so the model is too.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    concat,
    count,
    count_if,
    isnull,
    least,
    length,
    lit,
    log,
    log1p,
    pmod,
    regexp_count,
    sequence,
    signum,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stubatlas.functions.definitions import STUB_EXCEPTION
from stubatlas.functions.run_output import succeeded
from stubatlas.keys import FILE_KEY, LIBRARY_KEY, TEST_KEY
from stubatlas.operators.planning import with_path
from stubatlas.operators.runs import filter_single_test_runs, get_run_verdicts
from stubatlas.scaling.skew import lookup_join
from stubatlas.scaling.windows import last_before, sum_before, with_running_aggregates
from stubatlas.sources.storage import materialize

# Assistant profiles are hashed into this many one-hot buckets, so new profiles do not change the feature layout.
_ASSISTANT_BUCKETS = 64
N_ATTEMPT_FEATURES = 4 + _ASSISTANT_BUCKETS
N_RUN_FEATURES = 4


def _round_to_step(value: Column, step: float) -> Column:
    return F.round(value / step) * step


def build_attempt_examples(attempts: DataFrame, files: DataFrame) -> DataFrame:
    """Return each distinct attempt with started_at, ``failed`` and ``features`` (profile, file stats, prior attempts)."""
    failed = (~succeeded("exit_code")).alias("failed")
    examples = (
        with_path(attempts)
        .select("attempt_id", *FILE_KEY, "started_at", "assistant", failed)
        .distinct()
    )
    examples = with_running_aggregates(
        examples,
        FILE_KEY,
        ["started_at", "attempt_id"],
        earlier_tries=sum_before(lit(1)),
    )
    # A regex count of the stub exception is nearly as good a predictor as parsing for stubs, and far cheaper.
    n_stubs = regexp_count("content", lit(rf"{STUB_EXCEPTION}\(")).alias("n_stubs")
    file_stats = (
        files.filter(~col("is_dir"))
        .select(*FILE_KEY, length("content").alias("n_chars"), n_stubs)
        .distinct()
    )
    bucket = pmod(xxhash64("assistant"), lit(_ASSISTANT_BUCKETS))
    numeric_features = array(
        _round_to_step(log1p(zeroifnull("n_chars")), 0.25),
        _round_to_step(log1p(zeroifnull("n_stubs")), 0.25),
        least("earlier_tries", lit(3)),
        isnull("n_chars").cast("int"),
    )
    assistant_one_hot = transform(
        sequence(lit(0), lit(_ASSISTANT_BUCKETS - 1)),
        lambda i: (i == bucket).cast("double"),
    )
    features = concat(numeric_features, assistant_one_hot).alias("features")
    return lookup_join(examples, file_stats, FILE_KEY, "left").select(
        "attempt_id", "started_at", "failed", features
    )


def _with_history_features(
    runs: DataFrame, history: DataFrame, keys: list[str], output_column: str
) -> DataFrame:
    """Add features computed from runs with the same ``keys`` that started strictly earlier.

    Runs are aggregated by start time first, to prevent label leakage between runs with the same timestamp.
    """
    timestamp_key = [*keys, "started_at"]
    outcome_counts = history.groupBy(*timestamp_key).agg(
        count_if("passed").alias("good"), count_if(~col("passed")).alias("bad")
    )
    outcome_counts = with_running_aggregates(
        outcome_counts,
        keys,
        ["started_at"],
        n_good=sum_before(col("good")),
        n_bad=sum_before(col("bad")),
        last_verdict=last_before(signum(col("bad") - col("good"))),
    )
    log_odds = log((col("n_bad") + 1) / (col("n_good") + 1))
    features = array(_round_to_step(log_odds, 0.25), zeroifnull("last_verdict")).alias(
        output_column
    )
    return lookup_join(
        runs, outcome_counts.select(*timestamp_key, features), timestamp_key
    )


def build_run_examples(runs: DataFrame) -> DataFrame:
    """Return each distinct single-test run with started_at, ``failed`` and ``features`` (test and library history)."""
    verdicts = get_run_verdicts(filter_single_test_runs(runs))
    examples = _with_history_features(
        _with_history_features(verdicts, verdicts, TEST_KEY, "of_test"),
        verdicts,
        LIBRARY_KEY,
        "of_library",
    )
    features = concat("of_test", "of_library").alias("features")
    return examples.select(
        "run_id", "started_at", (~col("passed")).alias("failed"), features
    )


def train_model(examples: DataFrame, n_features: int) -> LogisticRegressionModel:
    """Fit a logistic regression. One all-zero example per class is added so that training works without history."""
    counts = examples.groupBy("features", "failed").count()
    neutral_examples = examples.sparkSession.range(2, numPartitions=1).select(
        array_repeat(lit(0.0), n_features).alias("features"),
        (col("id") == 1).alias("failed"),
        lit(1).alias("count"),
    )
    # The number of combinations is bounded for any input; a single sorted partition makes the sums reproducible.
    counts = materialize(
        counts.unionByName(neutral_examples)
        .repartition(1)
        .sortWithinPartitions("features", "failed")
    )
    training_data = counts.select(
        array_to_vector(col("features")).alias("vector"),
        col("failed").cast("double"),
        "count",
    )
    estimator = LogisticRegression(
        featuresCol="vector",
        labelCol="failed",
        weightCol="count",
        regParam=0.01,
        tol=1e-4,
    )
    return estimator.fit(training_data)


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Replace ``features`` with the predicted failure probability, ``p_fail``."""
    predictions = model.transform(
        examples.withColumn("vector", array_to_vector(col("features")))
    )
    p_fail = vector_to_array(col("probability"))[1].alias("p_fail")
    return predictions.select(*examples.drop("features").columns, p_fail)


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with n_examples, n_failed, the Brier score and ROC AUC (null unless both classes occur)."""
    labelled = predictions.withColumn("label", col("failed").cast("double"))
    roc_auc = BinaryClassificationEvaluator(rawPredictionCol="p_fail").evaluate(
        labelled
    )
    return labelled.agg(
        count("*").alias("n_examples"),
        count_if("failed").alias("n_failed"),
        avg((col("p_fail") - col("label")) ** 2).alias("brier_score"),
        when(F.min("label") < F.max("label"), roc_auc).alias("roc_auc"),
    )
