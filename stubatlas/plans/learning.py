"""Jobs that train on historical data and predict failures from a cutoff time onward."""

from datetime import UTC, datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stubatlas.operators import prediction
from stubatlas.sources.storage import materialize
from stubatlas.sources.tables import Output, read_table, read_tables

DEFAULT_CUTOFF = datetime(2025, 3, 22, tzinfo=UTC)


def _train_and_score(
    examples: DataFrame, n_features: int, cutoff: datetime, output: Output, name: str
) -> DataFrame:
    """Train on pre-cutoff examples, score the rest with the saved model, and write predictions and metrics."""
    examples = materialize(examples)
    is_before_cutoff = col("started_at") < lit(cutoff)
    model_path = output.location(f"{name}_model")
    prediction.train_model(
        examples.filter(is_before_cutoff), n_features
    ).write().overwrite().save(model_path)
    predictions = prediction.score(
        LogisticRegressionModel.load(model_path),
        examples.filter(~is_before_cutoff).drop("started_at"),
    )
    predictions = output.write(f"{name}_predictions", predictions)
    output.write(f"{name}_quality", prediction.evaluate_predictions(predictions))
    return predictions


def predict_attempt_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the failure probability of each coding assistant attempt since the cutoff, training on earlier ones."""
    examples = prediction.build_attempt_examples(
        *read_tables(spark, data_dir, "fill_attempts", "source_files")
    )
    return _train_and_score(
        examples,
        prediction.N_ATTEMPT_FEATURES,
        cutoff,
        Output(spark, output_dir),
        "attempt_failure",
    )


def predict_test_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the failure probability of each single-test run since the cutoff, using runs that started before it."""
    examples = prediction.build_run_examples(read_table(spark, data_dir, "test_runs"))
    return _train_and_score(
        examples,
        prediction.N_RUN_FEATURES,
        cutoff,
        Output(spark, output_dir),
        "test_failure",
    )
