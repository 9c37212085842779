"""SparkSession factory with the recommended settings for these jobs. The jobs also run in any other session."""

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A widely imported module or a very large library can heavily skew a join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Planner estimates use compressed sizes and ignore explodes, so base large broadcasts on runtime statistics only.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    # Rows contain entire source files and logs, so the default batch of 4,096 rows can use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Iterative jobs repeat the same few hundred stages, but the codegen cache holds only 100 entries by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression slows down query plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("stubatlas").config(
        map=RECOMMENDED_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
