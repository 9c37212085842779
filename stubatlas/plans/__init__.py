"""Jobs: functions that take a SparkSession and a data directory, read tables, apply operators and return a DataFrame.

A job that accepts ``output_dir`` writes its result there and returns the persisted copy. If the argument is omitted,
it uses a new directory under ``spark.checkpoint.dir``.
"""
