"""Input validation for vector search."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, isnotnull


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return (id, vector) for rows with an integer id and a nonzero vector whose components are all finite."""
    vectors = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda component: F.abs(component) < math.inf)
    return vectors.filter(
        isnotnull("id") & is_finite & exists("vector", lambda component: component != 0)
    )
