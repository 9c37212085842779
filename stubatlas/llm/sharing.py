"""Broadcast a bounded-size model so that each Python worker loads it once."""

import pickle

from pyspark import cloudpickle
from pyspark.sql import SparkSession


class PortableBroadcast:
    """A broadcast variable that supports this library's classes without requiring the library on the executors."""

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(
            {"pickled": cloudpickle.dumps(value)}
        )

    @property
    def value(self):
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = pickle.loads(cache["pickled"])
        return cache["value"]
