"""Spark jobs that analyze unimplemented code in large collections of Python source files."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
