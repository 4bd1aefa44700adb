"""Spark jobs that prepare trail and terrain data for hiking maps."""

import sys

from pyspark import cloudpickle

# Serialize the NumPy helpers by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
