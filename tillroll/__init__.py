"""Retail sales rollups on Spark: ingest heterogeneous feeds, aggregate them and publish results."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few functions that run in tasks by value, so executors don't need tillroll installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
