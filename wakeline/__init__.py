"""Wakeline: vessel position reports (AIS) on Apache Spark, from raw files and streams to analytics."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python functions that tasks need by value, so executors don't need Wakeline installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
