"""Spark data pipelines for classification, forecasting and recommendation models."""

import sys

from pyspark import cloudpickle

# Pickle the numpy helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
