"""Measurement uncertainty and performance reviews for clinical laboratories, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle the few helpers that run inside Python tasks by value, so this package does not need to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
