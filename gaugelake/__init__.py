"""Sensor telemetry on Spark: streaming ingestion, data lake maintenance and analytics."""

import sys

from pyspark import cloudpickle

# Pickle the few NumPy helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
