"""Spark pipelines that turn raw election tally sheets into winners, vote shares and map layers."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle this package by value so the few Python functions that run in tasks are shipped with
# them and executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
