"""Spark jobs that parse stored web pages of football statistics into validated, typed tables."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions and their helpers by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
