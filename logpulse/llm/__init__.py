"""Operators that turn raw text tables into training data for language models."""

import sys

from pyspark import cloudpickle

# The functions that run in tasks travel whole, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
