"""Fitted consumption, fraud and cost models. Each can be saved, loaded and applied to new DataFrames."""

import sys

from pyspark import cloudpickle

# Pickle these modules' NumPy helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
