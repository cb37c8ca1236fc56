"""Daily stock data on Spark: listings, prices, splits, indicators, models and backtests."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so the few functions that run in Python workers are serialized with
# their tasks. Executors then need only NumPy, pandas and PyArrow, not an installed copy of barloom.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
