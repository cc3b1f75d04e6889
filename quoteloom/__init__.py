"""Market-data analytics on Spark: daily bars, indicators, digests, screens and live alerts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
