"""Travel-time analytics and short-horizon forecasts for many road routes at once, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and PyArrow but not wayclock itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
