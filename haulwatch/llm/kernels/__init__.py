"""Routines that run inside Spark tasks. Like all kernels, they are pickled by value."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
