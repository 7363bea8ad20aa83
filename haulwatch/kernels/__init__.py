"""Array kernels that run inside Spark tasks, for logic that cannot be expressed in SQL.

They are pickled by value, so executors need NumPy and Arrow installed but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
