"""Dense numerical kernels for bounded blocks of data, run on Arrow batches inside Spark tasks.

These modules do not import the rest of the package and are pickled by value with their tasks, so
executors need NumPy and PyArrow but do not need tillworks installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
