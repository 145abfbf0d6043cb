"""Array kernels that process bounded chunks of texts or vectors inside Spark tasks.

These modules import only other kernels and are pickled by value with the tasks that use them, so
tillworks does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
