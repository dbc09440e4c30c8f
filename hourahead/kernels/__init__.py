"""Python kernels that run on executors over NumPy arrays and Arrow batches.

These modules import nothing else from the library and are pickled by value with their tasks, so
executors need NumPy and PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
