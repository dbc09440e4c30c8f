"""The steps that run as Python inside tasks, on NumPy arrays and Arrow batches.

These modules import nothing from the library but each other, and travel with the tasks that use
them, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
