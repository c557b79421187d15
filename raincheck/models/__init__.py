"""Delay models and the registry that versions them.

These modules are pickled by value, so executors need only NumPy and PyArrow installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
