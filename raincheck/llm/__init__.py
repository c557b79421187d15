"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its modules are pickled by value, so
executors need only NumPy, PyArrow, xxhash and sentencepiece installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
