"""Operators that prepare text corpora for language-model training.

Functions of this package run inside Python workers. They are pickled by value, so
the workers need NumPy, pandas and PyArrow but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
