"""Operators that prepare text and embedding corpora for training language
models: filtering, near-duplicate detection, search, mixing, packing and
formatting. Nothing else in the library depends on this subpackage.

Functions that run inside tasks travel with the tasks, so executors need
NumPy, pandas and PyArrow but no copy of this package."""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
