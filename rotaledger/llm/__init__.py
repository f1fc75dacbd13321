"""Operators that prepare text corpora for training language models.

Each module implements one operator or its underlying model; `queries` applies them to a directory
of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the numeric libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
