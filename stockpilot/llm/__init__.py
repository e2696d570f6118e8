"""Operators that prepare a text corpus for language-model training.

Each module holds one operator on DataFrames and, at its end, the job that
applies it to a folder of tables. Functions that run inside Spark tasks are
pickled by value, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
