"""Operators for preparing training text, and the queries that apply them.

Every operator takes DataFrames and column names and returns DataFrames.
Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Tasks get the functions they run by value, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
