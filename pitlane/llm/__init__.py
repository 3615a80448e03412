"""Preparing text collections for language-model training.

Each module holds one operator: a function over DataFrames with its own column
parameters, and the job that applies it to a standard table. Inputs may hold
nulls, repeated rows and further columns; every operator reads only the columns
it is given and says in its docstring what odd rows give.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need
# Spark and the third-party libraries only, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
