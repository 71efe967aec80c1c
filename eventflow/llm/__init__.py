"""Operators that prepare text corpora for training language models.

Each module holds one operator as plain functions from DataFrames to a
DataFrame, and a job ``(spark, data_dir)`` that applies it to the stored
tables.  Code that runs on executors is shipped by value, so they need not
have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
