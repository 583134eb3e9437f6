"""Operators that prepare text corpora for training language models.

They expect a documents table with ``doc_id`` (an integer) and ``text`` columns. All other columns, regardless of
name, are ignored or passed through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
