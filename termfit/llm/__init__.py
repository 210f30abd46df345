"""Preparing text corpora for language-model training.

Every operator takes and returns DataFrames. Functions that run in Python workers
travel by value, so executors need no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
