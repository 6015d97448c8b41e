"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns a DataFrame; only the columns an
operator names are read, so further columns of any name never clash.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with them, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
