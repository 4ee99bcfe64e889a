"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames; ``queries`` applies them to
tables in a folder. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside tasks travel with their code, so executors need
# only numpy, pyarrow and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
