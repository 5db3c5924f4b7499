"""Operators that prepare text corpora for training: cleaning, dedup, mixing and sharding."""

import sys

from pyspark import cloudpickle

# Code of this package that runs in Python workers is shipped by value, so executors need
# numpy and pyarrow but no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
