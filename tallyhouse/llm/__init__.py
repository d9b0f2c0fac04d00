"""Corpus preparation for language model training: filtering, deduplication, scoring and encoding.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need their dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
