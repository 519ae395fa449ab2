"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Jobs carry the functions of this package to the tasks, so workers need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
