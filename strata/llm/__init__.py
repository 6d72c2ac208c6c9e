"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Spark's Python workers with the task, so the
# workers do not need the package on their own path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
