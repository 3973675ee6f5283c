"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their task, so the
# executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
