"""Operators that turn a raw text corpus into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors only need the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
