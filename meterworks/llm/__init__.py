"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package, so it and its dependencies are optional.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
