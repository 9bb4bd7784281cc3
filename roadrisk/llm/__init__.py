"""Operators that turn crawled text into training data for language models.

Nothing else in the library imports this package."""

import sys

from pyspark import cloudpickle

# Python workers get these functions by value, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
