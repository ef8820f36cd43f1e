"""Operators that turn a table of documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Functions of these modules travel to the workers by value, so workers need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
