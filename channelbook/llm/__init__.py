"""Operators that prepare a text corpus for training language models."""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
