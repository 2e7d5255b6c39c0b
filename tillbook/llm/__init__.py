"""Text and embedding preprocessing for language model training. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
