"""Retail shelf-price analytics on Spark: ingest daily price sheets and compare store prices."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that functions running in Python workers are serialized with their tasks. The
# package then only needs to be installed where the application is submitted.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
