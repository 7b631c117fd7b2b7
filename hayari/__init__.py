"""Spark batch and streaming jobs that find trending terms in feeds of short Japanese posts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side helpers by value, so executors need the third-party
# dependencies but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
