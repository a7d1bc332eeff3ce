"""Flight punctuality analytics as Spark DataFrame jobs.

``tarmac.jobs`` holds one function per report, taking a Spark session and the
folder of stored tables; ``tarmac.plans`` holds the same reports as functions
of DataFrames, for use on a stored prepared table or on a stream.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Spark's Python workers are shipped by value, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
