"""Operators for preparing text corpora: filtering, de-duplication, counting and mixing.

Each module holds one operator over DataFrames of documents; ``queries`` applies
them to a stored ``documents`` table.  Functions that run inside Spark's Python
workers are shipped by value, so executors need numpy and pyarrow but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
