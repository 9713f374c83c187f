"""Operators for preparing language-model training data on Spark.

The functions that run inside Spark's Python workers are shipped by value, so
workers need numpy, pyarrow and the libraries an operator names, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
