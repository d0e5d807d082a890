"""ratewright: batch recommendation, classification and graph jobs on Spark DataFrames.

The few functions that run inside Python tasks (blocked top-k scoring,
sparse-vector assembly) are pickled by value, so executors need only
PySpark, NumPy and pandas, not an installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
