"""Operators for preparing language-model training data at scale.

Each module holds one operator as a function over DataFrames; ``queries`` applies
them to a folder of tables.  Functions that run inside Python workers are sent by
value, so executors need no copy of this package.
"""

from pyspark import cloudpickle

import salesmart

cloudpickle.register_pickle_by_value(salesmart)
