"""Operators for preparing text corpora at scale.

Each module holds one operator: a function on DataFrames with its parameters,
and a thin ``*_query`` that applies it to a whole stored table.  Functions that
run inside tasks travel with the job, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules["churnwell"])
