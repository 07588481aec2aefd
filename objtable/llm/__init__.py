"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface over DataFrames, and
a job of ``(spark, root)`` that applies it to the stored tables. Code that
runs in Python workers is sent with the task, so executors need numpy and
pyarrow but not this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
