"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames and the job of ``(spark, base_dir)`` that applies
it to a whole table of ``base_dir`` (``documents``, ``pages`` or ``embeddings``, stored as
``<name>.parquet``). Functions that run on executors are shipped by value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
