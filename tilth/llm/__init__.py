"""Prepare text corpora for language-model training: filter, deduplicate, search, mix, shard and pack.

Document operators require the columns ``doc_id`` (an integer) and ``text``. Operators that return a new
schema ignore all other columns; those that add columns overwrite existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
