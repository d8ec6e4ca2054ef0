"""Operators that prepare text corpora for training language models.

Documents are rows with `doc_id` (bigint) and `text` columns. Operators that add columns overwrite
any existing column of the same name and preserve all other input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle the NumPy kernels by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
