"""Operators that prepare a text corpus for training language models.

Operators read `doc_id` and `text` from a DataFrame of documents; other columns never affect the result. An
operator that adds columns preserves its input columns, overwriting any with the same name as an added column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
