"""Operators that turn crawled text into training data: filtering, deduplication and tokenisation.

Text operators take a DataFrame with ``doc_id`` (long) and ``text``. Extra columns never affect the
result, regardless of their names. Intermediate results are written to ``spark.checkpoint.dir``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
