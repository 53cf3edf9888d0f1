"""Operators that turn a raw text corpus into training data for language models.

Input documents have an integer ``doc_id`` and a ``text``, which is processed without truncation.
Each operator selects only the columns it needs, so extra columns cannot cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
