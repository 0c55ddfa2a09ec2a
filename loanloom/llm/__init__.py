"""Operators that turn a text corpus into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. Other columns are ignored unless
documented, so they cannot collide with internal names. Texts are never truncated, and null is treated as empty.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its array code ships with each task and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
