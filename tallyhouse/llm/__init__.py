"""Operators that turn a text corpus into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Each operator documents
how it handles nulls, empty strings, duplicate rows, empty tables and extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
