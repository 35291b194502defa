"""Prepare text corpora for language model training: filtering, deduplication, mixing and packing.

Operators take DataFrames of documents with an integer ``doc_id`` and a ``text`` column. They read only their
documented columns, so other columns can have any name, and they never truncate text. ``plans`` connects them
to a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its array code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
