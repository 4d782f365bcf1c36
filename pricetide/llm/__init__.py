"""Prepare training data from a crawled text corpus: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that its code ships with tasks and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
