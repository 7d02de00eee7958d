"""Corpus preprocessing for language-model training: filtering, deduplication and tokenization.

Operators take a DataFrame with an integer `doc_id` column and a `text` column. Other columns are
never read, so they may have any name. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
