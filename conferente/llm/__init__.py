"""Training data preparation for language models: scoring, filtering, deduplication and encoding.

Operators take a DataFrame of documents with a long `doc_id` and a string `text`. Spark handles
partitioning and shuffles; numpy and Arrow process one bounded batch, tile or block at a time.

Every operator handles text of any length without truncation, returns an empty result for empty
input, and accepts extra columns of any name. Each documents how it treats nulls, ties and
duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
