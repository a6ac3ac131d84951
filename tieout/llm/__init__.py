"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame with an integer ID column and a text column (``doc_id`` and ``text`` by default).
Unless documented otherwise, all operators follow these conventions:

- Null text is treated as an empty string. Text is never truncated.
- Every input row is processed, including duplicates and rows with a null ID. Null IDs sort last.
- Empty input produces an empty result with the usual output schema.
- Other columns are ignored. An output column overwrites any existing column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
