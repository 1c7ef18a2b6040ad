"""Operators that turn a text corpus into training data for language models.

All operators follow the same conventions:

- ``doc_id`` identifies a document. Rows with the same id are treated as duplicates of that document.
- Null text is treated as an empty string, and an empty input produces an empty result with the usual schema.
- Operators that add columns preserve all other input columns, regardless of name. An input column with the same name
  as an output column is overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
