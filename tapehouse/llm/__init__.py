"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator
takes a DataFrame with an integer `doc_id` and a `text` column and handles edge cases as follows:

* Null text is treated as an empty string. Text is never truncated.
* Each input row produces one output row. Duplicate rows get the same result, and rows that only
  share an id are distinguished by their text. Null ids sort last.
* Other columns pass through, unless overwritten by an output column of the same name.
* Empty input produces an empty DataFrame with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
