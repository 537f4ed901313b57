"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* Every row is a document, even if its id is null or duplicated. Null text is treated as empty.
* Text is never truncated, regardless of length.
* An empty corpus produces an empty result with the usual schema.
* Operators that report on documents ignore any extra columns. Operators that return documents
  preserve them, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only its dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
