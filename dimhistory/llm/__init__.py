"""Operators that turn a table of documents into training data for language models.

A document table has an integer ``doc_id`` and a ``text`` column. Every operator processes the full
text and treats null as empty. Other columns are ignored or passed through regardless of their
names; an output column replaces any input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
