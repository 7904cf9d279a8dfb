"""Operators that turn a web crawl into training data for language models.

They filter, deduplicate, label, mix and pack a table of documents with `doc_id` and `text` columns. Words are
split on ASCII whitespace, and null text is treated as empty. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
