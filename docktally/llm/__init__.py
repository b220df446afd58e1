"""Operators that prepare a text corpus for language-model training.

A corpus is a DataFrame with an integer ``doc_id`` and a string ``text``. All corpus operators follow
these rules:

- Null text is treated as an empty string, and text is never truncated.
- Rows are deduplicated by ``doc_id``, keeping the row with the lexicographically greatest text.
- Rows with a null ``doc_id`` cannot be referenced and are dropped.
- Other columns are ignored regardless of name, and filters pass them through unchanged.
- An empty corpus produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value, so executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
