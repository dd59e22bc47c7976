"""Operators that prepare a text corpus and its embeddings for training a language model.

Documents have a ``doc_id`` and a ``text``; embeddings have a ``vec_id`` and an ``embedding``.
Unless documented otherwise, null text is treated as empty, text is never truncated, duplicate rows
produce duplicate results, empty input produces empty output, and an output column overwrites an
input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
