"""Operators that prepare text corpora, web pages and embeddings for training language models.

Nothing else in the library depends on this package. Each operator reads only the columns listed in its
docstring, so extra input columns never collide with its internal columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
