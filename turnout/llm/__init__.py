"""Operators that prepare a text corpus for training language models.

They read a ``text`` column and, where a row identifier is needed, an integer ``doc_id``. Nothing
else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
