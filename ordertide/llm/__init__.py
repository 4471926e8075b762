"""Operators that prepare a text corpus for training a language model.

They take a DataFrame with a ``text`` column and treat null as an empty string. The ``with_*``
operators preserve all input rows and columns and add new columns, replacing any of the same
name. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
