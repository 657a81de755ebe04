"""Operators that prepare a text corpus for language-model training.

They take DataFrames with ``doc_id`` (bigint) and ``text`` (string) columns and read no others unless
documented, so extra columns never collide with internal ones. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
