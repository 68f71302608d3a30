"""Operators that prepare a text corpus for language-model training. Nothing else in the library depends on them.

Unless documented otherwise, operators ignore unrelated columns and overwrite output columns that already exist.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
