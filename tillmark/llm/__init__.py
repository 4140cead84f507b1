"""Operators that turn a raw text corpus into training data for language models.

Each operator is a module of DataFrame transformations; ``queries`` applies them to the
tables in a data directory. Nothing else in the library depends on this package.

All operators handle columns the same way. Unused input columns, regardless of name, are passed through, or
ignored if the result has its own schema. An output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
