"""Operators that turn a raw text corpus into training data for language models.

Each operator is a DataFrame transformation in its own module; ``queries`` applies them to the
tables in an input directory. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle kernels by value so they ship with tasks and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
