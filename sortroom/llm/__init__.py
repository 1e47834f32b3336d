"""Operators that turn a raw corpus into training data for language models.

Each operator has its own module and works on any DataFrame. ``queries`` applies them to the
corpus tables. Nothing outside this package depends on it.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
