"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. See ``README.md`` in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
