"""Operators that prepare a text corpus for training language models.

This package is independent of the taxi jobs: nothing else in the library imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party dependencies, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
