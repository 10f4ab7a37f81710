"""Operators that prepare training data for language models.

The text operators take a DataFrame with a ``text`` column. Unless documented otherwise, each one
returns every input row with its output columns added. Input columns with the same name are
overwritten, and all others pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
