"""Operators that prepare a text corpus for training language models.

Each operator takes and returns DataFrames. Unless documented otherwise, null text is treated as
empty, duplicate rows are processed identically, other columns pass through unchanged, and an output
column replaces any existing column of the same name. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
