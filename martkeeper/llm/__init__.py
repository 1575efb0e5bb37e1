"""Operators that convert a raw text corpus into training data for language models.

All operators follow these conventions:

- Row-wise operators return their input with the result columns appended. An input column with the same name as a
  result column is overwritten; all others pass through. Duplicate rows get identical results.
- Cross-row operators return one row per input row, containing only the ID and the result columns. They read only
  the columns specified by the caller.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
