"""Operators that turn raw text into training data for language models.

Nothing else in Daybook depends on this package. Its operators share these conventions:

* A *word* is a run of characters other than ASCII whitespace, unless a module says otherwise.
  Null text is treated as an empty string, and text is never truncated.
* An operator that annotates a table preserves every input row and column, including duplicate
  rows and null ids. An input column with the same name as an output column is replaced.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
