"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as empty, and text of any length is processed without truncation.
- Each row is evaluated on its own text, so null and duplicate ids are safe.
- Empty input produces an empty result with the usual schema.
- Only the documented columns are read. Other columns are ignored regardless of name, and the
  functions that filter or rewrite documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
