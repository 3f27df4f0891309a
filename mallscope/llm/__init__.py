"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with ``doc_id`` and ``text`` (``url`` and ``html`` for web pages) and follows this contract:

- Each input row produces one output row, so empty input produces empty output.
- All input columns are preserved regardless of name, unless overwritten by a result column of the same name.
- Null text is treated as an empty string.
- Each text is loaded in full by a single task, so task memory scales with the longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
