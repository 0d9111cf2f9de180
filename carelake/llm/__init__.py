"""Text preprocessing for LLM training: extraction, filtering, deduplication and tokenization.

All operators follow these conventions, and each documents any additional ones:

* Each text is processed in full. Task memory scales with the longest text, not the table size.
* Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD.
* Empty input produces an empty result with the usual schema.
* Columns that an operator does not reference have no effect. Columns it adds to its input replace
  any existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
