"""Text preprocessing for LLM training: extract, filter, deduplicate, mix, tokenize and pack.

This subpackage uses the library's shared helpers, but the rest of the library does not import it.

A document is a row with ``doc_id`` and ``text``. IDs should be unique, but duplicates are
tolerated: rows with the same ID and text count as one document. A null ID is valid and sorts last.
Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle Python worker code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
