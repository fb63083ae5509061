"""Corpus preparation for language model training: filtering, deduplication, scanning, tokenization and sharding.

Every operator takes documents with ``doc_id`` and ``text`` columns. Unless its docstring says otherwise:

- Null text is treated as empty. A null ``doc_id`` is preserved and sorts last.
- Texts are never truncated, regardless of length.
- Each input row produces one output row, so duplicate rows get identical results and empty input gives empty output.
- Other columns, regardless of name, are ignored by reporting operators and passed through unchanged by operators
  that filter or rewrite documents.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
