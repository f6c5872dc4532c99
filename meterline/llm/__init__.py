"""Text corpus preparation for language model training: filtering, deduplication, scanning and packing.

The operators take a DataFrame with an integer ``doc_id`` column and a ``text`` column, and share these conventions:

- Null text is treated as empty and stays null. Empty input produces empty output. Texts are read in full.
- Rows with the same ``doc_id`` and text represent a single document. Each row gets that document's
  result, and they are not treated as duplicates of each other.
- Rows with the same ``doc_id`` and different texts are different documents. Where order matters, a hash of the text
  breaks the tie, and a null ``doc_id`` sorts last.
- Where other columns are passed through, an output column replaces an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
