"""Text corpus preprocessing for language model training.

The operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

- Reports have one row per input row and only the columns listed in their docstrings. Filters
  preserve the input schema. Extra input columns are allowed and never cause name collisions.
- Null text has no words or lines. Empty input produces an empty result.
- Documents are ordered by ``doc_id``, nulls last. Different texts with the same ID are separate
  documents, ordered by hash. Rows with the same ID and text are one document and share a result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
