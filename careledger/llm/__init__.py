"""Text preprocessing for language-model training: filtering, deduplication, tokenization and token file formats.

Document operators read the columns ``doc_id`` (an integer) and ``text``. Unless documented otherwise, an operator
treats null text as empty, never truncates text, returns a separate result for each duplicate row, passes null ids
through, ignores extra columns regardless of their names, and returns empty output for empty input.
"""

from pyspark import cloudpickle

import careledger

# Pickle task code by value, so executors need its dependencies installed but not this package.
cloudpickle.register_pickle_by_value(careledger)
