"""Text preprocessing for language models: filtering, deduplication, mixing, chat formatting and tokenization.

The operators take a DataFrame with `doc_id` and `text`. Nothing else in the library depends on them.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
