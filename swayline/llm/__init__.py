"""Text corpus preprocessing for language model training.

Operators take a DataFrame with `doc_id` and `text` columns and ignore columns they don't
reference. They run eagerly, and their results depend only on their input and materialized tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
