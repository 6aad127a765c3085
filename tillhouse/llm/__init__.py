"""Corpus preparation for language-model training: extraction, filtering, deduplication, formatting and mixing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions and their helpers by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
