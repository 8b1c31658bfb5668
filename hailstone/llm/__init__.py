"""Operators that prepare text, web pages and embeddings as training data for language models.

Nothing else in the library depends on this package. See `README.md` in this directory for details.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
