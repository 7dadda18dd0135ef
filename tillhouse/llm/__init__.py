"""Text corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors need the numeric libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
