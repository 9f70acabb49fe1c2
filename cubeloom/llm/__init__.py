"""Prepare text corpora for training language models.

Nothing else in the library imports this package. Its functions are pickled by value, so executors
need only numpy, pyarrow, xxhash and tiktoken, not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
