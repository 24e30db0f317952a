"""Operators that prepare text, conversations and embeddings for language-model training.

The functions that run on executors are shipped with their tasks, so the
executors need numpy and pandas but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
