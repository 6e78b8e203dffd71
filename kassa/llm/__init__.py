"""Preparing text corpora for training language models.

Each module holds one operator, which takes and returns DataFrames, and the
job that applies it to the corpus tables ``documents``, ``pages``,
``conversations``, ``embeddings``, ``benchmark`` and ``labels``.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Spark tasks; ship them by value so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
