"""Operators that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so that the
# executors need no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
