"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the jobs, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
