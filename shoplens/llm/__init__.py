"""Preparation of text corpora and web pages for training language models."""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so the workers
# need this package's dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
