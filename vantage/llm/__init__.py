"""Preparation of text corpora for language-model training, as Spark jobs."""

import sys

from pyspark import cloudpickle

# Ship this package's code with each task, so executors need only its libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
