"""Preparing text corpora for language-model training: cleaning, deduplication, scoring, mixing, encoding."""

import sys

from pyspark import cloudpickle

# Executors get these functions with their tasks, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
