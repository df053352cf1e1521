"""Text corpus preprocessing for language model training: cleaning, deduplication, tokenization and sharding."""

from pyspark import cloudpickle

import stockflow

# Pickle this package by value so it ships with each task and executors need only third-party libraries.
cloudpickle.register_pickle_by_value(stockflow)
