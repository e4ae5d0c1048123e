"""Text corpus preparation for language-model training: extraction, filtering, deduplication, search, tokenization."""

from pyspark import cloudpickle

import staywatch

# Pickle the package by value so its code ships with each task and doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(staywatch)
