"""Operators for preparing language-model training text: secrets, quality, toxicity, near
duplicates, private data, source mixing, tokenisation and nearest neighbours.

The functions that run inside Spark tasks travel to the workers by value, so a cluster's Python
workers need numpy and the tokenizer libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
