"""Operators that turn a crawl into training data: reading, filtering, deduplicating, scoring, mixing and packing.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that task code ships with the job and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
