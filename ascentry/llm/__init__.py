"""Operators that prepare a text corpus for training language models.

All operators process texts in full, accept empty DataFrames and ignore unrelated columns. Nothing
else in the library depends on this subpackage. Its executor-side code is pickled by value with each
job, so executors need the third-party libraries but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
