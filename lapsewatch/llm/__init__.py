"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. :mod:`lapsewatch.llm.jobs` applies each operator
to a directory of stored tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
