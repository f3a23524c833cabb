"""Operators that turn a raw text corpus into training data for language models.

Each takes a DataFrame and reads its input columns by name (``doc_id``, ``text``, ``url``, ``html``). Nothing
else in Fixcast depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the NumPy and Arrow kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
