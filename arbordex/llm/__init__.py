"""Operators that prepare text, vectors and dialogues as training data for language models.

Each operator reads only the columns listed in its docstring and ignores all others, regardless of
their names. Operators that filter or rewrite rows preserve the input columns.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
