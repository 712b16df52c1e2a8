"""Operators for preparing language-model training text.

Tasks carry this package's functions with them, so executors need only the
third-party libraries, not an installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
