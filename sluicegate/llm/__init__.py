"""Operators that prepare a text corpus for training a language model.

Nothing else in the library imports this package. Its UDFs are pickled by value, so executors need
numpy, pyarrow and the other dependencies installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
