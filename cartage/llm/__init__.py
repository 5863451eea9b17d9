"""Operators that prepare a text corpus for training a language model.

Nothing else in Cartage depends on this package. Its task code is pickled by value with each job,
so the executors need numpy, pyarrow, xxhash and tokenizers, but not Cartage itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
