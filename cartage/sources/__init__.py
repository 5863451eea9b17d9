"""File discovery and readers.

Task code is pickled by value, so Cartage does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
