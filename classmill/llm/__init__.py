"""Text corpus preparation for language model training: filter, deduplicate, sanitise, format and pack.

Nothing else in the library depends on this package. Its task code is pickled by value, so executors need
NumPy, PyArrow and tokenizers, but do not need classmill installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
