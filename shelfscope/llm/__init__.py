"""Operators that prepare text for training language models.

Each module holds one operator and the job that applies it to the stored
tables. Functions that run in Python workers are pickled by value, so the
executors need numpy and pyarrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
