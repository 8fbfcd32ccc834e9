"""Preparation of text collections for training language models, as Spark jobs.

The functions that run inside Python workers are shipped by value, so executors need
numpy and pyarrow but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
