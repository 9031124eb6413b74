"""Operators that prepare text and vectors for training language models.

Their Python functions travel to the executors by value, so the package needs
to be installed only where the job is started.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
