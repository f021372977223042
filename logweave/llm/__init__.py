"""Operators that prepare text corpora for training language models.

Functions of this package travel to the executors with the plans that call
them, so executors need the installed libraries but no copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
