"""Operators that prepare training text for language models.

Each module holds one operator as functions of DataFrames; :mod:`pitchline.llm.queries`
applies them, with production parameters, to the tables of a folder.  Nothing else in the
library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks get the functions themselves, so executors need no copy of this subpackage.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
