"""Operators that turn raw text, web pages and conversations into training data for language models.

The rest of the library does not depend on this subpackage. :mod:`dwellmark.llm.jobs` applies the operators to the
input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the code is serialized with each task and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
