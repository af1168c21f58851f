"""Text corpus preparation for language-model training.

Operators take and return DataFrames. A documents table requires an integer ``doc_id`` and a ``text`` column.
Extra columns with any names are allowed: reports ignore them, and filters pass them through unchanged.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value in task closures, so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
