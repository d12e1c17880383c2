"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text`` column. An operator that adds a column overwrites
any input column of that name; other input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
