"""Operators that prepare a text corpus for training language models.

They take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- null or duplicate ``doc_id`` values are passed through, and each row gets its own result;
- empty input returns an empty result with the usual schema;
- extra columns may have any name. When passed through, they are replaced by result columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
