"""Operators that prepare a text corpus for training language models.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise,
null text is treated as empty, IDs may be null or duplicated, and every row gets its own result.
Other columns pass through unchanged, but are overwritten if they share a name with an output
column. Empty input produces no rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
