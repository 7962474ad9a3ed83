"""Operators that prepare a text corpus for training language models.

They take a DataFrame with an integer ``doc_id`` and a ``text`` column. Spark partitions and shuffles the
data, and each task processes its texts in blocks of a few megabytes with NumPy and Arrow.

A text is never split across blocks: an oversized text gets its own block, and its task then needs tens of
times the text's size in memory. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task closure so it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
