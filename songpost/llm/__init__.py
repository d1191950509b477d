"""Operators that turn a corpus of documents into training data for language models.

Inputs are document tables with `doc_id`, `text` and, for some operators, `lang` or `source`. Unless documented
otherwise, each row is a separate document, null text is treated as empty, and empty input produces an empty result.
Very long texts are processed in full by a single task and are never truncated. Other columns pass through unchanged,
except that an output column overwrites an input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
