"""Operators that prepare a text corpus for training language models.

Input documents have the columns `doc_id` and `text`. Unless documented otherwise:

- null text is treated as an empty string, and a null `doc_id` is passed through like any other;
- per-document results have one row per input row, so duplicates are preserved;
- extra columns are ignored regardless of name, and filters pass them through unchanged;
- empty input produces an empty result;
- texts are processed in full, and a task's memory use scales only with its longest text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
