"""Operators that prepare a text corpus for training a language model.

A corpus is a DataFrame with a long ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD;
- each input row produces one result, even with duplicate rows or duplicate or null ids; empty input gives empty output;
- other columns pass through, except that a result column replaces an input column of the same name.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor reruns only its own tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
