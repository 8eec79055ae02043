"""Prepare text corpora for language model training: select, deduplicate, clean, mix and pack.

Documents are rows with `doc_id` and `text`. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
