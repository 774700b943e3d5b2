"""Training data preparation for language models: extraction, filtering, deduplication, search and packing.

A *corpus* is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in the library imports
this package. Its code is pickled by value with each task, so executors need its dependencies but not the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
