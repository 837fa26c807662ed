"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``,
``lang``, ``source``, ``n_chars``).  Functions of this package that run inside
tasks travel with the job, so executors need numpy and pyarrow but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
