"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and tokenisation.

Operators take a DataFrame of documents with a ``text`` column. Those that compare documents also require
an integer ``doc_id``. Output columns overwrite input columns of the same name.

The subpackage is pickled by value, so executors need its dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
