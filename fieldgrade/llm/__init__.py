"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` and ``text`` and append columns, preserving the input
rows and columns. See :mod:`fieldgrade.llm.documents` for how they handle input edge cases.
Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
