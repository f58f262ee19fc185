"""Text corpus preprocessing for language-model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Reporting
operators read only those two columns, and operators that filter or rewrite documents pass all
other columns through, so extra columns cannot collide with internal column names. Documents are
never truncated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle the array kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
