"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenization and archives."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
