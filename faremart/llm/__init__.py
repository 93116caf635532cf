"""Training corpus preparation: extraction, filtering, deduplication, pseudonymization, tokenization and sharding."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
