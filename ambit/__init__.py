"""Product popularity, word counts and outlier-tolerant clustering as Spark jobs."""

import sys

from pyspark import cloudpickle

# Serialize task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
