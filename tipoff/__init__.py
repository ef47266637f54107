"""Tournament analytics on Spark: win probabilities and bracket predictions from game logs."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few executor-side functions by value so they ship with each task. Executors then
# need only numpy and pyarrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
