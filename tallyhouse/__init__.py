"""Election results on Apache Spark, from raw archives to audited, published documents."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
