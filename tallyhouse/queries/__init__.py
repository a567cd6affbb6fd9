"""Built-in queries and jobs.

Every public function takes `(spark, data)` and returns a DataFrame. `data` is either a folder of input tables
or a `Warehouse`, e.g. `Warehouse(Store(spark, root), config)` to query data loaded by previous runs.
Functions that write data also take an `output` path, which defaults to a new folder under
`spark.checkpoint.dir`.
"""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from tallyhouse.queries import (
    ballots,
    documents,
    geography,
    loads,
    quality,
    results,
    sections,
    trends,
)
