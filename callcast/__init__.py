"""callcast: hourly demand series, forecasts and dashboard reports on Apache Spark.

The package turns a feed of timestamped call records (paged JSON responses of a
source, stored append-only as bronze) into cleaned silver rows, gap-filled hourly
gold series per district and priority, per-series forecasts, and the figures of a
demand dashboard. Every operator is a function from DataFrames to a DataFrame.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle as _cloudpickle

# Grouped pandas functions and the SQL table function are defined in this package.
# Pickling them by value lets executors run them without the package installed.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__: list[str] = []
