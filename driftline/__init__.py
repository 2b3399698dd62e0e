"""driftline: service-log monitoring and record enrichment as Spark SQL jobs.

The package turns raw request-log messages into windowed traffic, latency and
failure metrics, daily counters, incidents and alerts, and provides set-based
jobs for change-event address enrichment, nested resume processing and text
matching.  Every operator is a plain ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so the same code runs in batch and in Structured
Streaming.
"""

__all__ = ["functions", "plans", "sources", "operators", "sinks", "streaming", "jobs"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python functions shipped to executors (pandas UDFs, partition senders) travel
# by value, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
