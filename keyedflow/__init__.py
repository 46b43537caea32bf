"""keyedflow: keyed line-stream jobs as Spark DataFrame operators.

The library turns raw comma-separated text feeds (sensor readings, order files,
word lines, a keyword control feed, topic messages) into tables, and offers the
order-aware operators those feeds need: running aggregates, count windows,
one-to-one pairing of two streams, filtering driven by a control stream and
buffered, restartable delivery. Every operator has a batch form built from
Spark expressions, windows, joins and aggregates; the keyed ones also have a
Structured Streaming form whose output equals the batch result.

Subpackages:

* ``functions`` - column expressions: Java-style comma splitting, strict
  number parsing, display rendering.
* ``sources``   - table, text-file, line-stream, sequence and topic readers
  and writers.
* ``operators`` - batch DataFrame operators (joins, ranking, partitioning,
  ordered scans, pairing, control filtering, buffering, text).
* ``streaming`` - stateful stream forms and restartable delivery sinks.
* ``plans``     - ready-made jobs over a folder of input tables; each takes
  ``(spark, data_dir)`` and returns a DataFrame.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers (pandas UDFs, mapInPandas steps) are
# shipped with each task by value, so executors need not have keyedflow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
