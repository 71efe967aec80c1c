"""eventflow: keyed event-stream analytics as plain Spark DataFrame functions.

Every operator is a ``DataFrame -> DataFrame`` function (usable with
``df.transform``) built on Spark SQL expressions, windows, joins and
aggregations; the streaming forms use Structured Streaming.  Jobs in
:mod:`eventflow.plans` and :mod:`eventflow.streaming` wire the operators to
tables stored as Parquet under a data folder.
"""

__version__ = "0.1.0"
