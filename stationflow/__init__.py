"""stationflow: weather-station observation pipelines on Apache Spark.

The package turns raw provider responses and topic messages into typed
station readings, checks them against the store's table rules, and runs the
analytics a station network needs over the stored history.  Every transform
is a ``DataFrame -> DataFrame`` function, so the same code serves batch
replays and Structured Streaming micro-batches.

Layout:
    functions/  column expressions (lenient casts, time helpers, JSON checks, name folding)
    operators/  reusable DataFrame operators (readings, collection, rules, ranking, series)
    sources/    readers for tables, the topic, the archive and the HTTP provider
    sinks/      writers for the archive, the topic, files and JDBC
    plans/      batch jobs over a folder of tables, one function per job
    streaming/  Structured Streaming jobs built from the same operators
"""

__version__ = "0.1.0"
