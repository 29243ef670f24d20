"""farebox: taxi-trip analytics on Spark.

The package loads monthly trip files of three services (yellow, green and
for-hire), models them into a star schema with revenue and payment reports,
keeps those tables current with merges and window refreshes, checks data
quality, and aggregates ride events in Structured Streaming windows.

Layout:

* ``functions`` - Column expressions (keys, casts, durations, codecs).
* ``operators`` - DataFrame -> DataFrame steps (staging, dedup, joins,
  aggregates, quality checks).
* ``sources`` / ``sinks`` - everything that touches storage.
* ``plans`` - multi-step table builds (warehouse, interval refresh, loads).
* ``streaming`` - the ride stream: codec, windows, keyed upsert sink.
* ``jobs`` - ready-to-run jobs that take ``(spark, data_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
