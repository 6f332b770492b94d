"""stratus: daily weather observations as Spark jobs.

The library turns raw fetch replies (one JSON document per fetch) and a flat
text feed into a typed observation history (silver), keeps the newest version
of every place-day (the city-day table, gold), derives threshold and calendar
indicators, and produces summaries, data-quality audits, hypothesis tests and
simple forecasts. Every step is a DataFrame transformation, so Catalyst plans
it and the work spreads across a cluster.

Subpackages:

* ``functions`` -- column expressions (parsing, coercion, flags, calendar, statistics)
* ``sources``   -- declared schemas, table readers, snapshot parsing, CSV/Parquet sinks
* ``operators`` -- DataFrame -> DataFrame building blocks (dedup, gold, aggregates, tests)
* ``plans``     -- end-to-end jobs; each ``(spark, tables_dir)`` function reads the tables
* ``streaming`` -- incremental refresh of the stored layers with Structured Streaming
"""

__version__ = "0.1.0"
