"""End-to-end jobs. Functions taking ``(spark, tables_dir)`` read the raw tables of
``tables_dir`` (``locations``, ``snapshots``, ``daily_reports`` as Parquet) and
return a DataFrame; jobs that store layers write under the session's storage root."""
