"""Ready-made jobs over a folder of Parquet log tables.

Every job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``access_log.parquet``,
``log_lines.parquet``, ``open_sessions.parquet``) and returns its result
without collecting it.  Jobs that write tables or reports put them in a fresh
folder under the session's shared checkpoint folder.

Where a job's answer can be stated in plain SQL, the module that holds it also
holds that SQL (DuckDB dialect, over views named like the tables) as a
constant ending in ``_SQL``; the test suite compares the two.
"""
