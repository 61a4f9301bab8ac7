"""Jobs: the bronze, silver and gold tables, reports, and the query entry points.

Every public job function takes ``(spark, source_dir)`` where ``source_dir``
holds one Parquet dataset per source table, and returns a DataFrame.
"""
