"""Jobs: each reads the water tables under a folder and returns its result.

Every job function takes ``(spark, tables_dir)`` where ``tables_dir`` holds
one Parquet dataset per table (``water_sources.parquet`` and so on).
"""
