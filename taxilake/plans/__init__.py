"""End-to-end jobs. Each public job takes ``(spark, data_dir, ...)`` and returns a lazy DataFrame.

``data_dir`` holds the input tables as ``<name>.parquet``. Constants ending in ``_SQL`` state what a
job returns as DuckDB SQL over the same tables registered as views; the test-suite compares them.
"""
