"""End-to-end jobs.  Each takes ``(spark, data_dir)`` and reads its input tables from
``data_dir/<table>.parquet``; jobs that deliver files take an optional output folder (by default a new
folder below the shared checkpoint folder) and return the result as a DataFrame."""
