"""Ready-to-run queries. Each takes `(spark, data_dir)` and returns a DataFrame."""
