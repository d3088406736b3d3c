"""End-to-end jobs: each takes ``(spark, data_dir)`` and returns a DataFrame."""
