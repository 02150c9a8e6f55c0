"""End-to-end jobs. Each public job takes ``(spark, base_dir)``, where ``base_dir`` holds the
input tables as ``<name>.parquet``, and returns a DataFrame."""
