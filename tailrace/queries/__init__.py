"""Predefined queries over a directory of Parquet extracts. Each takes `(spark, data_dir)`."""
