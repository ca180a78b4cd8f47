"""Data sources and sinks: landed CSV files, Parquet extracts and warehouse tables."""
