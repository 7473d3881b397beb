"""Table storage in Parquet folders on any file system that Spark can access."""
