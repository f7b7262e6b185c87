"""Source readers and Parquet table storage for any file system that Spark supports."""
