"""Parquet output that tolerates interruptions and reruns, on any file system Spark supports."""
