"""Row-wise expressions. They run in the JVM and work on both batch and streaming DataFrames."""
