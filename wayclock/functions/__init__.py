"""Native Spark SQL column expressions for both batch and streaming DataFrames."""
