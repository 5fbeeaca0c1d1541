"""Table operators that take and return DataFrames and process all routes at once."""
