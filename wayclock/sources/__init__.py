"""Readers, writers and stores. All paths may be on any file system accessible to Spark."""
