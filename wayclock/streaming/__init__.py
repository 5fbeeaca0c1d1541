"""Structured Streaming jobs.

Each job takes a streaming DataFrame, such as `read_folder(spark.readStream, ...)`, and returns the
started query. No job uses a watermark, because rows may arrive days late and must still be
processed. Restart a stopped job from the same checkpoint to resume without data loss or duplicates.
"""
