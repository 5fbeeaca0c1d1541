"""Replay a stored table as a stream to backfill or test a streaming job."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from wayclock.sources.folders import list_child_names
from wayclock.sources.formats import Format, read_folder

REPLAY_BATCHES = 3


def split_by_key_range(df: DataFrame, key_col: str, num_splits: int) -> list[DataFrame]:
    """Split `df` into `num_splits` ascending, equal-width ranges of the numeric `key_col`."""
    min_key, max_key = df.agg(
        zeroifnull(F.min(key_col)), zeroifnull(F.max(key_col))
    ).first()
    predicates = [
        col(key_col) <= min_key + (max_key - min_key) * i // num_splits
        for i in range(1, num_splits + 1)
    ]
    return [
        df.filter(~prev_predicate & predicate)
        for prev_predicate, predicate in pairwise([lit(False), *predicates])
    ]


def replay_as_stream(
    df: DataFrame,
    key_col: str,
    file_format: Format,
    folder: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Write `df` to files by ascending `key_col` range and stream them back in micro-batches."""
    for split_df in split_by_key_range(df, key_col, batches):
        file_format.write(split_df, folder)
    files = [
        name
        for name in list_child_names(df.sparkSession, folder)
        if name.startswith("part-")
    ]
    # The file source processes the oldest files first.
    files_per_batch = max(len(files) // batches, 1)
    reader = df.sparkSession.readStream.option("maxFilesPerTrigger", files_per_batch)
    return read_folder(reader, file_format, folder)
