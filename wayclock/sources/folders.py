"""Hadoop FileSystem helpers for folder operations that Spark's readers and writers lack."""

import uuid

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(child.getPath().getName() for child in fs.listStatus(hadoop_path))


class UniqueFolder:
    """A folder with a unique random name. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.spark, self.parent = spark, parent
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._published = None

    def publish_as(self, name: str) -> None:
        """Rename the folder within its parent. The target must not already exist."""
        fs, source_path = _resolve_hadoop_path(self.spark, self.path)
        _, target_path = _resolve_hadoop_path(self.spark, f"{self.parent}/{name}")
        if fs.exists(target_path) or not fs.rename(source_path, target_path):
            raise OSError(f"could not publish {self.path} as {name}")
        self._published = target_path

    def discard(self) -> None:
        """Delete the folder, unless it has been published."""
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(hadoop_path, True)

    def withdraw(self) -> None:
        """Delete the published folder."""
        fs, _ = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(self._published, True)
