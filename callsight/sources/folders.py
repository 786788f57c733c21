"""File system helpers that use the Hadoop FileSystem API to support any storage backend."""

import uuid

from pyspark.sql import SparkSession


class StagingFolder:
    """A uniquely named staging folder next to ``base_path``, used only by its creator."""

    def __init__(self, spark: SparkSession, base_path: str):
        self.uri = f"{base_path.rstrip('/')}.{uuid.uuid4().hex}"
        self._system, self._path = _resolve_hadoop_path(spark, self.uri)

    def discard(self) -> None:
        self._system.delete(self._path, True)


def list_matching_files(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of non-empty files matching a glob, including those Spark would skip."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    statuses = fs.globStatus(path) or []
    return [
        file.getPath().getName() for file in statuses if file.isFile() and file.getLen()
    ]


def _resolve_hadoop_path(spark: SparkSession, uri: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
