"""Files that tasks write and read by themselves, on the file system where Spark looks for them."""

from __future__ import annotations

import pyarrow.fs as pafs
from pyspark.sql import SparkSession


def shared_uri(spark: SparkSession, folder: str) -> str:
    """``folder`` with its scheme: without one, it lies on the cluster's default file system, not on a task's own disk."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(path).toString()


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a URI and the path there; one that is unknown here raises an error."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri.removeprefix("file:")
    return pafs.FileSystem.from_uri(uri)
