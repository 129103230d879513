"""What lies under a path, asked of the file system that Spark itself uses for it."""

from __future__ import annotations

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


def _open(spark: SparkSession, path: str):
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark._jsc.hadoopConfiguration())


def is_finished(spark: SparkSession, path: str) -> bool:
    """True when the job that wrote the folder ``path`` ran to its end."""
    marker, files = _open(spark, f"{path.rstrip('/')}/{SUCCESS}")
    return files.exists(marker)


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of folder ``path``; none if it does not exist."""
    folder, files = _open(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []
