"""Where the library keeps intermediate data.

Materialised intermediate tables and stream checkpoints go to the shared
folder the cluster names in ``spark.checkpoint.dir``; the library never picks
a machine-local folder by itself and never changes the caller's session
settings.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class MissingCheckpointDir(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise MissingCheckpointDir(
            "set spark.checkpoint.dir to a folder every executor can reach "
            "(for example an object-store or HDFS path)"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/starmart/{purpose}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new scratch folder and return it read back.

    This fixes the rows (later reads see exactly what was written, so
    non-deterministic steps such as sampled range bounds are not re-run),
    cuts the lineage, and survives executor loss because the files live in
    the shared checkpoint folder. Parquet is columnar, so a later pass that
    needs two columns reads only those. Each task writes one file, in which
    its rows keep their order.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.option("maxRecordsPerFile", 0).option("compression", "zstd").parquet(path)
    return spark.read.parquet(path)
