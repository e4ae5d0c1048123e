"""Intermediate results, written to the cluster's shared storage so that they survive executor loss."""

import posixpath
import tempfile

from pyspark.sql import DataFrame, SparkSession

from staywatch.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory configured by ``spark.checkpoint.dir``. It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        checkpoint_dir = files.make_temporary_folder(
            spark, tempfile.gettempdir(), "staywatch"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


class Workspace:
    """A temporary directory on shared storage that is deleted when the application exits."""

    def __init__(self, spark: SparkSession):
        self.folder = files.make_temporary_folder(
            spark, get_shared_folder(spark), "staywatch"
        )

    def __truediv__(self, name: str) -> str:
        return posixpath.join(self.folder, name)


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Preserves partitioning and is best for narrow rows."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Best for wide rows when later steps read only part of the data."""
    location = Workspace(df.sparkSession) / "rows"
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)
