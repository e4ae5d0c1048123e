"""Expose warehouse tables as job inputs: CSV directories, topics, prediction stores and model addresses."""

import posixpath
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from staywatch.jobs.store import load_documents
from staywatch.operators.cleaning import usable_rows
from staywatch.operators.splitting import assign_split
from staywatch.sources import files
from staywatch.sources.csv_files import write_csv
from staywatch.sources.predictions import cast_numeric_columns
from staywatch.sources.warehouse import read_table, table_path
from staywatch.sources.workspace import Workspace


def subscribers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the raw subscribers table."""
    return read_table(spark, warehouse, "subscribers")


def read_usable_subscribers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the subscribers that are valid for training."""
    return usable_rows(subscribers(spark, warehouse))


def read_predictions(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the stored predictions and cast their numeric columns."""
    return cast_numeric_columns(read_table(spark, warehouse, "prediction_docs"))


def read_topic_records(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the records captured from the topic."""
    return read_table(spark, warehouse, "topic_records")


def forest_address(warehouse: str, model_name: str = "live") -> str:
    """Return the address of a random forest saved in the warehouse."""
    return f"{warehouse}#{model_name}"


def unpack_csv_files(spark: SparkSession, warehouse: str, table: str) -> str:
    """Write a table of raw CSV lines to a new directory of CSV files and return its path."""
    output_dir = Workspace(spark) / table
    write_csv(read_table(spark, warehouse, table), output_dir)
    return output_dir


def create_store_copy(spark: SparkSession, warehouse: str) -> str:
    """Copy the stored predictions into a new store that a job can modify, and return its path."""
    store_path = Workspace(spark) / "store"
    load_documents(spark, table_path(warehouse, "prediction_docs"), store_path)
    return store_path


class Replay:
    """Replays recorded input into the ``source`` directory in batches (waves) for a streaming job to consume."""

    waves = 2

    def __init__(self, spark: SparkSession, write_waves: Callable[[str], None]):
        workspace = Workspace(spark)
        self.spark = spark
        self.source = workspace / "source"
        self._waiting = workspace / "waiting"
        self._checkpoint = workspace / "checkpoint"
        files.make_folder(spark, self.source)
        write_waves(self._waiting)

    @classmethod
    def of_topic(
        cls, spark: SparkSession, warehouse: str, split_at: datetime | None = None
    ) -> "Replay":
        """Replay the topic in two waves: records sent before ``split_at`` (default: mean send time), then the rest."""
        records_df = read_topic_records(spark, warehouse)
        cutoff = F.lit(split_at) if split_at else _midpoint_timestamp(records_df)
        waves_df = records_df.withColumn(
            "wave", (F.col("sent_at") >= cutoff).cast("int")
        )
        # Small row groups let many tasks parse one file in parallel.
        return cls(
            spark,
            waves_df.write.option("parquet.block.size", 4 * 2**20)
            .partitionBy("wave")
            .parquet,
        )

    @classmethod
    def of_files(cls, spark: SparkSession, warehouse: str, table: str) -> "Replay":
        """Replay a table of raw CSV lines as files in two waves. No file is split across waves."""
        lines_df = read_table(spark, warehouse, table).withColumn(
            "wave", assign_split(["file_name"], {0: 1, 1: 1})
        )
        return cls(
            spark,
            lambda output_dir: write_csv(lines_df, output_dir, ["wave", "file_name"]),
        )

    def deliver(self, wave: int) -> None:
        """Move a staged wave into ``source`` with a single directory move."""
        staged_path = posixpath.join(self._waiting, f"wave={wave}")
        if files.exists(self.spark, staged_path):
            files.move(
                self.spark, staged_path, posixpath.join(self.source, f"wave-{wave}")
            )

    def through(
        self,
        job: Callable[..., StreamingQuery],
        between_waves: Callable[[], None] | None = None,
        **job_kwargs,
    ) -> None:
        """Run a job on ``source`` once per wave, so that it stops midway and resumes from its checkpoint."""
        for wave in range(self.waves):
            if wave and between_waves:
                between_waves()
            self.deliver(wave)
            job(
                self.spark, self.source, checkpoint=self._checkpoint, **job_kwargs
            ).awaitTermination()


def _midpoint_timestamp(records_df: DataFrame) -> Column:
    mean_micros = records_df.agg(
        F.avg(F.unix_micros("sent_at")).cast("bigint")
    ).first()[0]
    return F.timestamp_micros(F.lit(mean_micros or 0))
