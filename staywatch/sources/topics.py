"""File-based and Kafka topics. Both accept rows with a binary ``payload`` and return ``schemas.RECORD_SCHEMA`` rows."""

import posixpath
from collections.abc import Mapping
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.schemas import RECORD_SCHEMA
from staywatch.sources import files


def _customer_id(messages_df: DataFrame) -> Column:
    return (
        F.col("customer_id") if "customer_id" in messages_df.columns else F.lit(None)
    ).cast("bigint")


class FolderTopic:
    """A topic stored as Parquet, with one ``delivery-<n>`` directory per batch. Supports one publisher at a time."""

    def __init__(
        self, spark: SparkSession, folder: str, options: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.options = {**files.NO_FILE_AGE_LIMIT_OPTIONS, **(options or {})}
        if "maxFilesPerTrigger" not in self.options:
            self.options.setdefault("maxBytesPerTrigger", str(16 * 2**30))

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages atomically. They are keyed only if they have a ``customer_id`` column."""
        with_ids_df = messages_df.withColumn(
            "record_id", F.monotonically_increasing_id() + self._next_record_id()
        )
        records_df = with_ids_df.select(
            "record_id",
            F.spark_partition_id().alias("topic_partition"),
            F.col("record_id").alias("topic_offset"),
            F.current_timestamp().alias("sent_at"),
            _customer_id(messages_df).alias("customer_id"),
            "payload",
        )
        with files.staged(self.spark, self._next_delivery()) as staging_path:
            records_df.write.parquet(staging_path)

    def read(self) -> DataFrame:
        """Read all records published so far."""
        files.make_folder(self.spark, self.folder)
        return self.spark.read.schema(RECORD_SCHEMA).parquet(
            self.folder, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Stream all records from the earliest onward, in size-limited micro-batches."""
        files.make_folder(self.spark, self.folder)
        reader = self.spark.readStream.schema(RECORD_SCHEMA).options(**self.options)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def _deliveries(self) -> list[str]:
        return files.list_matching(self.spark, self.folder, "delivery-*")

    def _next_delivery(self) -> str:
        next_index = max(
            (int(name.removeprefix("delivery-")) + 1 for name in self._deliveries()),
            default=0,
        )
        return posixpath.join(self.folder, f"delivery-{next_index:08d}")

    def _next_record_id(self) -> int:
        """Return the next record id. Ids increase across batches, so only the latest non-empty batch is needed."""
        for name in reversed(self._deliveries()):
            batch_df = self.spark.read.schema(RECORD_SCHEMA).parquet(
                posixpath.join(self.folder, name)
            )
            max_id = batch_df.agg(F.max("record_id")).first()[0]
            if max_id is not None:
                return max_id + 1
        return 0


class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages_df: DataFrame) -> None:
        """Publish messages in parallel from the executors. Delivery is at-least-once: task retries may duplicate."""
        to_kafka_rows(messages_df).write.format("kafka").options(
            topic=self.name, **self.options
        ).save()

    def read(self) -> DataFrame:
        """Read all records retained by the brokers."""
        reader = self.spark.read.format("kafka").options(
            subscribe=self.name, **self.options
        )
        return from_kafka_rows(reader.load())

    def stream(self) -> DataFrame:
        """Stream all records from the earliest offset onward, in size-limited micro-batches."""
        options = {
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": "50000000",
            **self.options,
        }
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name, **options
        )
        return from_kafka_rows(reader.load())


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the ``key`` and ``value`` columns that the Kafka sink expects."""
    return messages_df.select(
        _customer_id(messages_df).cast("string").alias("key"),
        F.col("payload").alias("value"),
    )


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records. ``record_id`` packs the partition into the bits above a 48-bit offset."""
    return kafka_df.select(
        (F.shiftleft(F.col("partition").cast("bigint"), 48) + F.col("offset")).alias(
            "record_id"
        ),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("sent_at"),
        F.col("key").cast("string").try_cast("bigint").alias("customer_id"),
        F.col("value").alias("payload"),
    )


def open_topic(spark: SparkSession, uri: str) -> FolderTopic | KafkaTopic:
    """Open the topic at ``kafka://host:port/name`` or in a directory. Pass source options as ``?key=value&...``."""
    location, _, query = uri.partition("?")
    options = dict(parse_qsl(query))
    url_parts = urlsplit(location)
    if url_parts.scheme == "kafka":
        return KafkaTopic(spark, url_parts.netloc, url_parts.path.lstrip("/"), options)
    return FolderTopic(spark, location, options)
