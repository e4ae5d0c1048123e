"""Customer lookups against a growing prediction store without a full scan."""

import math
import posixpath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.operators.customers import get_prediction_history
from staywatch.session import create_small_df
from staywatch.sources.predictions import open_store
from staywatch.sources.tables import Table

ROWS_PER_BUCKET = 2_000_000

# New rows are buffered in this bucket until enough accumulate to justify redistributing them into hash buckets.
_RECENT_BUCKET = -1
_MOST_RECENT_COMMITS = 32


class CustomerHistory:
    """A narrow copy of a store's prediction history, bucketed by customer and updated incrementally from new files.

    It is fully rebuilt only when files are removed from the store, such as after a rescore. An interrupted update
    may copy a file twice, which doesn't change any customer's latest row. A connector-backed store has no files
    and is read directly.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        folder: str,
        rows_per_bucket: int = ROWS_PER_BUCKET,
    ):
        self.spark = spark
        self.store = open_store(spark, store)
        self.rows_per_bucket = rows_per_bucket
        self.rows = Table(
            spark, posixpath.join(folder, "rows"), partition_by=["bucket"]
        )
        self.sources = Table(spark, posixpath.join(folder, "sources"))
        # Collects one row per store file, comparable in size to the file index that Spark keeps to read the store.
        copied_sources = (
            self.sources.read().collect() if self.sources.is_written() else []
        )
        self._copied = {source.file for source in copied_sources}
        self._buckets = copied_sources[0].buckets if copied_sources else 1

    def of(self, customers: DataFrame) -> DataFrame:
        """Sync with the store and return the history in the buckets that hold any ``customer_id`` in ``customers``."""
        stored_df = self.store.read()
        current_files = set(stored_df.inputFiles())
        if not current_files:
            return get_prediction_history(stored_df)
        if not self._copied or self._copied - current_files:
            self._rebuild(stored_df, current_files)
        elif current_files - self._copied:
            self._extend(stored_df, current_files - self._copied)
        self._copied = current_files
        bucket_ids = [
            _RECENT_BUCKET,
            *(row[0] for row in customers.select(self._bucket()).distinct().collect()),
        ]
        partitions = self.rows.partitions()
        return get_prediction_history(
            self.rows.read(
                [
                    path
                    for bucket in bucket_ids
                    for path in partitions.get(f"bucket={bucket}", ())
                ]
            )
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("customer_id"), F.lit(self._buckets)).cast("int")

    def _dealt_out(self, df: DataFrame) -> DataFrame:
        """Assign hash buckets and rebalance by bucket. Adaptive execution splits buckets skewed by a hot customer key."""
        return df.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")

    def _listed(self, file_paths: set[str]) -> DataFrame:
        source_rows = ((path, self._buckets) for path in file_paths)
        return create_small_df(
            self.spark, source_rows, "file string, buckets int"
        ).coalesce(1)

    def _rebuild(self, stored_df: DataFrame, file_paths: set[str]) -> None:
        self._buckets = max(1, math.ceil(stored_df.count() / self.rows_per_bucket))
        self.rows.replace(self._dealt_out(get_prediction_history(stored_df)))
        self.sources.replace(self._listed(file_paths))

    def _extend(self, stored_df: DataFrame, file_paths: set[str]) -> None:
        new_rows_df = self.spark.read.schema(
            get_prediction_history(stored_df).schema
        ).parquet(*map(unquote, file_paths), recursiveFileLookup=True)
        self.rows.append(
            get_prediction_history(new_rows_df).withColumn(
                "bucket", F.lit(_RECENT_BUCKET)
            )
        )
        self.sources.append(self._listed(file_paths))
        if self.rows.commit_count() > _MOST_RECENT_COMMITS:
            recent_folders = self.rows.partitions().get(f"bucket={_RECENT_BUCKET}", [])
            self.rows.replace(
                self._dealt_out(self.rows.read(recent_folders)), folders=recent_folders
            )
            self.rows.merge_small_files()
            self.sources.merge_small_files()
