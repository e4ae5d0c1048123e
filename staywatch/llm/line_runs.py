"""An LSM-style store of previously seen line hashes, kept as sorted runs in a folder using only DataFrame functions.

Each batch adds one run at level 0, containing its new hashes and the document that owns each. Whenever ``fanout`` runs
of a level are complete, they are compacted into one run at the next level. A batch is therefore joined against only a
logarithmic number of runs, and a hash is rewritten only once per level. All runs share the same bucketing and sort
order, so neither the sort-merge joins nor the compactions shuffle them.

Runs are written atomically, and a run's path identifies the batches it covers. Retrying a batch after a failure is
therefore idempotent. Compacted runs remain until the store's owner deletes them.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from staywatch.sources import files

# The high and low halves of a line's 128-bit hash.
LINE_HASH_COLUMNS = ["hash_high", "hash_low"]


class LineRunStore:
    """Sorted runs of line hashes in a folder. ``buckets`` and ``fanout`` are fixed when the folder is first opened."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fanout: int = 2,
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        layout_file = posixpath.join(self.folder, "layout.json")
        if not files.exists(spark, layout_file):
            if fanout < 2:
                raise ValueError("fanout must be at least 2")
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            with files.staged(spark, layout_file) as staging_path:
                files.write_text(
                    spark,
                    staging_path,
                    json.dumps({"buckets": buckets, "fanout": fanout}),
                )
        layout = json.loads(files.read_text(spark, layout_file))
        self.buckets = layout["buckets"]
        self.fanout = layout["fanout"]

    def add(self, batch_id: int, hashes: DataFrame) -> DataFrame:
        """Add a batch of ``LINE_HASH_COLUMNS`` and ``owner`` rows. Batch ids start at 0 and must be added in order.

        Returns the hashes not seen in any earlier batch, each with its smallest owner.
        """
        if not files.exists(self.spark, self._location(0, batch_id)):
            new_hashes = (
                hashes.groupBy(*LINE_HASH_COLUMNS)
                .min("owner")
                .toDF(*LINE_HASH_COLUMNS, "owner")
            )
            for level, run_id in self.runs_before(batch_id):
                new_hashes = new_hashes.join(
                    self._run(level, run_id).hint("merge"),
                    LINE_HASH_COLUMNS,
                    "left_anti",
                )
            self._write(new_hashes, 0, batch_id)
        return self._run(0, batch_id)

    def runs_before(self, batch_id: int) -> list[tuple[int, int]]:
        """Return (level, run id) for the runs covering earlier batches, from the base-``fanout`` digits of ``batch_id``."""
        runs, level = [], 0
        while batch_id:
            runs += [
                (level, run_id)
                for run_id in range(batch_id - batch_id % self.fanout, batch_id)
            ]
            batch_id, level = batch_id // self.fanout, level + 1
        return runs[::-1]

    def _location(self, level: int, run_id: int) -> str:
        return posixpath.join(self.folder, f"level-{level}", f"run-{run_id:08d}")

    def _run(self, level: int, run_id: int) -> DataFrame:
        """Read a run, first compacting it from the level below if it doesn't exist yet."""
        location = self._location(level, run_id)
        if not files.exists(self.spark, location):
            if not level:
                raise ValueError(f"batch {run_id} hasn't been added to {self.folder}")
            child_runs = (
                self._run(level - 1, run_id * self.fanout + offset)
                for offset in range(self.fanout)
            )
            self._write(reduce(DataFrame.union, child_runs), level, run_id)
        key_columns = ", ".join(LINE_HASH_COLUMNS)
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (hash_high BIGINT, hash_low BIGINT, owner BIGINT) USING parquet "
                f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {self.buckets} BUCKETS LOCATION {{location}}",
                location=location,
            )
            return self.spark.table(table)

    def _write(self, df: DataFrame, level: int, run_id: int) -> None:
        writer = (
            df.repartition(self.buckets, *LINE_HASH_COLUMNS)
            .write.bucketBy(self.buckets, *LINE_HASH_COLUMNS)
            .sortBy(*LINE_HASH_COLUMNS)
        )
        with files.staged(
            self.spark, self._location(level, run_id)
        ) as staging_path, self._table_name() as table:
            writer.saveAsTable(table, "parquet", path=staging_path)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name, since bucketing requires a catalog entry. The drop on exit keeps the files."""
        name = f"line_run_{uuid.uuid4().int}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
