"""Versioned Parquet tables with atomic writes and idempotent named commits.

Each write is staged in a hidden directory and renamed to ``<location>/version=<n>/commit=<name>`` on
completion. An append adds a commit to the latest version and a replace creates the next version, so files
are never overwritten and readers see a consistent snapshot. A version that replaces only some rows lists
the directories it inherits from earlier versions. A table supports one writer at a time; a write that detects
a conflicting concurrent write fails rather than hide the other writer's rows.
"""

import json
import posixpath
import re
import uuid
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staywatch.sources import files

_SCHEMA_FILE = "_schema.json"
_INHERITANCE_FILE = "_inherited.json"
_ANONYMOUS_COMMIT_PREFIX = "commit=@"

SMALL_FILE_BYTES = 16 * 2**20


class Table:
    """A versioned Parquet table. Plain Parquet files are also supported, but are read-only."""

    def __init__(
        self, spark: SparkSession, location: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.location = location
        self.partition_by = list(partition_by)
        self._newest: int | None = None

    def read(self, folders: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of selected ``folders`` from ``partitions``. Later writes don't affect it."""
        version = self._version()
        if version is None:
            return self.spark.read.parquet(self.location)
        if folders is None:
            folders = [*self._inherited(version)["folders"], f"version={version}"]
        schema = self._schema(version)
        reader = self.spark.read.schema(schema).option("basePath", self.location)
        return reader.parquet(
            *(posixpath.join(self.location, folder) for folder in folders)
        ).select(*schema.names)

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition, such as ``month=2025-01-01``, to its directories, relative to the table root."""
        version = self._version()
        partition_folders = defaultdict(list)
        if version is not None:
            pattern = posixpath.join(
                f"version={version}",
                "commit=*",
                *(f"{name}=*" for name in self.partition_by),
            )
            for folder in (
                *self._inherited(version)["folders"],
                *files.get_file_sizes(self.spark, self.location, pattern),
            ):
                partition_folders["/".join(folder.split("/")[2:])].append(folder)
        return dict(sorted(partition_folders.items()))

    def is_written(self) -> bool:
        """Return whether the table has any commits."""
        return self.commit_count() > 0

    def has(self, commit_id: str) -> bool:
        """Return whether a commit has completed. Ids of the form ``<series>-<number>`` must be committed in order."""
        version = self._version()
        if version is None:
            return False
        series, number = _parse_commit_id(commit_id)
        if self._inherited(version)["commits"].get(series, -1) >= number:
            return True
        return files.exists(
            self.spark,
            posixpath.join(self._folder(version), _commit_folder_name(commit_id)),
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table if it doesn't exist."""
        if self._version() is None:
            with files.staged(
                self.spark, self._folder(self._next_version())
            ) as staging_path:
                files.write_text(
                    self.spark,
                    posixpath.join(staging_path, _SCHEMA_FILE),
                    schema.json(),
                )

    def append(self, df: DataFrame, commit_id: str | None = None) -> None:
        """Append rows atomically. Repeating a ``commit_id`` is a no-op.

        Table columns missing from ``df`` are read back as null.
        """
        if commit_id and self.has(commit_id):
            return
        self.create(df.schema)
        version = self._version()
        table_fields = {field.simpleString() for field in self._schema(version)}
        unknown_fields = [
            field.simpleString()
            for field in df.schema
            if field.simpleString() not in table_fields
        ]
        if unknown_fields:
            raise ValueError(f"{self.location} holds no {', '.join(unknown_fields)}")
        with files.staged(
            self.spark,
            posixpath.join(self._folder(version), _commit_folder_name(commit_id)),
        ) as staging_path:
            df.write.parquet(staging_path, partitionBy=self.partition_by)
            if self._version() != version:
                raise RuntimeError(
                    f"{self.location} was replaced while rows were being appended"
                )

    def replace(
        self,
        df: DataFrame,
        commit_id: str | None = None,
        folders: Collection[str] | None = None,
    ) -> None:
        """Atomically replace all rows, or only those in ``folders``, with ``df``.

        ``df`` may be derived from the table itself. Earlier commit ids carry over to the new version.
        """
        if commit_id and self.has(commit_id):
            return
        version = self._next_version()
        commits = self._commits()
        retained_folders = (
            []
            if folders is None
            else sorted(set().union(*self.partitions().values()) - set(folders))
        )
        latest_by_series = self._inherited(version - 1)["commits"]
        for name in commits:
            if not name.startswith(_ANONYMOUS_COMMIT_PREFIX):
                series, number = _parse_commit_id(unquote(name.removeprefix("commit=")))
                latest_by_series[series] = max(
                    number, latest_by_series.get(series, number)
                )
        with files.staged(self.spark, self._folder(version)) as staging_path:
            manifest_json = json.dumps(
                {"folders": retained_folders, "commits": latest_by_series}
            )
            files.write_text(
                self.spark,
                posixpath.join(staging_path, _INHERITANCE_FILE),
                manifest_json,
            )
            files.write_text(
                self.spark, posixpath.join(staging_path, _SCHEMA_FILE), df.schema.json()
            )
            df.write.parquet(
                posixpath.join(staging_path, _commit_folder_name(commit_id)),
                partitionBy=self.partition_by,
            )
            if self._commits() != commits:
                raise RuntimeError(
                    f"{self.location} was appended to while it was being replaced"
                )

    def merge_small_files(self, threshold_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact directories whose average file size is below ``threshold_bytes``, leaving the others in place."""
        folders_to_compact = []
        for folders in self.partitions().values():
            sizes = {
                name: files.get_file_sizes(
                    self.spark, posixpath.join(self.location, name), "part-*"
                )
                for name in folders
            }
            small_file_folders = [
                name
                for name in folders
                if sum(sizes[name].values()) < threshold_bytes * len(sizes[name])
            ]
            if sum(len(sizes[name]) for name in small_file_folders) > 1:
                folders_to_compact += small_file_folders
        if folders_to_compact:
            self.replace(
                self.read(folders_to_compact).hint("rebalance", *self.partition_by),
                folders=folders_to_compact,
            )

    def commit_count(self) -> int:
        """Count the commits in the latest version, including the replace that created it, if any."""
        return len(self._commits())

    def _commits(self) -> list[str]:
        version = self._version()
        return (
            []
            if version is None
            else files.list_matching(self.spark, self._folder(version), "commit=*")
        )

    def _version(self) -> int | None:
        """Return the latest version. The directory is listed once; later calls only probe for newer versions."""
        if self._newest is None:
            names = files.list_matching(self.spark, self.location, "version=*")
            self._newest = max(
                (int(name.removeprefix("version=")) for name in names), default=None
            )
        else:
            while files.exists(self.spark, self._folder(self._newest + 1)):
                self._newest += 1
        return self._newest

    def _next_version(self) -> int:
        version = self._version()
        if version is None and files.count_matching(
            self.spark, self.location, files.VISIBLE_FILES_GLOB
        ):
            raise FileExistsError(
                f"{self.location} holds other files; load them into a new table instead"
            )
        return 0 if version is None else version + 1

    def _folder(self, version: int) -> str:
        return posixpath.join(self.location, f"version={version}")

    def _schema(self, version: int) -> StructType:
        schema_json = files.read_text(
            self.spark, posixpath.join(self._folder(version), _SCHEMA_FILE)
        )
        return StructType.fromJson(json.loads(schema_json))

    def _inherited(self, version: int) -> dict:
        """Read a version's manifest: its inherited ``folders`` and the last number in each series of ``commits``."""
        manifest_path = posixpath.join(self._folder(version), _INHERITANCE_FILE)
        if not files.exists(self.spark, manifest_path):
            return {"folders": [], "commits": {}}
        return json.loads(files.read_text(self.spark, manifest_path))


def _commit_folder_name(commit_id: str | None) -> str:
    return (
        f"commit={quote(commit_id, safe='')}"
        if commit_id
        else f"{_ANONYMOUS_COMMIT_PREFIX}{uuid.uuid4().hex}"
    )


def _parse_commit_id(commit_id: str) -> tuple[str, int]:
    match = re.fullmatch(r"(.*-)([0-9]+)", commit_id)
    return (match[1], int(match[2])) if match else (commit_id, 0)


def publish(df: DataFrame, location: str) -> DataFrame:
    """Replace the contents of the table at ``location`` with ``df`` and read the result back."""
    table = Table(df.sparkSession, location)
    table.replace(df)
    return table.read()


class ConnectorTable:
    """A table backed by any Spark data source, such as a document database. Supports reads and appends.

    Commit ids aren't tracked, so a retried write duplicates its rows unless the options
    configure the source to upsert by key.
    """

    def __init__(
        self, spark: SparkSession, source_format: str, options: Mapping[str, str]
    ):
        self.spark = spark
        self.source_format = source_format
        self.options = dict(options)

    def read(self) -> DataFrame:
        """Read all rows from the data source."""
        return self.spark.read.format(self.source_format).options(**self.options).load()

    def has(self, commit_id: str) -> bool:
        """Return ``False``, as commit ids aren't tracked."""
        return False

    def create(self, schema: StructType) -> None:
        """Do nothing: the data source creates the table on the first write."""

    def append(self, df: DataFrame, commit_id: str | None = None) -> None:
        """Append rows in parallel from the executors."""
        df.write.format(self.source_format).options(**self.options).mode(
            "append"
        ).save()
