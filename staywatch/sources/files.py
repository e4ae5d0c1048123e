"""Directory and small-file utilities for any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Matches non-hidden entries. Spark's readers skip names that start with "_" or ".".
VISIBLE_FILES_GLOB = "[^_.]*"

# Moved files keep their modification time, and by default a file stream ignores files older than a week.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}


def _open(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _open(spark, location)
    return fs.exists(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, so that other applications resolve it to the same location."""
    fs, path = _open(spark, location)
    return fs.makeQualified(path).toString()


def require_path_absent(spark: SparkSession, location: str) -> None:
    """Raise ``FileExistsError`` if the path already exists."""
    if exists(spark, location):
        raise FileExistsError(f"{location} exists already and won't be overwritten")


def _glob(spark: SparkSession, folder: str, pattern: str):
    escaped_folder = "".join(
        f"\\{char}" if char in "\\*?[]{}" else char for char in folder
    )
    fs, path = _open(spark, posixpath.join(escaped_folder, pattern))
    return fs.globStatus(path) or []


def list_matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries under ``folder`` that match a glob pattern."""
    return sorted(
        status.getPath().getName() for status in _glob(spark, folder, pattern)
    )


def count_matching(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the entries under ``folder`` that match a glob pattern."""
    return len(_glob(spark, folder, pattern))


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each glob match, keyed and sorted by its path relative to ``folder``."""
    matches = sorted(
        (status.getPath().toString(), status.getLen())
        for status in _glob(spark, folder, pattern)
    )
    return {
        "/".join(path.split("/")[-1 - pattern.count("/") :]): size
        for path, size in matches
    }


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, path = _open(spark, location)
    fs.mkdirs(path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    location = posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, path = _open(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = _open(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, failing if it already exists."""
    fs, path = _open(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def concatenate(
    spark: SparkSession,
    sources: Iterable[str],
    target: str,
    header: str,
    footer: str,
    skip: int = 0,
) -> None:
    """Stream files into a new file between a header and a footer, skipping ``skip`` bytes of the first source."""
    fs, path = _open(spark, target)
    with closing(fs.create(path, False)) as output:
        output.write(header.encode())
        for index, source in enumerate(sources):
            source_fs, source_path = _open(spark, source)
            with closing(source_fs.open(source_path)) as stream:
                stream.seek(0 if index else skip)
                stream.transferTo(output)
        output.write(footer.encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    require_path_absent(spark, target)
    fs, path = _open(spark, target)
    fs.mkdirs(path.getParent())
    if not fs.rename(_open(spark, source)[1], path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path that is atomically renamed to ``target`` if the block succeeds.

    The staging name starts with an underscore, so Spark's readers ignore any output left by a failed block.
    """
    require_path_absent(spark, target)
    staging_path = posixpath.join(
        posixpath.dirname(target.rstrip("/")), f"_draft-{uuid.uuid4().hex}"
    )
    yield staging_path
    move(spark, staging_path, target)
