"""Read and write subscriber CSV files: a header (ignored) followed by rows of 20 fields, mapped by position.

An empty, missing or malformed field becomes null without affecting the rest of its row. Fields are read as
strings first, so that numbers are parsed by the same rules as in messages and stored documents.

A *line table* stores such files as rows of ``line_id``, ``file_name``, ``line_no`` and ``line_text``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywatch.functions.numbers import parse_numeric_columns, integer_divide
from staywatch.functions.projection import evaluate_once, with_column_evaluated_once
from staywatch.schemas import (
    CSV_LINE_SCHEMA,
    CSV_ROW_SCHEMA,
    FEATURE_COLUMNS,
    STRING,
    build_schema,
)
from staywatch.session import SMALL_FILE_PACKING_CONF, clone_session
from staywatch.sources.files import NO_FILE_AGE_LIMIT_OPTIONS
from staywatch.sources.workspace import checkpoint_df, materialize_to_parquet

_RAW_CSV_SCHEMA = build_schema(**dict.fromkeys(CSV_ROW_SCHEMA.names, STRING))
_FILE_PARTITION_PREFIX = "file_name="

# Only quotes need escaping in a quoted field. The parser fails on a line with more fields than maxColumns.
_CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "maxColumns": "1000000",
    "mode": "PERMISSIVE",
}

# Maximum number of header positions to broadcast. Above this, a shuffle join is used.
BROADCAST_HEADERS = 4_000_000

LINES_PER_PART = 1_000_000


def read_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read typed data rows from a CSV file or all files under a directory. Large files are split across tasks."""
    raw_df = _select_with_file_metadata(
        clone_session(spark, SMALL_FILE_PACKING_CONF).read.text(
            location, recursiveFileLookup=True
        )
    )
    # Each scan recomputes its file splits based on the available executors. Using its RDD pins the partitioning.
    scan_jdf = raw_df.drop("file_name")._jdf
    return data_rows(
        DataFrame(
            spark._jsparkSession.createDataFrame(scan_jdf.rdd(), scan_jdf.schema()),
            spark,
        )
    )


def read_csv_stream(
    spark: SparkSession, folder: str, batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream raw lines from files arriving under a directory. Parse each micro-batch with ``data_rows``."""
    reader = clone_session(spark, SMALL_FILE_PACKING_CONF).readStream.options(
        **NO_FILE_AGE_LIMIT_OPTIONS, maxBytesPerTrigger=batch_bytes
    )
    return _select_with_file_metadata(reader.text(folder, recursiveFileLookup=True))


def data_rows(text: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the lines of complete files into typed data rows, retaining ``passthrough_cols`` such as ``file_name``.

    The first physical line of each file is always dropped, regardless of content; Spark's CSV reader would skip
    blank lines first. One pass finds the headers and a second drops them, so both must see the same partitions.
    """
    indexed_df = text.withColumn("position", F.monotonically_increasing_id())
    headers_df = (
        indexed_df.where("block = 0")
        .groupBy("file")
        .agg(F.min("position").alias("position"))
    )
    headers_df = checkpoint_df(headers_df.select("position"))
    data_df = indexed_df.join(
        (
            F.broadcast(headers_df)
            if headers_df.count() <= BROADCAST_HEADERS
            else headers_df
        ),
        "position",
        "anti",
    )
    return _parsed(data_df.where(_is_non_blank()), passthrough_cols)


def _select_with_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        _file_name().alias("file_name"),
        _line_text(),
    )


def _line_text() -> Column:
    return F.make_valid_utf8("value").alias("line_text")


def _file_name() -> Column:
    """Return a row's source file name. A large file may arrive as part files in a ``file_name=<name>`` partition."""
    parent_dir = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    partition_value = _unescaped(
        F.substr(parent_dir, F.lit(len(_FILE_PARTITION_PREFIX) + 1))
    )
    return _unescaped(
        F.when(
            parent_dir.startswith(_FILE_PARTITION_PREFIX), partition_value
        ).otherwise(F.col("_metadata.file_name"))
    )


def _unescaped(path: Column) -> Column:
    return F.when(
        path.contains("%"), F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    ).otherwise(path)


def _is_non_blank() -> Column:
    return F.trim("line_text") != ""


def is_data_line() -> Column:
    """Return a line table predicate that excludes headers and lines that are empty or contain only spaces."""
    return (F.col("line_no") != 1) & _is_non_blank()


def parse_lines(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse a line table into typed data rows, retaining the input columns named in ``passthrough_cols``."""
    return _parsed(lines_df.where(is_data_line()), passthrough_cols)


def _parsed(lines_df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    fields_df = with_column_evaluated_once(
        lines_df,
        "cells",
        F.from_csv("line_text", _RAW_CSV_SCHEMA.simpleString(), _CSV_OPTIONS),
    )
    fields_df = fields_df.select(*passthrough_cols, "cells.*")
    return fields_df.withColumns(parse_numeric_columns(FEATURE_COLUMNS)).select(
        evaluate_once(*fields_df.columns)
    )


def write_csv(
    lines_df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    lines_per_piece: int = LINES_PER_PART,
) -> None:
    """Write a line table as CSV files, preserving line content and order.

    Large files are split into parts written by multiple tasks. A part without the file's first line gets the standard
    header. Include ``file_name`` in ``partition_by`` so that readers can recover each part's original file name.
    """
    part_index = integer_divide(F.col("line_no") - 1, F.lit(lines_per_piece))
    outer_partition_cols = [name for name in partition_by if name != "file_name"]
    partition_cols = [
        *outer_partition_cols,
        "piece",
        *(["file_name"] if "file_name" in partition_by else []),
    ]
    parts_df = lines_df.withColumn(
        "piece", F.concat_ws("-", F.md5("file_name"), part_index)
    )
    parts_df = parts_df.select(*partition_cols, "line_no", "line_text")
    headerless_parts_df = (
        parts_df.groupBy(*partition_cols)
        .agg(F.min("line_no").alias("line_no"))
        .where("line_no != 1")
    )
    headers_df = headerless_parts_df.withColumns(
        {"line_no": F.lit(1), "line_text": F.lit(",".join(CSV_ROW_SCHEMA.names))}
    )
    sorted_df = (
        parts_df.unionByName(headers_df)
        .repartition("piece")
        .sortWithinPartitions(*partition_cols, "line_no")
    )
    sorted_df.drop("line_no").write.partitionBy(*partition_cols).text(folder)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the files under a location into a line table, using their full paths as ``file_name``.

    Lines are numbered within each file block and then offset by the line counts of the preceding blocks,
    so no task has to process an entire file. ``line_id`` is ordered by file name, then line number.
    """
    raw_df = materialize_to_parquet(_read_text(spark, location))
    block_keys = ["file_name", "block"]
    block_stats_df = raw_df.groupBy(*block_keys).agg(
        F.count("*").alias("lines"), F.max("position").alias("last")
    )
    # These windows process only one small row per block of about 128 MB.
    cumulative_windows = {
        "line_no": Window.partitionBy("file_name").orderBy("block"),
        "line_id": Window.orderBy(*block_keys),
    }
    offsets_df = block_stats_df.withColumns(
        {
            name: F.sum("lines").over(window) - F.col("last")
            for name, window in cumulative_windows.items()
        }
    )
    numbered_df = raw_df.join(offsets_df, block_keys).withColumns(
        {name: F.col(name) + F.col("position") for name in cumulative_windows}
    )
    return numbered_df.select(*CSV_LINE_SCHEMA.names)


def read_headers(spark: SparkSession, location: str) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text`` for the first line of each file under a location."""
    first_blocks_by_file = (
        _read_text(spark, location).where(F.col("block") == 0).groupBy("file_name")
    )
    return first_blocks_by_file.agg(
        F.lit(1).alias("line_no"), F.min_by("line_text", "position").alias("line_text")
    )


def _read_text(spark: SparkSession, location: str) -> DataFrame:
    """Read lines with their file path, block offset, and a ``position`` that is consecutive within each block."""
    return spark.read.text(location, recursiveFileLookup=True).select(
        _unescaped(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        _line_text(),
    )
