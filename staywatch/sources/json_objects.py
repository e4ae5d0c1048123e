"""JSON report files for web pages. Each holds a single object of any size, with one key-value pair per line."""

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.sources import files
from staywatch.sources.workspace import Workspace


def write_objects(
    entries_df: DataFrame, report_names: Iterable[str], folder: str
) -> None:
    """Write rows of ``report``, ``entry_key`` and ``entry_value`` as ``<report>.json`` files in a new directory.

    Executors write the JSON members to part files, which are then concatenated as a byte stream, so no object is
    ever held in memory. A report with no entries is written as an empty object.
    """
    spark = entries_df.sparkSession
    parts_dir = Workspace(entries_df.sparkSession) / "members"
    json_member = F.btrim(
        F.to_json(F.create_map("entry_key", "entry_value")), F.lit("{}")
    )
    entries_df.select("report", F.concat(F.lit(","), json_member)).write.partitionBy(
        "report"
    ).text(parts_dir, compression="none")
    with files.staged(spark, folder) as staging_path:
        for report in report_names:
            part_files = [
                posixpath.join(parts_dir, part)
                for part in files.get_file_sizes(
                    spark, parts_dir, f"report={report}/part-*"
                )
            ]
            # Skip the leading comma of the first member.
            files.concatenate(
                spark,
                part_files,
                posixpath.join(staging_path, f"{report}.json"),
                "{\n",
                "}\n",
                skip=1,
            )


def read_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Read the report entries written by ``write_objects``."""
    report = F.substring_index("_metadata.file_name", ".", 1).alias("report")
    json_object = F.concat(F.lit("{"), F.ltrim("value", F.lit(",")), F.lit("}"))
    entry = F.explode(F.from_json(json_object, "map<string, double>")).alias(
        "entry_key", "entry_value"
    )
    return (
        spark.read.text(folder)
        .select(report, "value")
        .where("value NOT IN ('{', '}')")
        .select("report", entry)
    )
