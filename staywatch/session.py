"""SparkSession creation and related utilities."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark's default file open cost is 4 MB. CSV parsing is so slow that, with many small files, the default causes
# task skew by packing all the larger files into a few partitions.
SMALL_FILE_PACKING_CONF = {"spark.sql.files.openCostInBytes": "256k"}

# Results never depend on these settings, so the jobs can also run in an externally created session.
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "staywatch", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and shuffle partitions come from ``conf`` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULT_CONF, **(conf or {})})
        .getOrCreate()
    )


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with the caller's config plus overrides. The original, which may be shared, is unchanged."""
    new_session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - new_session.conf.getAll.items())
    for key, value in {**inherited_conf, **conf_overrides}.items():
        new_session.conf.set(key, value)
    return new_session


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow so that reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 3,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, overlapping the Spark jobs to improve cluster utilisation."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
