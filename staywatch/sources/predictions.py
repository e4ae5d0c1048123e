"""The prediction store, which the scorers append to and the reports read."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.numbers import parse_numeric_columns
from staywatch.functions.times import utc_day
from staywatch.schemas import NUMERIC_TYPES, PREDICTION_SCHEMA
from staywatch.sources.tables import ConnectorTable, Table

# Loaded documents keep their ids. Each scorer type has a reserved id range, far below any database-assigned id.
CATCH_UP_ID_RANGE = range(-4 * 2**61, -3 * 2**61)
STREAM_ID_RANGE = range(-3 * 2**61, -2 * 2**61)


def to_doc_id(id_range: range, row_id: Column) -> Column:
    """Map a scorer's row id to a ``doc_id`` within ``id_range``."""
    return F.pmod(row_id, F.lit(len(id_range))) + id_range.start


def open_store_table(spark: SparkSession, location: str) -> Table:
    """Open a file-based store partitioned by month. Within a month, day filters rely on Parquet statistics."""
    return Table(spark, location, partition_by=["stored_month"])


def open_store(spark: SparkSession, uri: str) -> Table | ConnectorTable:
    """Open the store in a directory, or at ``mongodb://host/database.collection`` through the MongoDB connector."""
    if uri.startswith(("mongodb://", "mongodb+srv://")):
        return ConnectorTable(
            spark, "mongodb", {"connection.uri": uri, "idFieldList": "doc_id"}
        )
    return open_store_table(spark, uri)


def cast_numeric_columns(predictions_df: DataFrame) -> DataFrame:
    """Cast the numeric fields of stored predictions to numeric types. Spark prunes the casts of unused columns."""
    return predictions_df.withColumns(parse_numeric_columns(predictions_df.columns))


def read_predictions(
    spark: SparkSession, uri: str, since: date | None = None
) -> DataFrame:
    """Read typed predictions, parsing any numbers stored as strings, optionally from the UTC day ``since`` onward."""
    stored_df = open_store(spark, uri).read()
    if since:
        stored_df = stored_df.where(
            F.col("stored_at") >= datetime.combine(since, time.min, timezone.utc)
        )
        if "stored_month" in stored_df.columns:
            stored_df = stored_df.where(F.col("stored_month") >= since.replace(day=1))
    return cast_numeric_columns(stored_df)


def from_documents(documents_df: DataFrame) -> DataFrame:
    """Convert prediction documents to store rows. ``unreadable`` counts each row's unparseable numeric values."""
    parsed_df = cast_numeric_columns(
        documents_df.withColumn("texts", _count_non_null_numerics())
    )
    return _align_to_store_schema(
        parsed_df.withColumn("unreadable", F.col("texts") - _count_non_null_numerics())
    )


def _count_non_null_numerics() -> Column:
    return F.expr(" + ".join(f"int({name} IS NOT NULL)" for name in NUMERIC_TYPES))


def build_probability_array() -> Column:
    """Build the stored ``[1 - p_leave, p_leave]`` array, or null if the model outputs no probability."""
    p_leave = F.col("p_leave")
    return F.when(p_leave.isNotNull(), F.array(1 - p_leave, p_leave))


def from_scored(scored_df: DataFrame, doc_id: Column, model_name: str) -> DataFrame:
    """Convert newly scored rows to store rows, dropping features and other intermediate columns."""
    store_columns = {
        "doc_id": doc_id,
        "stored_at": F.current_timestamp(),
        "probability": build_probability_array(),
        "model_name": F.lit(model_name),
    }
    return _align_to_store_schema(scored_df.withColumns(store_columns))


def _align_to_store_schema(df: DataFrame) -> DataFrame:
    """Derive the date columns and project onto the store schema, filling missing columns with null."""
    day = utc_day("stored_at")
    return df.withColumns(
        {"stored_day": day, "stored_month": F.trunc(day, "month")}
    ).to(PREDICTION_SCHEMA)
