"""Data quality checks for ingested CSV files (as a line table), topic records and labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.outcomes import is_churn, is_retained
from staywatch.functions.text import split_csv_line, normalized_name
from staywatch.functions.times import whole_seconds_between
from staywatch.operators.cleaning import is_complete
from staywatch.operators.ordering import with_preceding_max
from staywatch.schemas import CSV_LINE_SCHEMA, CSV_ROW_SCHEMA, FEATURE_COLUMNS
from staywatch.sources.csv_files import is_data_line, parse_lines

REASON_INCOMPLETE = "incomplete"
REASON_DUPLICATE = "repeated"


def check_headers(lines_df: DataFrame) -> DataFrame:
    """Compare each file's normalized header with the schema.

    Columns are mapped by position, so a file with swapped columns would load without error. ``mismatches``
    counts the fields missing from their expected position, and ``has_collision`` flags duplicate names.
    """
    headers_df = lines_df.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(split_csv_line("line_text"), normalized_name).alias("found"),
    )
    mismatched_names = F.filter(
        F.lit(CSV_ROW_SCHEMA.names), lambda name, i: ~name.eqNullSafe(F.get("found", i))
    )
    return headers_df.select(
        "file_name",
        F.array_join("found", ",").alias("names"),
        F.size("found").alias("name_count"),
        F.size(mismatched_names).alias("mismatches"),
        (F.size(F.array_distinct("found")) < F.size("found")).alias("has_collision"),
    )


def get_valid_rows(lines_df: DataFrame) -> DataFrame:
    """Parse the data lines and deduplicate the complete rows, keeping the lowest ``line_id`` of each."""
    parsed_df = parse_lines(lines_df, "line_id")
    complete_df = parsed_df.where(is_complete(parsed_df.select(*CSV_ROW_SCHEMA.names)))
    return complete_df.groupBy(*CSV_ROW_SCHEMA.names).agg(
        F.min("line_id").alias("line_id")
    )


def get_rejected_lines(lines_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Return the data lines that are not in ``valid_df``, each with a rejection ``reason``.

    The anti join uses the unique ``line_id`` rather than row content, so a heavily duplicated row doesn't
    become a hot key and only the rejected lines are reparsed.
    """
    parsed_df = parse_lines(
        lines_df.join(valid_df.select("line_id"), "line_id", "left_anti"),
        *CSV_LINE_SCHEMA.names,
    )
    reason = F.when(
        is_complete(parsed_df.select(*CSV_ROW_SCHEMA.names)), REASON_DUPLICATE
    ).otherwise(REASON_INCOMPLETE)
    return parsed_df.select(*CSV_LINE_SCHEMA.names, reason.alias("reason"))


def summarize_load(lines_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Count the total, incomplete, duplicate and valid data rows per file, including empty files."""
    file_counts_df = lines_df.groupBy("file_name").agg(
        F.count_if(is_data_line()).alias("data_rows")
    )
    rejected_counts_df = rejected_df.groupBy("file_name").agg(
        *(
            F.count_if(F.col("reason") == reason).alias(f"{reason}_rows")
            for reason in (REASON_INCOMPLETE, REASON_DUPLICATE)
        )
    )
    counts_df = file_counts_df.join(rejected_counts_df, "file_name", "left").fillna(0)
    return counts_df.withColumn(
        "kept_rows",
        F.col("data_rows") - F.col("incomplete_rows") - F.col("repeated_rows"),
    )


def summarize_delivery(records_df: DataFrame, grace_seconds: int = 60) -> DataFrame:
    """Summarize record counts, missing offsets and late arrivals per topic partition.

    A record's delay is how far its ``sent_at`` lags the maximum ``sent_at`` at earlier offsets. The record is
    late if the delay exceeds ``grace_seconds``.
    """
    offsets_df = records_df.select("topic_partition", "topic_offset", "sent_at")
    arrivals_df = with_preceding_max(
        offsets_df, ["topic_partition"], ["topic_offset"], F.col("sent_at"), "newest"
    )
    delay = F.greatest(whole_seconds_between("sent_at", "newest"), F.lit(0))
    return arrivals_df.groupBy("topic_partition").agg(
        F.count("*").alias("records"),
        (F.max("topic_offset") - F.min("topic_offset") + 1 - F.count("*")).alias(
            "missing_offsets"
        ),
        F.count_if(delay > grace_seconds).alias("late_records"),
        F.max(delay).alias("longest_delay_seconds"),
    )


def label_conflicts(usable_df: DataFrame) -> DataFrame:
    """Return the feature vectors that occur with both labels, with the row count for each label.

    Identical features get identical predictions, so the smaller count is a lower bound on any model's errors.
    """
    label_counts_df = usable_df.groupBy(*FEATURE_COLUMNS).agg(
        F.count_if(is_churn("label_index")).alias("left_rows"),
        F.count_if(is_retained("label_index")).alias("stayed_rows"),
    )
    return label_counts_df.withColumn(
        "certain_errors", F.least("left_rows", "stayed_rows")
    ).where("certain_errors > 0")
