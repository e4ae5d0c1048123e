"""Jobs that ingest raw CSV files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from staywatch.operators import auditing
from staywatch.sources.csv_files import read_csv, read_headers, read_lines
from staywatch.sources.tables import publish


def load_csv(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Load the CSV files under ``source`` into a typed table, keeping every row and nulling malformed values."""
    return publish(read_csv(spark, source), output)


def check_csv_headers(spark: SparkSession, source: str) -> DataFrame:
    """Report which CSV files under ``source`` have a header that doesn't match the schema."""
    return auditing.check_headers(read_headers(spark, source))


def audit_csv(
    spark: SparkSession, source: str, output: str, quarantine: str
) -> DataFrame:
    """Clean the CSV files under ``source``, quarantine the rejected rows and report counts per file."""
    return audit_lines(read_lines(spark, source), output, quarantine)


def audit_lines(lines_df: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Write valid rows to ``output`` and rejected data lines, with their rejection reasons, to ``quarantine``.

    Returns the counts for each file.
    """
    valid_df = publish(auditing.get_valid_rows(lines_df), output)
    rejected_df = publish(auditing.get_rejected_lines(lines_df, valid_df), quarantine)
    return auditing.summarize_load(lines_df, rejected_df)
