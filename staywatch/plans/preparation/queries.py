"""Queries that load, clean, profile and encode subscriber data."""

from pyspark.sql import DataFrame, SparkSession

from staywatch.functions.vectors import feature_array_to_columns
from staywatch.jobs import ingest, preparation
from staywatch.operators import auditing, cleaning, profiling, sketches, survival
from staywatch.operators.categories import CategoryCodes
from staywatch.operators.splitting import with_split
from staywatch.plans import inputs
from staywatch.schemas import CATEGORICAL_COLUMNS, FEATURE_COLUMNS
from staywatch.sources.csv_files import parse_lines
from staywatch.sources.warehouse import read_table, table_path
from staywatch.sources.workspace import Workspace, materialize_to_parquet


def csv_scan(spark: SparkSession, warehouse: str) -> DataFrame:
    """Load the training files as typed rows, with null for each invalid value."""
    return ingest.load_csv(
        spark,
        inputs.unpack_csv_files(spark, warehouse, "training_csv"),
        Workspace(spark) / "rows",
    )


def csv_header_check(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compare each training file's normalised header with the expected schema."""
    return auditing.check_headers(read_table(spark, warehouse, "training_csv"))


def csv_load_audit(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the incomplete, duplicate and retained rows in each training file."""
    workspace = Workspace(spark)
    return ingest.audit_lines(
        read_table(spark, warehouse, "training_csv"),
        workspace / "kept",
        workspace / "quarantine",
    )


def clean_subscribers(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return the complete, deduplicated subscriber rows, with the churn column renamed to ``label``."""
    return cleaning.clean(inputs.subscribers(spark, warehouse))


def field_profile(spark: SparkSession, warehouse: str) -> DataFrame:
    """Profile the missing values, range and dispersion of each feature before cleaning."""
    return profiling.profile_fields(inputs.subscribers(spark, warehouse))


def approx_feature_cuts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the approximate deciles of each feature."""
    return sketches.approx_feature_quantiles(inputs.subscribers(spark, warehouse))


def feature_correlations(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute pairwise correlations among the features and the churn label."""
    return profiling.compute_correlations(
        inputs.read_usable_subscribers(spark, warehouse),
        [*FEATURE_COLUMNS, "label_index"],
    )


def retention_curve(spark: SparkSession, warehouse: str) -> DataFrame:
    """Compute the retention rate at each account length, by international plan, from ground-truth labels."""
    return survival.retention_curve(inputs.read_usable_subscribers(spark, warehouse))


def label_conflicts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Find feature vectors that occur with both labels among usable subscribers, a source of irreducible error."""
    return auditing.label_conflicts(inputs.read_usable_subscribers(spark, warehouse))


def string_index(spark: SparkSession, warehouse: str) -> DataFrame:
    """Index the state, plan and label columns of the cleaned subscribers by frequency."""
    columns = [*CATEGORICAL_COLUMNS, "label"]
    categorical_df = materialize_to_parquet(
        clean_subscribers(spark, warehouse).select("customer_id", *columns)
    )
    return CategoryCodes.fit(categorical_df, columns).apply(categorical_df, columns)


def index_new_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Map the scoring files' categories, including unseen ones, to indices fitted on the training files."""
    codes_path = Workspace(spark) / "codes"
    training_df, scoring_df = (
        parse_lines(read_table(spark, warehouse, table))
        for table in ("training_csv", "scoring_csv")
    )
    CategoryCodes.fit(cleaning.clean(training_df)).save(codes_path)
    return CategoryCodes.load(spark, codes_path).coverage(scoring_df)


def scale_features(spark: SparkSession, warehouse: str) -> DataFrame:
    """Scale each feature of the usable subscribers to unit standard deviation."""
    subscribers_path = table_path(warehouse, "subscribers")
    scaled_df = preparation.scale_subscribers(
        spark, subscribers_path, Workspace(spark) / "scale"
    )
    return scaled_df.select("customer_id", "label_index", *feature_array_to_columns())


def train_test_split(spark: SparkSession, warehouse: str) -> DataFrame:
    """Assign each usable subscriber to the train or test set using a deterministic 70/30 split."""
    return with_split(inputs.read_usable_subscribers(spark, warehouse)).select(
        "customer_id", "label_index", "side"
    )


def model_input(spark: SparkSession, warehouse: str) -> DataFrame:
    """Build the train and test tables, fitting the feature scaler on the training rows only."""
    workspace = Workspace(spark)
    subscribers_path = table_path(warehouse, "subscribers")
    model_input_df = preparation.write_model_input(
        spark, subscribers_path, workspace / "train", workspace / "test"
    )
    return model_input_df.select(
        "customer_id", "label_index", "side", *feature_array_to_columns()
    )
