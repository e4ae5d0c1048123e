"""Jobs that prepare features and save the fitted encodings and scaling parameters for later runs."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.operators.categories import CategoryCodes
from staywatch.operators.cleaning import clean, usable_rows
from staywatch.operators.scaling import FeatureScale, fit_and_scale_features
from staywatch.operators.splitting import TEST, TRAIN, filter_split, with_split
from staywatch.schemas import FEATURE_COLUMNS
from staywatch.sources.csv_files import read_csv
from staywatch.sources.subscribers import read_subscribers
from staywatch.sources.tables import publish
from staywatch.sources.workspace import materialize_to_parquet


def learn_codes(spark: SparkSession, source: str, codes: str) -> DataFrame:
    """Fit and save category codes for the state and both plan columns from the clean rows of CSV files."""
    category_codes = CategoryCodes.fit(clean(read_csv(spark, source)))
    category_codes.save(codes)
    return category_codes.table


def apply_codes(spark: SparkSession, source: str, codes: str) -> DataFrame:
    """Show the saved code for each category value in new CSV files, flagging values unseen in training."""
    return CategoryCodes.load(spark, codes).coverage(read_csv(spark, source))


def scale_subscribers(spark: SparkSession, subscribers: str, scale: str) -> DataFrame:
    """Scale the usable subscribers' features to unit variance and save the standard deviations to ``scale``."""
    usable_df = usable_rows(read_subscribers(spark, subscribers))
    scaled_df, scaler = fit_and_scale_features(
        usable_df.select("customer_id", "label_index", *FEATURE_COLUMNS)
    )
    scaler.save(spark, scale)
    return scaled_df.drop(*FEATURE_COLUMNS)


def write_model_input(
    spark: SparkSession, subscribers: str, train: str, test: str
) -> DataFrame:
    """Write train and test tables of ML vectors and labels, fitting the scaler on the train split only.

    Returns the union of both tables, with the split name in ``side`` and ``features`` as an array.
    """
    usable_df = with_split(usable_rows(read_subscribers(spark, subscribers)))
    df = materialize_to_parquet(
        usable_df.select("customer_id", "label_index", "side", *FEATURE_COLUMNS)
    )
    feature_vector = array_to_vector(
        FeatureScale.fit(filter_split(df, TRAIN)).scaled()
    ).alias("features")

    def write_split(split_name: str, location: str) -> DataFrame:
        split_df = publish(
            filter_split(df, split_name).select(
                "customer_id", "label_index", feature_vector
            ),
            location,
        )
        return split_df.withColumns(
            {"side": F.lit(split_name), "features": vector_to_array("features")}
        )

    return write_split(TRAIN, train).unionByName(write_split(TEST, test))
