"""Explain individual churn predictions for retention agents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywatch.functions.outcomes import is_churn
from staywatch.functions.vectors import feature_name_at
from staywatch.models.forest import Forest


def explain_churn_predictions(forest: Forest, df: DataFrame) -> DataFrame:
    """Return the rows predicted to churn, each with the ``top_feature`` that increased its score the most.

    ``contribution`` is the size of that increase. Ties are broken by the lowest feature index.
    """
    churners_df = forest.with_contributions(forest.score(df).where(is_churn()))
    max_contribution = F.array_max("contributions")
    feature_index = F.array_position("contributions", max_contribution).cast("int") - 1
    return churners_df.withColumns(
        {
            "top_feature": feature_name_at(feature_index),
            "contribution": max_contribution,
        }
    )
