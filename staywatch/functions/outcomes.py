"""Column expressions for labels, predictions and probabilities. Class 1 is churned and class 0 is retained."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STAY = 0.0
LEAVE = 1.0

# Label values used in the subscriber files.
CHURNED_LABEL = "True"
RETAINED_LABEL = "False"

# A subscriber is predicted to churn when the churn probability exceeds this threshold.
CHURN_THRESHOLD = 0.5


def label_index(
    label_col: str = "label", left: str = CHURNED_LABEL, stayed: str = RETAINED_LABEL
) -> Column:
    """Map a label to its class index, or null if unrecognized. Churn is 1 even when it is the majority class."""
    return F.when(F.col(label_col) == left, LEAVE).when(
        F.col(label_col) == stayed, STAY
    )


def is_churn(name: str = "prediction") -> Column:
    """Check whether the column holds the churned class."""
    return F.col(name) == LEAVE


def is_retained(name: str = "prediction") -> Column:
    """Check whether the column holds the retained class."""
    return F.col(name) == STAY


def is_valid_class(name: str = "prediction") -> Column:
    """Check whether the column holds one of the two classes."""
    return F.col(name).isin(STAY, LEAVE)


def churn_flag(name: str = "prediction") -> Column:
    """Return 1 for the churned class and 0 for anything else, including null."""
    return F.when(is_churn(name), 1).otherwise(0)


def predicted_class(probability_col: str = "p_leave") -> Column:
    """Convert a churn probability to a class using ``CHURN_THRESHOLD``."""
    return (F.col(probability_col) > CHURN_THRESHOLD).cast("double")


def stored_p_stay() -> Column:
    """Extract ``p_stay`` from a stored ``probability`` array, or null if it is missing."""
    return F.get("probability", 0).alias("p_stay")


def stored_p_leave() -> Column:
    """Extract ``p_leave`` from a stored ``probability`` array, or null if it is missing."""
    return F.get("probability", 1).alias("p_leave")


def is_probability(name: str = "p_leave") -> Column:
    """Check whether the value is between 0 and 1 inclusive. False for NaN."""
    return F.col(name).between(0.0, 1.0)
