"""Common scoring interface for all models, regardless of how they were trained or saved."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame


class Model(ABC):
    """A classifier together with the feature scaling it was trained with.

    Scoring adds ``p_leave`` and ``prediction`` to each row of a batch or streaming DataFrame.
    It requires no join or shuffle, and a row's score never depends on other rows.
    """

    name: str

    @abstractmethod
    def score(self, df: DataFrame) -> DataFrame:
        """Scale and score the raw feature columns. The score is null unless all features are finite."""

    @abstractmethod
    def score_features(self, df: DataFrame, features: str = "features") -> DataFrame:
        """Score an array column of pre-scaled features. The score is null if the array is null."""
