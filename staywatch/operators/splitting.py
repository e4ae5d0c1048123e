"""Deterministic hash-based splits that depend only on a row's content and the seed.

``randomSplit`` depends on partitioning and row order, so a lost executor or a rewritten table can move rows
between train and test. Hashing the row is stable in both cases and needs no sort.
"""

from collections.abc import Iterable, Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.projection import with_column_evaluated_once

SEED = 42
TRAIN = "train"
TEST = "test"
TRAIN_TEST_WEIGHTS = {TRAIN: 70, TEST: 30}


def assign_split(
    columns: Iterable[str], weights: Mapping[str | int, float], seed: int = SEED
) -> Column:
    """Assign each row a key of ``weights``, in proportion to its weight. Equal values always get the same split."""
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *sorted(columns)), 11) / 2**53
    )
    *splits, last_split = weights
    total = sum(weights.values())
    cases = [
        F.when(uniform_hash < bound / total, split)
        for split, bound in zip(splits, accumulate(weights.values()))
    ]
    return F.coalesce(*cases, F.lit(last_split))


def with_split(
    df: DataFrame,
    weights: Mapping[str | int, float] = TRAIN_TEST_WEIGHTS,
    seed: int = SEED,
    by: Iterable[str] = (),
) -> DataFrame:
    """Add the split column ``side`` by hashing ``by``, or all columns. Defaults to 70% ``train`` and 30% ``test``."""
    # Filtering directly on a hash of this many columns can cost Spark's optimizer many seconds.
    return with_column_evaluated_once(
        df, "side", assign_split(by or df.columns, weights, seed)
    )


def filter_split(df: DataFrame, split: str | int) -> DataFrame:
    """Return the rows assigned to the given split."""
    return df.where(F.col("side") == split)
