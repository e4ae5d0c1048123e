"""Exact equal-frequency bucketing of numeric columns.

With N values and B buckets, the target size (``step``) is N/B, rounded half up and at least 1. In ascending
order, all rows with the same value go into the current bucket, which closes once it reaches the target size.
Bucket B takes the remainder. Unlike ``ntile``, this never splits ties, so there may be fewer than B buckets.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.numbers import all_finite, integer_divide
from staywatch.functions.outcomes import churn_flag
from staywatch.functions.vectors import unpivot_features
from staywatch.operators.ordering import with_preceding_sum
from staywatch.session import create_small_df
from staywatch.sources.workspace import checkpoint_df, materialize_to_parquet

NUM_BUCKETS = 10

# Histograms with up to this many rows are folded in a single pass. Larger ones stay distributed.
MAX_FOLD_ROWS = 200_000


def histogram(predictions: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``total`` rows and ``leavers`` per finite ``value`` of each column, identified by ``slot``."""
    values_df = predictions.select(
        unpivot_features(columns), churn_flag().alias("leaves")
    ).where(all_finite(["value"]))
    return values_df.groupBy("slot", "value").agg(
        F.count("*").alias("total"), F.sum("leaves").alias("leavers")
    )


def equal_frequency_buckets(
    counts: DataFrame, buckets: int = NUM_BUCKETS, max_fold_rows: int = MAX_FOLD_ROWS
) -> DataFrame:
    """Aggregate a histogram into rows of ``slot``, ``bucket``, ``lo``, ``hi``, ``total`` and ``leavers``."""
    if buckets < 1:
        raise ValueError("at least one bucket is needed")
    counts = checkpoint_df(counts)
    find_boundaries = (
        _boundaries_by_fold
        if counts.count() <= max_fold_rows
        else _boundaries_by_lookup
    )
    # Safe to broadcast: one row per column, each with fewer boundaries than buckets.
    joined_df = counts.join(F.broadcast(find_boundaries(counts, buckets)), "slot")
    bucket = F.size(F.filter("ends", lambda boundary: boundary < F.col("value")))
    return joined_df.groupBy("slot", bucket.alias("bucket")).agg(
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
        F.sum("total").alias("total"),
        F.sum("leavers").alias("leavers"),
    )


def _target_bucket_size(buckets: int) -> Column:
    return F.greatest(
        F.lit(1), integer_divide(F.sum("total") * 2 + buckets, F.lit(2 * buckets))
    ).alias("step")


def _empty_boundaries(counts: DataFrame) -> Column:
    return (
        F.array()
        .cast(f"array<{counts.schema['value'].dataType.simpleString()}>")
        .alias("ends")
    )


def _boundaries_by_fold(counts: DataFrame, buckets: int) -> DataFrame:
    """Compute each closed bucket's inclusive upper boundary by folding over each column's sorted histogram."""

    def make_state(boundaries: Column, bucket_size: Column) -> Column:
        return F.struct(
            boundaries.alias("ends"), bucket_size.cast("bigint").alias("held")
        )

    def merge(acc: Column, entry: Column) -> Column:
        bucket_size = acc["held"] + entry["total"]
        should_close = (bucket_size >= F.col("step")) & (
            F.size(acc["ends"]) < buckets - 1
        )
        closed_state = make_state(
            F.concat(acc["ends"], F.array(entry["value"])), F.lit(0)
        )
        return F.when(should_close, closed_state).otherwise(
            make_state(acc["ends"], bucket_size)
        )

    entries = F.sort_array(F.collect_list(F.struct("value", "total"))).alias("entries")
    final_state = F.aggregate(
        "entries", make_state(_empty_boundaries(counts), F.lit(0)), merge
    )
    return (
        counts.groupBy("slot")
        .agg(entries, _target_bucket_size(buckets))
        .select("slot", final_state["ends"].alias("ends"))
    )


def _boundaries_by_lookup(counts: DataFrame, buckets: int) -> DataFrame:
    """Compute the same boundaries at any scale, by looking up the value one ``step`` of rows past each boundary.

    The cumulative counts are stored sorted, so looking up one row per column scans very little data.
    """
    ranked_df = with_preceding_sum(counts, ["slot"], ["value"], F.col("total"), "below")
    cumulative_df = materialize_to_parquet(
        ranked_df.selectExpr("slot", "value", "below", "below + total AS through")
    )
    target_sizes = dict(
        counts.groupBy("slot").agg(_target_bucket_size(buckets)).collect()
    )
    target_ranks, boundaries = target_sizes, {slot: [] for slot in target_sizes}
    for _ in range(buckets - 1):
        predicates = (
            f"(slot = {slot} AND below < {rank} AND through >= {rank})"
            for slot, rank in target_ranks.items()
        )
        boundary_rows = cumulative_df.where(
            " OR ".join(predicates) or "false"
        ).collect()
        target_ranks = {
            row.slot: row.through + target_sizes[row.slot] for row in boundary_rows
        }
        for row in boundary_rows:
            boundaries[row.slot].append(row.value)
    return create_small_df(
        counts.sparkSession,
        boundaries.items(),
        counts.select("slot", _empty_boundaries(counts)).schema,
    )
