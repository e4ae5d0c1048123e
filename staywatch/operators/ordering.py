"""Order-dependent aggregations for groups that are too large for one task.

A window function sorts each group in a single task. Here the rows are first range-partitioned on the full
sort key into slices of similar size, which also splits large groups. Windows then run within each slice,
and the aggregate of the group's preceding slices is joined back afterwards.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staywatch.operators.skew import HOT_KEY_ROWS, hot_key_test
from staywatch.sources.workspace import checkpoint_df


def earliest_id(timestamp_col: str, id_col: str, value: str | None = None) -> Column:
    """Aggregate to the smallest id among the rows with the earliest timestamp, or to that row's ``value``.

    The timestamp and id are packed into one decimal, as a struct would force sort instead of hash aggregation.
    """
    return F.expr(
        f"min_by({value or id_col}, CAST(unix_micros({timestamp_col}) AS DECIMAL(18, 0)) * {2**64}BD + {id_col})"
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``. Map-side partial aggregation keeps hot keys cheap."""
    value_cols = [name for name in df.columns if name not in keys]
    # Spark sorts by key here, and its prefix sort only uses the first column, so lead composite keys with a hash.
    group_by = [F.xxhash64(*keys), *keys] if len(keys) > 1 else keys
    latest_df = df.groupBy(*group_by).agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def with_preceding_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the sum of ``value`` over the group's preceding rows. A constant 1 gives a zero-based row number."""
    sliced_df = _with_slice_prefix_aggregate(
        _with_range_slice(df, group_by, order_by), group_by, F.sum(value), F.sum
    )
    slice_sum = F.sum(value).over(
        _preceding_rows_window(["_slice", *group_by], order_by)
    )
    total = F.coalesce(slice_sum, F.lit(0)) + F.coalesce("_carry", F.lit(0))
    return sliced_df.select(*df.columns, total.alias(output_col))


def with_preceding_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the maximum ``value`` over the group's preceding rows; null for the group's first row."""
    sliced_df = _with_slice_prefix_aggregate(
        _with_range_slice(df, group_by, order_by), group_by, F.max(value), F.max
    )
    slice_max = F.max(value).over(
        _preceding_rows_window(["_slice", *group_by], order_by)
    )
    return sliced_df.select(
        *df.columns, F.greatest(slice_max, "_carry").alias(output_col)
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add the last non-null ``value`` among the key's preceding rows. Only hot keys are range-partitioned."""
    is_hot = hot_key_test(df, keys, hot_rows)
    previous_in_key = _last_non_null(value).over(_preceding_rows_window(keys, order_by))
    if is_hot is None:
        return df.withColumn(output_col, previous_in_key)
    last_value = F.max_by(value, F.when(value.isNotNull(), F.struct(*order_by)))
    sliced_df = _with_slice_prefix_aggregate(
        _with_range_slice(df.where(is_hot), keys, order_by),
        keys,
        last_value,
        _last_non_null,
    )
    previous_in_slice = _last_non_null(value).over(
        _preceding_rows_window(["_slice", *keys], order_by)
    )
    hot_df = sliced_df.select(
        *df.columns, F.coalesce(previous_in_slice, "_carry").alias(output_col)
    )
    return df.where(~is_hot).withColumn(output_col, previous_in_key).unionByName(hot_df)


def _last_non_null(value: Column | str) -> Column:
    return F.last(value, ignorenulls=True)


def _preceding_rows_window(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_range_slice(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the range partition id as ``_slice``. The result is checkpointed because range bounds vary between runs."""
    return checkpoint_df(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )


def _with_slice_prefix_aggregate(
    sliced_df: DataFrame,
    group_by: Sequence[str],
    slice_agg: Column,
    combine: Callable[[str], Column],
) -> DataFrame:
    """Add ``_carry``, the combined aggregate of the group's preceding slices; null in its first slice."""
    slice_aggs_df = sliced_df.groupBy("_slice", *group_by).agg(
        slice_agg.alias("_summary")
    )
    carry_df = slice_aggs_df.select(
        "_slice",
        F.struct(*group_by).alias("_group"),
        combine("_summary")
        .over(_preceding_rows_window(group_by, ["_slice"]))
        .alias("_carry"),
    ).where(F.col("_carry").isNotNull())
    # Only a slice's first group can start in an earlier slice, so this has at most one row per partition.
    carry_df = F.broadcast(carry_df)
    # Repartition by slice id, since the window's hash partitioning would put several slices in the same task.
    joined_df = sliced_df.repartitionById(
        max(1, sliced_df.rdd.getNumPartitions()), "_slice"
    ).join(carry_df, "_slice", "left")
    return joined_df.withColumn(
        "_carry", F.when(F.struct(*group_by) == F.col("_group"), F.col("_carry"))
    )
