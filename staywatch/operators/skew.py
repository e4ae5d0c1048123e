"""Handle data skew by detecting hot keys and spreading their rows across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.projection import unique_column_name

# Approximate row count at which a key is considered hot.
HOT_KEY_ROWS = 100_000

_MIN_SAMPLE_HITS = 50
_MAX_HOT_KEYS = 10_000


def hot_key_test(
    df: DataFrame, keys: Sequence[str], hot_rows: int = HOT_KEY_ROWS
) -> Column | None:
    """Return a predicate that matches rows with a hot key, or None if no key is hot.

    Hot keys are detected by hash in a small sample, which takes one scan of the key columns and almost no shuffle.
    The predicate only affects how rows are distributed across tasks, never the results.
    """
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    fraction = min(1.0, _MIN_SAMPLE_HITS / hot_rows)
    sample_counts_df = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.expr(key_hash).alias("hash"))
        .count()
    )
    hot_keys = (
        sample_counts_df.where(F.col("count") >= hot_rows * fraction)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    if not hot_keys:
        return None
    return F.expr(f"{key_hash} IN ({', '.join(f'{row.hash}L' for row in hot_keys)})")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``df`` to a lookup table of any size that has one row per key. Key comparison is null-safe.

    Spark's skew join optimization doesn't apply when the other side was just aggregated, as lookups usually
    are. Instead, rows with a hot key are salted by input partition id, and the matching lookup row is replicated
    for every salt. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    hash_col, key_col, salt_col = (
        unique_column_name(name, df, lookup_df) for name in ("_hash", "_key", "_salt")
    )
    # Struct comparison is null-safe. The hash comes first because Spark's prefix sort only uses the first column.
    join_keys = {hash_col: F.xxhash64(*keys), key_col: F.struct(*keys)}
    left_df = df.withColumns(join_keys)
    right_df = lookup_df.withColumns(join_keys)
    is_hot = hot_key_test(df, keys, hot_rows)
    if is_hot is None:
        return left_df.join(right_df.drop(*keys), [*join_keys], how).drop(*join_keys)
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left_df = left_df.withColumn(
        salt_col, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    right_df = right_df.withColumn(
        salt_col,
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return left_df.join(right_df.drop(*keys), [*join_keys, salt_col], how).drop(
        *join_keys, salt_col
    )
