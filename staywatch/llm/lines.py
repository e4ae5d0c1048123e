"""Cross-document line deduplication, using only built-in DataFrame functions.

Text is split on line feeds; null or empty text counts as one empty line. A line's key is the line with surrounding
ASCII whitespace trimmed and A-Z lowercased. A key of at least ``least_length`` code points is owned by the first
document that contains it. The owner keeps every line with that key, and matching lines are removed from all others.

Keys are compared by 128-bit hash, and only hashes and line numbers are shuffled until the text is reassembled. Hashes
are aggregated first and the join key includes the document id, so a line shared by most documents does not cause skew.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywatch.functions.projection import (
    unique_column_name,
    with_column_evaluated_once,
)
from staywatch.llm.columns import ASCII_WHITESPACE, ascii_lower, to_valid_utf8
from staywatch.llm.line_runs import LINE_HASH_COLUMNS, LineRunStore
from staywatch.sources.workspace import Workspace


def drop_repeated_lines(
    docs: DataFrame,
    least_length: int = 10,
    batches: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that also appear in a document with a smaller integer id, and add line counts.

    ``n_lines`` is the original line count and ``n_dropped`` the number removed. The corpus is processed through a new
    ``LineRunStore`` in ``batches`` id ranges; the batch count does not affect the result. Every row is returned, even
    if no lines remain. Rows with the same id are treated as one document, and rows with a null id neither own nor
    lose lines. All other columns are preserved, except that existing count columns are overwritten.
    """
    spark = docs.sparkSession
    workspace = Workspace(docs.sparkSession)
    quantiles = [i / batches for i in range(1, batches + 1)]
    boundaries = (
        docs.agg(
            F.percentile_approx(F.col(id_column).cast("bigint"), quantiles)
        ).first()[0]
        or []
    )[:-1]
    batch_id = sum(
        ((F.col("owner") > boundary).cast("int") for boundary in boundaries), F.lit(0)
    )
    lines = _hash_lines(docs, least_length, id_column, text_column).withColumn(
        "batch", batch_id
    )
    lines.write.partitionBy("batch").parquet(workspace / "lines")
    lines = spark.read.schema(lines.schema).parquet(workspace / "lines")
    store = LineRunStore(spark, workspace / "runs")
    duplicate_dfs = [
        _find_duplicate_lines(lines.where(F.col("batch") == i), store, i)
        for i in range(len(boundaries) + 1)
    ]
    return _remove_lines(
        docs, reduce(DataFrame.union, duplicate_dfs), id_column, text_column
    )


def drop_seen_lines(
    docs: DataFrame,
    store: LineRunStore,
    batch_id: int,
    least_length: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply ``drop_repeated_lines`` incrementally to one batch, such as a new crawl or a streaming micro-batch.

    Lines from earlier batches take precedence regardless of document id. Reprocessing a batch is idempotent.
    """
    duplicates = _find_duplicate_lines(
        _hash_lines(docs, least_length, id_column, text_column), store, batch_id
    )
    return _remove_lines(docs, duplicates, id_column, text_column)


def _row_hash(id_column: str, text_column: str) -> Column:
    """Hash the id and text to distinguish rows that share an id."""
    return F.xxhash64(
        F.col(id_column).cast("bigint"), F.col(text_column).cast("string")
    )


def _hash_lines(
    docs: DataFrame, least_length: int, id_column: str, text_column: str
) -> DataFrame:
    doc_id = F.col(id_column).cast("bigint")
    row_hash = _row_hash(id_column, text_column)
    texts = (
        docs.where(doc_id.isNotNull())
        .select(doc_id, row_hash, to_valid_utf8(text_column))
        .toDF("owner", "row", "text")
    )
    lines = texts.select(
        "owner", "row", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(ASCII_WHITESPACE))).where(
        F.length("line") >= least_length
    )
    normalized = trimmed.withColumn("line", ascii_lower(F.col("line")))
    return normalized.withColumns(
        {name: F.xxhash64(F.lit(name), "line") for name in LINE_HASH_COLUMNS}
    ).drop("line")


def _find_duplicate_lines(
    lines: DataFrame, store: LineRunStore, batch_id: int
) -> DataFrame:
    return lines.join(
        store.add(batch_id, lines), [*LINE_HASH_COLUMNS, "owner"], "left_anti"
    ).select("owner", "row", "line_no")


def _remove_lines(
    docs: DataFrame, duplicates: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    owner_col, hash_col, dropped_col, lines_col = (
        unique_column_name(name, docs) for name in ("owner", "row", "lost", "lines")
    )
    dropped_by_row = (
        duplicates.groupBy("owner", "row")
        .agg(F.collect_set("line_no"))
        .toDF(owner_col, hash_col, dropped_col)
    )
    keyed = docs.withColumns(
        {
            owner_col: F.col(id_column).cast("bigint"),
            hash_col: _row_hash(id_column, text_column),
        }
    )
    joined = keyed.join(dropped_by_row, [owner_col, hash_col], "left")
    split = joined.withColumns(
        {
            dropped_col: F.coalesce(dropped_col, F.array()),
            lines_col: F.split(to_valid_utf8(text_column), "\n"),
        }
    )
    retained_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_col
    )
    text = F.array_join(
        F.transform(retained_line_numbers, lambda line_no: F.get(lines_col, line_no)),
        "\n",
    )
    counts = {
        "n_lines": F.size(lines_col).cast("bigint"),
        "n_dropped": F.size(dropped_col).cast("bigint"),
    }
    return with_column_evaluated_once(
        split.withColumns(counts), text_column, text
    ).drop(owner_col, hash_col, dropped_col, lines_col)
