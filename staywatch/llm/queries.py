"""Queries that run the corpus operators on a directory's tables: ``documents``, ``labels``, ``benchmark`` and others."""

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.llm import urls
from staywatch.llm.columns import in_fold
from staywatch.llm.decontamination import find_benchmark_items
from staywatch.llm.extraction import extract_main_text
from staywatch.llm.language import fit_language_filter
from staywatch.llm.lines import drop_repeated_lines
from staywatch.llm.near_duplicates import near_duplicate_groups
from staywatch.llm.pieces import encode_and_decode
from staywatch.llm.search import quantize, top_k_search
from staywatch.llm.token_counts import count_tokens
from staywatch.llm.toxicity import ToxicityModel, fit_toxicity_model
from staywatch.llm.vocabulary import Vocabulary
from staywatch.sources import files

# Site rules for the crawl, as (action, host, path).
SITE_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# Each model's holdout set, used for evaluation and excluded from training, as (fold, number of folds).
_LANGUAGE_HOLDOUT_FOLD = (2, 4)
_TOXICITY_HOLDOUT_FOLD = (1, 3)

# File sizes that are worth repartitioning, up to the size of a full Parquet row group.
_SINGLE_ROW_GROUP_BYTES = range(2**20, 128 * 2**20)


def corpus_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus directory."""
    return spark.read.parquet(posixpath.join(corpus_dir, f"{table_name}.parquet"))


def corpus_texts(
    spark: SparkSession, corpus_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table like ``corpus_table``, repartitioning it if needed for compute-heavy processing.

    Spark can't split a row group, so a table stored as one medium-sized file is repartitioned across all cores.
    Larger tables are already read in parallel and are never shuffled.
    """
    df = corpus_table(spark, corpus_dir, table_name)
    file_name = f"{table_name}.parquet"
    should_repartition = (
        sum(files.get_file_sizes(spark, corpus_dir, file_name).values())
        in _SINGLE_ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    )
    return (
        df.repartition(spark.sparkContext.defaultParallelism)
        if should_repartition
        else df
    )


def _literal_dataframe(
    spark: SparkSession, rows: Iterable[tuple], *column_names: str
) -> DataFrame:
    row_structs = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(row_structs))
        .toDF(*column_names)
    )


def toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Fit a toxicity classifier on the corpus labels, excluding the holdout fold."""
    labels = corpus_table(spark, corpus_dir, "labels").where(
        ~in_fold("doc_id", *_TOXICITY_HOLDOUT_FOLD)
    )
    return fit_toxicity_model(corpus_table(spark, corpus_dir, "documents"), labels)


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and SHA-256 digests of the token ids (as space-separated decimals) and the decoded text."""
    digests = {
        "n_tokens": F.size("token_ids").cast("bigint"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("token_ids").cast("array<string>"), " "), 256
        ),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(digests)


def sentencepiece_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode each document with an EOS id, decode it, and return digests for comparing runs or tokenizers."""
    encoded = encode_and_decode(
        corpus_table(spark, corpus_dir, "documents"), Vocabulary()
    )
    return with_token_digests(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training."""
    docs = corpus_texts(spark, corpus_dir).withColumn(
        "held_out", in_fold("doc_id", *_LANGUAGE_HOLDOUT_FOLD)
    )
    model = fit_language_filter(docs.where("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching site ``rule``, falling back to a blocklist ``pattern``."""
    sites = _literal_dataframe(spark, SITE_RULES, "action", "host", "path")
    patterns = _literal_dataframe(
        spark,
        [(urls.BLOCK, pattern) for pattern in urls.UNWANTED_PATTERNS],
        "action",
        "pattern",
    )
    rules = urls.build_site_rules(sites).union(urls.build_pattern_rules(patterns))
    site_rule, pattern_rule = (
        F.when(F.col("rule_kind") == kind, F.col("rule"))
        for kind in ("site", "pattern")
    )
    verdicts = urls.apply_url_rules(corpus_table(spark, corpus_dir, "pages"), rules)
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern_rule.alias("pattern"),
    )


def near_duplicate_components(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using word bigrams and a Jaccard similarity threshold of 0.8."""
    return near_duplicate_groups(
        corpus_table(spark, corpus_dir, "documents"), shingle_words=2, threshold=0.8
    )


def document_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 4,096-token context window."""
    counts = count_tokens(corpus_texts(spark, corpus_dir), Vocabulary(), limit=4096)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def benchmark_contamination(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the item count and the item with the highest containment."""
    matches = find_benchmark_items(
        corpus_table(spark, corpus_dir, "documents"),
        corpus_table(spark, corpus_dir, "benchmark"),
    )
    items = F.col("benchmark_items")
    max_containment = F.array_max(items["containment"])
    return matches.select(
        "doc_id",
        (F.size(items) > 0).alias("contaminated"),
        F.size(items).cast("bigint").alias("n_items"),
        F.get(F.filter(items, lambda item: item["containment"] == max_containment), 0)[
            "item_id"
        ].alias("item_id"),
        max_containment.alias("containment"),
    )


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every twentieth embedding, quantized to steps of 1/64."""
    vectors = corpus_table(spark, corpus_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 64)
    )
    return top_k_search(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted = extract_main_text(corpus_texts(spark, corpus_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def repeated_line_removal(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents, and return the line counts and the SHA-256 of the remaining text."""
    deduplicated = drop_repeated_lines(
        corpus_table(spark, corpus_dir, "documents"), least_length=10
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's toxicity and flag scores of at least 0.7. A third of the labels are held out from training."""
    scored = toxicity_model(spark, corpus_dir).score(
        corpus_texts(spark, corpus_dir), threshold=0.7
    )
    return scored.select(
        "doc_id",
        in_fold("doc_id", *_TOXICITY_HOLDOUT_FOLD).alias("held_out"),
        "score",
        "predicted",
    )
