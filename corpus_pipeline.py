"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Every stage takes the Spark session, the previous stage's output and the corpus directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.llm.columns import ASCII_WHITESPACE
from staywatch.llm.decontamination import drop_contaminated
from staywatch.llm.lines import drop_repeated_lines
from staywatch.llm.near_duplicates import drop_near_duplicates
from staywatch.llm.pieces import encode_and_decode
from staywatch.llm.queries import (
    corpus_table,
    corpus_texts,
    toxicity_model,
    with_token_digests,
)
from staywatch.llm.vocabulary import Vocabulary
from staywatch.sources.workspace import materialize_to_parquet


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or more, using a classifier trained on the corpus labels."""
    return toxicity_model(spark, sf_dir).drop_toxic(docs, threshold=0.7)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that appear in an earlier document and recompute ``n_chars``. Null text becomes empty.

    Documents left blank by the removal are full duplicates and are dropped.
    """
    packed_df = docs.select("doc_id", "text", F.struct("*").alias("document"))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast("bigint"))
    should_keep = (F.col("n_dropped") == 0) | (
        F.btrim("text", F.lit(ASCII_WHITESPACE)) != ""
    )
    return (
        drop_repeated_lines(packed_df)
        .where(should_keep)
        .select(document.alias("document"))
        .select("document.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts without words never count as duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark table. Null text never matches."""
    return drop_contaminated(
        docs, corpus_table(spark, sf_dir, "benchmark"), shingle_words=5, threshold=0.8
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's EOS-terminated token ids, with SHA-256 digests of the ids and the decoded text."""
    encoded_df = with_token_digests(encode_and_decode(docs, Vocabulary()))
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output to Parquet in the shared directory."""
    docs = corpus_texts(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
