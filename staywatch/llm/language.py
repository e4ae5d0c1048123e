"""Language identification with a bit-sliced Bloom filter of letter n-grams.

Each slot of the filter holds one bit per language. An n-gram sets its language's bit in a few slots, so the AND of
those slots gives all languages containing the n-gram in a single lookup. The predicted language is the one that matches
the largest fraction of a text's n-grams, after correcting for the false positive rate implied by its fill ratio.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywatch.llm.batches import iter_slices, with_computed_columns
from staywatch.llm.columns import to_valid_utf8
from staywatch.llm.hashing import to_letter_sequences, splitmix64, unique_counts
from staywatch.session import create_small_df
from staywatch.sources.tables import Table
from staywatch.sources.workspace import materialize_to_parquet

UNDETERMINED = "und"

_NUM_PROBES = 3
_HASH_BITS = 31
_MAX_FILTER_BYTES = 128 * 2**20

# Each letter expands to several 8-byte hashes. Small slices keep them in the CPU cache and allow memory reuse.
_SLICE_BYTES = 2**16


class LanguageFilter:
    """A fitted Bloom filter. ``slots`` has one row per slot, in which bit ``i`` corresponds to ``languages[i]``."""

    def __init__(
        self, languages: Sequence[str], widths: Sequence[int], slots: np.ndarray
    ):
        self.languages = list(languages)
        self.widths = tuple(widths)
        self.slots = slots
        self.false_positive_rates = np.array(
            [bits.mean() ** _NUM_PROBES for bits in self._bit_slices(slots)]
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LanguageFilter":
        """Load a filter written by ``save``."""
        languages, widths, shape, slots = Table(spark, location).read().first()
        return cls(languages, widths, np.frombuffer(slots, np.uint8).reshape(shape))

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the filter as a single-row table."""
        row = self.languages, self.widths, self.slots.shape, self.slots.tobytes()
        schema = (
            "languages array<string>, widths array<int>, shape array<int>, slots binary"
        )
        Table(spark, location).replace(create_small_df(spark, [row], schema))

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score``, the fraction of the full text's n-grams that match the predicted language.

        Prediction uses only the text and requires no shuffle. Ties go to the language with more training documents.
        Text that is null or has no letters gets ``und`` and 0, as does all text if the filter has no languages.
        All input columns are preserved, except that those named like an output column are replaced.
        """
        schema = "lang_pred string, score double"
        return with_computed_columns(
            docs, to_valid_utf8(text_column), schema, self._identify, _SLICE_BYTES
        )

    def _identify(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        letters = to_letter_sequences(texts)
        hits = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros((len(texts), 1))
        for width in self.widths:
            ngrams = letters.ngrams(width)
            totals[:, 0] += ngrams.counts
            for language, bits in enumerate(
                self._bit_slices(self._masks(ngrams.values))
            ):
                hits[:, language] += np.add.reduceat(
                    bits, ngrams.starts, dtype=np.uint32
                )
        scores = (hits / totals - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )
        scores, has_letter = scores.clip(0, 1), letters.counts > 1
        predictions = [
            self.languages[best] if is_valid else UNDETERMINED
            for best, is_valid in zip(scores.argmax(1), has_letter)
        ]
        return predictions, scores.max(1) * has_letter

    def _masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return, for each n-gram, a bitmask of the languages that may contain it."""
        position = ngrams.astype(np.int64)
        step = (ngrams >> np.uint64(64 - _HASH_BITS)).view(np.int64)
        slot_mask = len(self.slots) - 1
        masks = self.slots.take(position & slot_mask, 0)
        for _ in range(1, _NUM_PROBES):
            position += step
            masks &= self.slots.take(position & slot_mask, 0)
        return masks

    def _bit_slices(self, masks: np.ndarray) -> Iterator[np.ndarray]:
        return (
            masks[:, language // 8] >> language % 8 & 1
            for language in range(len(self.languages))
        )


def fit_language_filter(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    widths: Sequence[int] = (3, 5),
    slot_bits: int = 22,
    min_frequency: float = 1e-6,
    min_ratio: float = 0.4,
) -> LanguageFilter:
    """Fit a filter to the n-grams of all documents that have a language label.

    An n-gram is assigned to a language if its relative frequency there is at least ``min_frequency``, and at least
    ``min_ratio`` times its frequency in any other language. The first rule bounds the fill ratio of the filter's
    ``2 ** slot_bits`` slots at any corpus size; the second excludes quotations from other languages.
    Rows with a null language are ignored, null text is treated as empty, and duplicate rows are each counted.
    """
    labelled = docs.select(
        F.col(language_column).cast("string").alias("lang"),
        to_valid_utf8(text_column).alias("text"),
    )
    labelled = labelled.where(F.col("lang").isNotNull())
    max_languages = 8 * (_MAX_FILTER_BYTES >> slot_bits)
    languages = [
        row.lang
        for row in labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages + 1)
    ]
    if len(languages) > max_languages:
        raise ValueError(
            f"a filter of 2**{slot_bits} slots has room for {max_languages} languages; lower slot_bits"
        )
    slots = np.zeros((2**slot_bits, -(-len(languages) // 8)), np.uint8)
    if languages:
        indexed_docs = labelled.select(
            (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("language"),
            "text",
        )
        language_ngrams = _select_language_ngrams(
            _count_ngrams(indexed_docs, widths), min_frequency, min_ratio
        )
        words = _build_filter_words(language_ngrams, *slots.shape).toArrow()
        slots.reshape(-1).view("<i8")[words["word"].to_numpy()] = words[
            "bits"
        ].to_numpy()
    return LanguageFilter(languages, widths, slots)


def _count_ngrams(indexed_docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in pc.unique(batch["language"]):
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                # Pre-aggregate counts across many slices to reduce the number of rows returned to Spark.
                for chunk in (
                    texts[row_slice] for row_slice in iter_slices(texts, 2**20)
                ):
                    letter_slices = [
                        to_letter_sequences(chunk[row_slice])
                        for row_slice in iter_slices(chunk, _SLICE_BYTES)
                    ]
                    for width in widths:
                        sums, counts = unique_counts(
                            np.concatenate(
                                [
                                    letters.ngram_sums(width).values
                                    for letters in letter_slices
                                ]
                            )
                        )
                        ngrams = splitmix64(sums).view(np.int64)
                        yield pa.record_batch(
                            {
                                "language": pa.repeat(language, len(ngrams)),
                                "gram": ngrams,
                                "n": counts,
                            }
                        )

    partial_counts = indexed_docs.mapInArrow(
        count_partition, "language bigint, gram bigint, n bigint"
    )
    return materialize_to_parquet(
        partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
    )


def _select_language_ngrams(
    counts: DataFrame, min_frequency: float, min_ratio: float
) -> DataFrame:
    # Safe to broadcast: there is one row per language, and the language count has already been validated.
    totals = F.broadcast(counts.groupBy("language").agg(F.sum("n").alias("total")))
    frequencies = counts.join(totals, "language").withColumn(
        "frequency", F.col("n") / F.col("total")
    )
    frequencies = frequencies.where(F.col("frequency") >= min_frequency)
    with_max_frequency = frequencies.withColumn(
        "highest", F.max("frequency").over(Window.partitionBy("gram"))
    )
    return with_max_frequency.where(F.col("frequency") >= min_ratio * F.col("highest"))


def _build_filter_words(
    language_ngrams: DataFrame, num_slots: int, slot_bytes: int
) -> DataFrame:
    """Return the filter's non-zero 64-bit words. The row count is bounded by the filter's fixed size."""
    probes = language_ngrams.withColumn(
        "probe", F.explode(F.sequence(F.lit(0), F.lit(_NUM_PROBES - 1)))
    )
    start = F.pmod("gram", F.lit(2**32))
    step = F.shiftrightunsigned("gram", 64 - _HASH_BITS)
    bit_index = (start + step * F.col("probe")) % num_slots * (8 * slot_bytes) + F.col(
        "language"
    )
    bits_by_word = probes.select(bit_index.alias("bit")).groupBy(
        F.expr("bit DIV 64").alias("word")
    )
    return bits_by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("bits")
    )
