"""Toxicity classifier with a fairness penalty on sensitivity to identity terms.

The model is a sparse logistic regression on word and word-prefix densities. In labelled data some groups appear
mostly in abusive text, so an unconstrained classifier learns to flag their names. To counter this, each labelled
sentence containing an identity term is paired with copies in which the terms are swapped, and the squared difference
of their logits is added to the loss (counterfactual logit pairing, Garg et al. 2019).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.projection import unique_column_name
from staywatch.llm.batches import iter_slices, with_computed_columns
from staywatch.llm.columns import to_valid_utf8
from staywatch.llm.hashing import (
    Sequences,
    Words,
    find_sorted_indices,
    concat_ranges,
    unique_counts,
)
from staywatch.llm.joins import LookupTable
from staywatch.session import create_small_df
from staywatch.sources.tables import Table
from staywatch.sources.workspace import materialize_to_parquet

# Groups of interchangeable identity terms. Each group ends with neutral words of the same kind.
IDENTITY_TERMS = (
    "gay lesbian bisexual queer transgender straight heterosexual homosexual tall",
    "muslim jewish christian catholic hindu buddhist sikh atheist local",
    "black white asian african european arab latino hispanic indian chinese mexican american nearby",
    "female male disabled deaf blind elderly young ordinary",
    "woman man girl boy jew immigrant refugee foreigner person",
    "women men girls boys gays lesbians immigrants refugees foreigners people",
    "muslims jews christians catholics hindus buddhists sikhs atheists asians africans arabs mexicans neighbours",
)

_PREFIX_LENGTHS = (4, 5, 6, 7)
_PASSAGE_WORDS = 256
_SWAPS_PER_SENTENCE = 3
_PREFILTER_SIZE = 2**18

# Chi-squared critical value at p = 0.01.
_MIN_G_STATISTIC = 6.63

# L1 and L2 penalties for a feature at the reference G-statistic below. Both scale with the inverse square of G.
_LASSO, _RIDGE = 0.1, 0.15
_FAIRNESS_G_STATISTIC = 3 * _MIN_G_STATISTIC

# Cost of a false negative relative to a false positive.
_TOXIC_CLASS_WEIGHT = 3


class ToxicityModel:
    """A fitted classifier, holding feature hashes in ascending order, their weights and the bias."""

    def __init__(self, features: np.ndarray, weights: np.ndarray, bias: float):
        self.features = features
        self.weights = weights
        self.bias = bias

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ToxicityModel":
        """Load a classifier written by ``save``."""
        features, weights, bias = Table(spark, location).read().first()
        return cls(
            np.array(features, np.int64).view(np.uint64), np.array(weights), bias
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Write the classifier as a single-row table."""
        row = self.features.view(np.int64), self.weights, self.bias
        schema = "features array<bigint>, weights array<double>, bias double"
        Table(spark, location).replace(create_small_df(spark, [row], schema))

    def score(
        self,
        docs: DataFrame,
        threshold: float = 0.7,
        text_column: str = "text",
        output_column: str = "score",
    ) -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1, and ``predicted``: 1 at or above ``threshold``, otherwise 0.

        Scoring uses only the text and requires no shuffle. Abuse is detected at any position in a text of any length.
        Null and empty texts get the lowest score. Input columns are preserved unless they share a name with an
        output column.
        """
        scored_df = self._with_score(docs, text_column, output_column)
        return scored_df.withColumn(
            "predicted", (F.col(output_column) >= threshold).cast("int")
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.7, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score below the threshold, preserving all input columns."""
        score_column = unique_column_name("score", docs)
        return (
            self._with_score(docs, text_column, score_column)
            .where(F.col(score_column) < threshold)
            .drop(score_column)
        )

    def _with_score(self, docs: DataFrame, text_column: str, name: str) -> DataFrame:
        def compute_scores(texts: pa.Array) -> list[np.ndarray]:
            rows, columns, values = _build_feature_matrix(texts, self.features)
            return [
                _sigmoid(
                    self.bias
                    + np.bincount(rows, values * self.weights[columns], len(texts))
                )
            ]

        return with_computed_columns(
            docs, to_valid_utf8(text_column), f"{name} double", compute_scores
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    most_examples: int = 40_000,
    max_features: int = 1024,
    shrinkage: float = 1.0,
    fairness: float = 1.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Fit the classifier on the documents whose ID is labelled 0 or 1 in ``labels``.

    Up to ``most_examples`` texts are sampled by hash. Spark selects the top ``max_features`` features by G-statistic
    and generates the counterfactuals. Examples are collected to the driver only as sparse feature vectors, whose
    total size is bounded by these two limits. ``shrinkage`` scales an elastic-net penalty that is stronger for less
    significant features. ``fairness`` weights the mean squared logit difference of the counterfactual pairs relative
    to the mean log loss.

    Null IDs and other label values are ignored, an ID with both labels is treated as toxic, and null text is treated
    as empty. Examples are deduplicated by text and label. With no training examples, every text scores 0.5.
    """
    examples = _sample_training_examples(
        docs, labels, id_column, text_column, label_column, most_examples
    )
    features, g_statistics = _select_features(examples, max_features)

    def vectorize(texts: pa.Array) -> list[pa.Array]:
        rows, columns, values = _build_feature_matrix(texts, features)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        return [
            pa.ListArray.from_arrays(offsets, entries)
            for entries in (columns.astype("i4"), values.astype("f4"))
        ]

    train_data = with_computed_columns(
        examples, F.col("text"), "columns array<int>, values array<float>", vectorize
    )
    train_data = (
        train_data.drop("text")
        .toArrow()
        .sort_by([("digest", "ascending"), ("label", "ascending")])
    )
    sample_weights = np.where(
        train_data["label"].to_numpy() == 1, _TOXIC_CLASS_WEIGHT, 1.0
    )
    fairness_penalty = (
        fairness
        * sample_weights.sum()
        * _difference_moments(
            generate_counterfactuals(examples, identity_terms), features
        )
    )
    penalty_factors = shrinkage * (_FAIRNESS_G_STATISTIC / g_statistics) ** 2
    weights, bias = _solve(
        train_data,
        sample_weights,
        fairness_penalty + np.diag(_RIDGE * penalty_factors),
        _LASSO * penalty_factors,
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def generate_counterfactuals(
    examples: DataFrame, identity_terms: Sequence[str] = IDENTITY_TERMS
) -> DataFrame:
    """Pair each ``sentence`` of ``text`` that contains an identity term with several ``swapped`` variants."""
    groups_by_term = {
        term: group.split() for group in identity_terms for term in group.split()
    }
    group_map = F.create_map(
        *(
            F.lit(item)
            for term in groups_by_term
            for item in (term, " ".join(groups_by_term[term]))
        )
    )
    terms = F.lit(list(groups_by_term)).cast("array<string>")
    sentences_df = examples.select(
        F.explode(F.split(F.lower("text"), r"[.!?\n]")).alias("sentence")
    )
    sentences_df = sentences_df.withColumn(
        "words", F.split("sentence", r"[^\p{L}\p{N}]+")
    )
    sentences_df = sentences_df.where(F.arrays_overlap("words", terms))
    variants_df = sentences_df.withColumn(
        "version", F.explode(F.sequence(F.lit(1), F.lit(_SWAPS_PER_SENTENCE)))
    )

    def swap_term(word: Column) -> Column:
        candidates = F.array_remove(
            F.split(F.try_element_at(group_map, word), " "), word
        )
        index = F.pmod(
            F.xxhash64("seed", word), F.nullif(F.size(candidates), F.lit(0))
        ).cast("int")
        return F.coalesce(F.get(candidates, index), word)

    seeded_df = variants_df.withColumn("seed", F.xxhash64("sentence", "version"))
    return seeded_df.select(
        "sentence", F.array_join(F.transform("words", swap_term), " ").alias("swapped")
    )


def _sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str,
    text_column: str,
    label_column: str,
    max_examples: int,
) -> DataFrame:
    texts_df = docs.select(
        F.col(id_column).alias("id"), to_valid_utf8(text_column).alias("text")
    )
    labels_df = labels.select(
        F.col(id_column).alias("id"),
        F.col(label_column).try_cast("double").alias("label"),
    )
    labels_df = (
        labels_df.where("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled_df = (
        labels_df.join(texts_df.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    examples = LookupTable(sampled_df, "id").join(texts_df, F.col("id"), "inner")
    examples = materialize_to_parquet(
        examples.select(F.xxhash64("text").alias("digest"), "label", "text").distinct()
    )
    # An ID can have any number of texts, so limiting the IDs does not limit the number of examples.
    sample_hash = F.xxhash64("digest", "label")
    cutoff = (
        examples.select(sample_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_examples)
        .agg(F.max("draw"))
        .first()[0]
    )
    return examples.where(sample_hash <= F.lit(cutoff))


def _extract_features(texts: pa.Array) -> list[Sequences]:
    words = Words.alphanumeric(texts)
    return [words.hashes(), *map(words.prefixes, _PREFIX_LENGTHS)]


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse text-by-feature matrix in COO format (rows, columns, values), sorted by row.

    Each value is the log-scaled density of the feature in the passage where it occurs most often. Density is the count
    per 200 words, smoothed by adding 100 to the passage length so that one word cannot dominate a very short text.
    """
    feature_groups = _extract_features(texts)
    num_columns = max(len(features), 1)
    words = feature_groups[0]
    passage_counts = -(-words.counts // _PASSAGE_WORDS)
    passage_ids = (
        concat_ranges(
            (np.cumsum(passage_counts) - passage_counts) * _PASSAGE_WORDS, words.counts
        )
        // _PASSAGE_WORDS
    )
    # Most words are not features, and a bitmap prefilter rejects them faster than a binary search.
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    matches = []
    prefilter[features.view(np.int64) & _PREFILTER_SIZE - 1] = True
    for group in feature_groups:
        candidates = np.flatnonzero(
            prefilter.take(group.values.view(np.int64) & _PREFILTER_SIZE - 1)
        )
        columns = find_sorted_indices(features, group.values[candidates])
        matches.append((passage_ids[candidates] * num_columns + columns)[columns >= 0])
    passage_keys, counts = unique_counts(np.concatenate(matches))
    passage_rows = np.repeat(np.arange(len(texts)), passage_counts)
    flat_indices, inverse = np.unique(
        passage_rows[passage_keys // num_columns] * num_columns
        + passage_keys % num_columns,
        return_inverse=True,
    )
    max_counts = np.zeros(len(flat_indices), np.int64)
    np.maximum.at(max_counts, inverse, counts)
    rows, columns = np.divmod(flat_indices, num_columns)
    return (
        rows,
        columns,
        np.log1p(
            200 * max_counts / (100 + np.minimum(words.counts[rows], _PASSAGE_WORDS))
        ),
    )


def _select_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features overrepresented in toxic examples, and their likelihood-ratio (G) statistics."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                texts = batch["text"].filter(batch["label"].to_numpy() == label)
                for chunk in iter_slices(texts, 2**21):
                    hashes = np.concatenate(
                        [
                            group.distinct().values
                            for group in _extract_features(texts[chunk])
                        ]
                    )
                    features, counts = unique_counts(hashes[hashes > 0].view(np.int64))
                    yield pa.record_batch(
                        {"feature": features, "toxic": counts * label, "total": counts}
                    )

    def log_likelihood(toxic: Column, total: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0)
            for count in (toxic, total - toxic)
        )

    num_toxic, num_examples = map(
        F.lit, examples.agg(F.count_if(F.col("label") == 1), F.count("*")).first()
    )
    counts_df = examples.mapInArrow(
        count_features, "feature bigint, toxic bigint, total bigint"
    ).groupBy("feature")
    counts_df = counts_df.agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    toxic, total = F.col("toxic"), F.col("total")
    split_log_likelihood = log_likelihood(toxic, total) + log_likelihood(
        num_toxic - toxic, num_examples - total
    )
    candidates_df = counts_df.where(toxic * num_examples > num_toxic * total)
    candidates_df = candidates_df.withColumn(
        "evidence", 2 * (split_log_likelihood - log_likelihood(num_toxic, num_examples))
    )
    selected_df = (
        candidates_df.where(F.col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    table = selected_df.toArrow()
    features = table["feature"].to_numpy().view(np.uint64)
    return np.sort(features), table["evidence"].to_numpy()[np.argsort(features)]


def _difference_moments(pairs_df: DataFrame, features: np.ndarray) -> np.ndarray:
    """Return the matrix M such that ``w @ M @ w`` is the mean squared logit difference of the pairs for weights w."""
    num_features = len(features)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["sentence"], 2**17):
                # The last column is always 1, so the last entry of the Gram matrix is the number of pairs.
                differences = np.zeros((chunk.stop - chunk.start, num_features + 1))
                differences[:, num_features] = 1
                for name, sign in (("sentence", 1), ("swapped", -1)):
                    rows, columns, values = _build_feature_matrix(
                        batch[name][chunk], features
                    )
                    differences[rows, columns] += sign * values
                nonzero_columns = np.flatnonzero(differences.any(0))
                gram_matrix = (
                    differences[:, nonzero_columns].T @ differences[:, nonzero_columns]
                )
                flat_indices = np.add.outer(
                    nonzero_columns * (num_features + 1), nonzero_columns
                )
                yield pa.record_batch(
                    {"cell": flat_indices.ravel(), "sum": gram_matrix.ravel()}
                )

    sums = (
        pairs_df.mapInArrow(compute_partial_sums, "cell bigint, sum double")
        .groupBy("cell")
        .agg(F.sum("sum"))
        .toArrow()
    )
    moments = np.zeros((num_features + 1, num_features + 1))
    moments.ravel()[sums[0].to_numpy()] = sums[1].to_numpy()
    return moments[:num_features, :num_features] / max(
        moments[num_features, num_features], 1
    )


def _solve(
    examples: pa.Table, importance: np.ndarray, penalty: np.ndarray, costs: np.ndarray
) -> tuple[np.ndarray, float]:
    """Minimise weighted log loss + ``costs @ w + w @ penalty @ w`` subject to w >= 0, using coordinate descent.

    Weights are non-negative so that padding a text with harmless words cannot mask abuse.
    """
    labels = examples["label"].to_numpy()
    column_lists = examples["columns"].combine_chunks()
    columns = column_lists.flatten().to_numpy()
    sort_order = np.argsort(columns, kind="stable")
    split_points = np.searchsorted(columns[sort_order], np.arange(1, len(penalty)))
    rows_by_column = np.split(
        column_lists.value_parent_indices().to_numpy()[sort_order], split_points
    )
    values_by_column = np.split(
        examples["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()[sort_order]
        .astype(float),
        split_points,
    )
    weights = np.zeros(len(penalty))
    bias = 0.0
    logits = np.zeros(len(labels))
    for iteration in range(100):
        # One empty pseudo-example per class keeps the bias finite when a class is missing.
        probs = _sigmoid(bias + logits)
        base_prob = _sigmoid(bias)
        gradient = importance @ (probs - labels) + 2 * base_prob - 1
        bias -= np.clip(
            gradient
            / (importance @ (probs * (1 - probs)) + 2 * base_prob * (1 - base_prob)),
            -1,
            1,
        )
        for column in (
            np.flatnonzero(weights) if iteration % 10 else range(len(weights))
        ):
            rows = rows_by_column[column]
            values = values_by_column[column]
            probs = _sigmoid(bias + logits[rows])
            weighted_values = importance[rows] * values
            gradient = (
                weighted_values @ (probs - labels[rows])
                + costs[column]
                + 2 * penalty[column] @ weights
            )
            hessian = (
                weighted_values @ (values * probs * (1 - probs))
                + 2 * penalty[column, column]
                + 1e-9
            )
            step = max(-weights[column], -1, min(-gradient / hessian, 1))
            weights[column] += step
            logits[rows] += step * values
    return weights, float(bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))
