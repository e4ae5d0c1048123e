"""Random forests stored as node tables and evaluated as plain SQL expressions.

This format needs no ML runtime to load, and each score can be attributed to the features on its decision
paths. Forests are stored by model name in a folder with the tables ``forest_trees`` and ``forest_models``.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staywatch.functions.numbers import all_finite, double_literal
from staywatch.functions.outcomes import predicted_class
from staywatch.functions.projection import with_column_evaluated_once
from staywatch.models.base import Model
from staywatch.operators.scaling import FeatureScale
from staywatch.schemas import FEATURE_COLUMNS
from staywatch.sources.warehouse import read_table

# A forest is inlined into the query plan, so its size is validated on load.
MAX_TREES = 1000
MAX_NODES = 100_000

_FEATURE_COLUMNS = [f"_slot{slot}" for slot in range(len(FEATURE_COLUMNS))]


class Node(NamedTuple):
    """A split node, or a leaf if ``slot`` is -1. Children are indices into the node list; the root is at 0."""

    slot: int
    threshold: float
    left_child: int
    right_child: int
    stay_count: float
    leave_count: float

    @property
    def leave_share(self) -> float:
        """The churn rate of the training rows that reached this node."""
        return self.leave_count / (self.stay_count + self.leave_count)


Tree = Sequence[Node]


class Forest(Model):
    """A saved random forest that scores a row as the mean churn rate of the leaves it reaches."""

    def __init__(self, spark: SparkSession, folder: str, name: str):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.trees = self._read_trees()

    @cached_property
    def scale(self) -> FeatureScale:
        """The standard deviations used to scale the training features. Loaded only when raw rows are scored."""
        model_row = self._own_rows("forest_models").first()
        if model_row is None:
            raise LookupError(
                f"{self.folder} has no scale for the forest {self.name!r}"
            )
        return FeatureScale(tuple(model_row.feature_std))

    @cached_property
    def _mean_share(self) -> Column:
        """The score expression over the feature columns, built once and reused across batches."""
        tree_exprs = [
            _tree_to_sql(
                tree, lambda node_index, leaf: double_literal(leaf.leave_share)
            )
            for tree in self.trees
        ]
        # The lambda excludes this step from whole-stage codegen, which would put all trees into one method too
        # large for the JVM to compile and run about five times slower. Lambdas are interpreted, so this one
        # only supplies the null for unscorable rows.
        null_score = "aggregate(array(), double(NULL), (score, unused) -> score)"
        return _parsed(
            self.spark,
            f"coalesce(IF(_known, {_sum_sql(tree_exprs)} / {len(tree_exprs)}, NULL), {null_score})",
        )

    def score(self, df: DataFrame) -> DataFrame:
        return self.score_features(
            df, self.scale.scaled(), known=all_finite(FEATURE_COLUMNS)
        )

    def score_features(
        self,
        df: DataFrame,
        features: Column | str = "features",
        known: Column | None = None,
    ) -> DataFrame:
        """Score scaled features for rows where ``known`` is true (by default, where the array is not null).

        If ``features`` is an ``array(...)`` expression, its elements are used directly and no array is built.
        """
        features_df = _with_feature_columns(df, features).withColumn(
            "_known", F.isnotnull(features) if known is None else known
        )
        scored_df = with_column_evaluated_once(
            features_df.withColumn("_mean", self._mean_share), "p_leave", F.col("_mean")
        )
        return scored_df.drop("_known", "_mean", *_FEATURE_COLUMNS).withColumn(
            "prediction", predicted_class()
        )

    def with_contributions(self, df: DataFrame) -> DataFrame:
        """Add ``contributions``, each feature's contribution to the score, to rows with finite raw features.

        Each split attributes the change in churn rate from parent to child to its feature. Path totals are
        precomputed for every leaf, so each row only sums one array per tree.
        """
        leaf_contributions, leaf_id_exprs = [], []
        for tree in self.trees:
            by_leaf = dict(_leaf_contributions(tree))
            leaf_ids = {
                node_index: str(len(leaf_contributions) + offset)
                for offset, node_index in enumerate(by_leaf)
            }
            leaf_id_exprs.append(
                _tree_to_sql(
                    tree,
                    lambda node_index, leaf, leaf_ids=leaf_ids: leaf_ids[node_index],
                )
            )
            leaf_contributions.extend(by_leaf.values())
        lookup = F.from_json(
            F.lit(json.dumps(leaf_contributions)), "array<array<double>>"
        )
        contributions = F.aggregate(
            F.expr(f"array({', '.join(leaf_id_exprs)})"),
            F.array_repeat(F.lit(0.0), len(FEATURE_COLUMNS)),
            lambda acc, leaf_id: F.zip_with(
                acc, F.get(lookup, leaf_id), lambda a, b: a + b
            ),
            lambda acc: F.transform(acc, lambda total: total / len(self.trees)),
        )
        features_df = _with_feature_columns(self._with_scaled(df), "_scaled")
        return features_df.withColumn("contributions", contributions).drop(
            "_scaled", *_FEATURE_COLUMNS
        )

    def _with_scaled(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "_scaled", F.when(all_finite(FEATURE_COLUMNS), self.scale.scaled())
        )

    def _own_rows(self, table_name: str) -> DataFrame:
        return read_table(self.spark, self.folder, table_name).where(
            F.col("model_name") == self.name
        )

    def _read_trees(self) -> list[Tree]:
        tree_rows = (
            self._own_rows("forest_trees").orderBy("tree_id").take(MAX_TREES + 1)
        )
        if not tree_rows:
            raise LookupError(f"{self.folder} has no forest named {self.name!r}")
        if (
            len(tree_rows) > MAX_TREES
            or sum(len(tree.nodes) for tree in tree_rows) > MAX_NODES
        ):
            raise ValueError(
                f"the forest {self.name!r} is too large for a table; save it as a Spark ML model"
            )
        return [[Node(*node) for node in tree.nodes] for tree in tree_rows]


def _parsed(spark: SparkSession, sql: str) -> Column:
    """Parse a SQL expression once. ``F.expr`` keeps the text and has Spark reparse it on every use."""
    expression = spark._jsparkSession.sessionState().sqlParser().parseExpression(sql)
    return Column(
        getattr(spark._jvm, "org.apache.spark.sql.classic.ExpressionUtils").column(
            expression
        )
    )


def _with_feature_columns(df: DataFrame, features: Column | str) -> DataFrame:
    """Add one column per feature. The columns are non-nullable, so comparisons need no null check."""
    zero = F.lit(0.0)
    return df.select(
        "*",
        *(
            F.coalesce(F.get(features, slot), zero).alias(name)
            for slot, name in enumerate(_FEATURE_COLUMNS)
        ),
    )


def _tree_to_sql(
    tree: Tree, leaf_to_sql: Callable[[int, Node], str], node_index: int = 0
) -> str:
    """Build a SQL expression for the value of the leaf that a row reaches."""
    node = tree[node_index]
    if node.slot < 0:
        return leaf_to_sql(node_index, node)
    left, right = (
        _tree_to_sql(tree, leaf_to_sql, child)
        for child in (node.left_child, node.right_child)
    )
    return f"IF({_FEATURE_COLUMNS[node.slot]} <= {double_literal(node.threshold)}, {left}, {right})"


def _sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum in chunks, so that a large forest doesn't nest too deeply for the parser."""
    chunks = (
        " + ".join(terms[start : start + 32]) for start in range(0, len(terms), 32)
    )
    return "(" + " + ".join(f"({chunk})" for chunk in chunks) + ")"


def _leaf_contributions(tree: Tree) -> Iterator[tuple[int, list[float]]]:
    """Yield each leaf's node index and the per-feature contributions along the path to it."""
    stack = [(0, [0.0] * len(FEATURE_COLUMNS))]
    while stack:
        node_index, contributions = stack.pop()
        node = tree[node_index]
        if node.slot < 0:
            yield node_index, contributions
            continue
        for child in (node.left_child, node.right_child):
            child_contributions = list(contributions)
            child_contributions[node.slot] += tree[child].leave_share - node.leave_share
            stack.append((child, child_contributions))
