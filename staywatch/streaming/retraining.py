"""Retrain the random forest as labelled messages accumulate, and deploy it when it outperforms the live model."""

import posixpath
import uuid
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from staywatch.functions.numbers import all_finite
from staywatch.functions.outcomes import is_valid_class
from staywatch.models.classifiers import fit_model
from staywatch.models.comparison import judge
from staywatch.models.registry import ModelRegistry, make_model_loader
from staywatch.operators import messages
from staywatch.operators.cleaning import with_label_index
from staywatch.operators.splitting import TEST, TRAIN, filter_split, with_split
from staywatch.schemas import BIGINT, DOUBLE, FEATURE_COLUMNS, INT, STRING, build_schema
from staywatch.session import create_small_df
from staywatch.sources.subscribers import read_subscribers
from staywatch.sources.tables import Table
from staywatch.sources.topics import open_topic
from staywatch.sources.workspace import checkpoint_df
from staywatch.streaming.batches import cached, for_each_batch


class PromotionDecision(NamedTuple):
    """The outcome of one retraining attempt. ``address`` is the path of the saved challenger, if it was promoted."""

    attempt: int
    labelled_messages: int
    train_rows: int
    holdout_rows: int
    live_model: str
    live_accuracy: float | None
    challenger: str
    challenger_accuracy: float | None
    promoted: bool
    address: str | None


_DECISION_TYPES = (
    INT,
    BIGINT,
    BIGINT,
    BIGINT,
    STRING,
    DOUBLE,
    STRING,
    DOUBLE,
    BooleanType(),
    STRING,
)
DECISION_SCHEMA = build_schema(
    **dict(zip(PromotionDecision._fields, _DECISION_TYPES, strict=True))
)


def examples(labelled_df: DataFrame) -> DataFrame:
    """Return the features, label and train/test split (``side``) of rows with finite features and a valid label.

    The split depends only on the features. A subscriber who is resent, relabelled or also in the subscriber
    table therefore always lands in the same split, so holdout rows never leak into training.
    """
    valid_df = labelled_df.where(
        all_finite(FEATURE_COLUMNS) & is_valid_class("label_index")
    )
    return with_split(
        valid_df.select(*FEATURE_COLUMNS, "label_index"), by=FEATURE_COLUMNS
    )


class Retrainer:
    """Accumulates labelled messages in a folder, alongside the challenger models and the decision log.

    Each decision is logged before it is applied, and is reapplied after a restart if necessary.
    """

    def __init__(
        self, spark: SparkSession, subscribers: str, registry: str, folder: str
    ):
        self.spark = spark
        self.folder = folder
        self.subscribers = subscribers
        self.registry = ModelRegistry(spark, registry)
        self.live = make_model_loader(spark, registry)
        self.messages = Table(spark, posixpath.join(folder, "examples"))
        self.prepared_subscribers = Table(spark, posixpath.join(folder, "subscribers"))
        self.tally = Table(spark, posixpath.join(folder, "tally"))
        self.tally.create(build_schema(examples=BIGINT))
        self.decisions = open_decision_table(spark, folder)
        self.decisions.create(DECISION_SCHEMA)

    def take(
        self,
        batch_df: DataFrame,
        commit_id: str,
        least_new: int,
        least_growth: float,
        least_gain: float,
    ) -> None:
        """Append a batch of examples, and train a challenger once enough have arrived since the last attempt."""
        with cached(batch_df):
            self.messages.append(batch_df, commit_id)
            counts_df = batch_df.agg(F.count("*").alias("examples")).union(
                self.tally.read()
            )
            self.tally.replace(
                counts_df.agg(F.sum("examples").alias("examples")), commit_id
            )
        decision = self._last_decision()
        last_attempt, previous_count = (
            (decision.attempt, decision.labelled_messages) if decision else (0, 0)
        )
        example_count = self.tally.read().first().examples
        if example_count - previous_count >= max(
            1, least_new, least_growth * previous_count
        ):
            decision = self._challenge(last_attempt + 1, example_count, least_gain)
            self.decisions.append(
                create_small_df(self.spark, [decision], DECISION_SCHEMA), commit_id
            )
        if self.decisions.has(commit_id) and decision.promoted:
            self.registry.deploy(decision.address)

    def _last_decision(self) -> PromotionDecision | None:
        row = self.decisions.read().orderBy(F.desc("attempt")).first()
        return PromotionDecision(*row) if row else None

    def _challenge(
        self, attempt: int, example_count: int, least_gain: float
    ) -> PromotionDecision:
        """Train on subscribers and messages, then evaluate on holdout messages, as they reflect current usage."""
        if not self.prepared_subscribers.is_written():
            subscribers_df = examples(
                with_label_index(read_subscribers(self.spark, self.subscribers))
            )
            self.prepared_subscribers.append(filter_split(subscribers_df, TRAIN))
        messages_df = self.messages.read()
        train_df = checkpoint_df(
            self.prepared_subscribers.read()
            .unionByName(filter_split(messages_df, TRAIN))
            .distinct()
        )
        live_model = self.live()
        challenger = fit_model(train_df)
        evaluation = judge(
            {"live": live_model, "challenger": challenger},
            filter_split(messages_df, TEST).distinct(),
        )
        promoted = (
            evaluation.correct["challenger"] - evaluation.correct["live"]
            > least_gain * evaluation.rows
        )
        model_name = f"retrained-{attempt}"
        # Use a unique path so that an attempt retried after a crash does not collide with the model it saved earlier.
        model_path = (
            posixpath.join(self.folder, "models", uuid.uuid4().hex, model_name)
            if promoted
            else None
        )
        if promoted:
            challenger.save(self.spark, model_path)
        return PromotionDecision(
            attempt=attempt,
            labelled_messages=example_count,
            train_rows=train_df.count(),
            holdout_rows=evaluation.rows,
            live_model=live_model.name,
            live_accuracy=evaluation.accuracy("live"),
            challenger=model_name,
            challenger_accuracy=evaluation.accuracy("challenger"),
            promoted=promoted,
            address=model_path,
        )


def open_decision_table(spark: SparkSession, folder: str) -> Table:
    """Open a retrainer's decision log, which has one row per attempt."""
    return Table(spark, posixpath.join(folder, "decisions"))


def retrain_and_promote(
    spark: SparkSession,
    topic: str,
    subscribers: str,
    registry: str,
    folder: str,
    checkpoint: str,
    every: str | None = None,
    least_new: int = 100_000,
    least_growth: float = 0.25,
    least_gain: float = 0.0,
) -> StreamingQuery:
    """Retrain the random forest as labelled messages accumulate, and deploy it if it outperforms the live model.

    Retraining starts once the message count has grown by both ``least_new`` rows and the fraction ``least_growth``,
    so each message is read only a few times across all fits. Subscribers are prepared once, on the first attempt.
    A challenger is promoted if its accuracy on holdout messages exceeds the deployed model's by more than
    ``least_gain``. Scoring jobs that load from the registry pick it up on their next batch.
    """
    retrainer = Retrainer(spark, subscribers, registry, folder)
    examples_df = examples(
        messages.decode(
            open_topic(spark, topic).stream(), [*FEATURE_COLUMNS, "label_index"]
        )
    )
    process_batch = partial(
        retrainer.take,
        least_new=least_new,
        least_growth=least_growth,
        least_gain=least_gain,
    )
    return for_each_batch(examples_df, process_batch, checkpoint, every)
