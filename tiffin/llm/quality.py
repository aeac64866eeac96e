"""A document quality classifier trained on pairwise preferences.

In the Bradley-Terry model, a document of strength s is preferred to one of strength t with
probability ``sigmoid(s - t)``. Strength is linear in the text features, so the weights are fitted
by minimising logistic loss on each pair's feature differences. Pairwise preferences do not define
a decision threshold between good and bad, so it is set to a quantile of the strengths.
"""

from __future__ import annotations

import random
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    tanh,
    when,
    xxhash64,
)

from tiffin.llm.corpus import utf8_text
from tiffin.llm.logistic import fit_logistic
from tiffin.llm.tasks import map_partitions, ship_library
from tiffin.llm.text_features import FEATURE_NAMES, text_features
from tiffin.operators.joins import join_dimension
from tiffin.operators.narrowing import fits_broadcast
from tiffin.operators.ordered import number_rows
from tiffin.session import Workspace

# Maximum number of labelled documents used to fit the ranker. The threshold uses all of them.
MAX_TRAINING_DOCUMENTS = 20_000

_PAIRS_PER_DOCUMENT = 8
_RIDGE = 1e-3
# Lower bound on the feature scale, so that scaling does not amplify near-constant features.
_MIN_FEATURE_SCALE = 0.1


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one weight per feature in ``FEATURE_NAMES``."""

    weights: tuple[float, ...]

    def rank(self, docs: DataFrame) -> DataFrame:
        """Add ``strength``, computed from each full text during the scan, without a shuffle."""
        ship_library(docs.sparkSession)
        weights = np.array(self.weights)

        @arrow_udf("double")
        def compute_strength(texts: pa.Array) -> pa.Array:
            return pa.array(
                [text_features(text.as_py()) @ weights for text in texts], pa.float64()
            )

        # Mark the UDF nondeterministic, or Spark would inline it in a later filter and run it twice.
        return docs.withColumn(
            "strength", compute_strength.asNondeterministic()(utf8_text())
        )


@dataclass(frozen=True)
class QualityClassifier:
    ranker: Ranker
    cut: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``strength``, ``score`` and ``predicted``, computed from the text alone.

        The score is the probability of being preferred to a document at the threshold (``cut``),
        and ``predicted`` is 1 for scores of at least 0.5. Null texts and texts without words score
        0. Long texts are not truncated, and identical texts get identical scores. Existing result
        columns are overwritten and all other columns are preserved. Empty input returns an empty
        result.
        """
        probability = 0.5 * (1 + tanh((col("strength") - self.cut) / 2))
        score = when(_has_words(), probability).otherwise(0.0)
        scored = self.ranker.rank(docs).withColumn("score", score)
        return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows classified as good, unmodified."""
        rows = docs.select(struct("*").alias("row"), "text")
        return self.score(rows).where("predicted = 1").select("row.*")


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
) -> QualityClassifier:
    """Train on ``labels`` (``doc_id``, ``quality``), ranking good documents (1) above bad (0).

    The threshold is the exact ``reject_share`` quantile of all document strengths. By default it
    is computed on the labelled documents only, at the fraction labelled bad, so it does not depend
    on the quality of the rest of the corpus. Documents at the threshold are classified as good.

    Texts without words are excluded. Labels are deduplicated, and those that are null, conflict
    or match no document are ignored. Training needs at least one good and one bad document;
    otherwise every text with words scores 0.5.
    """
    valid_labels = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("best"))
        .where("quality = best")
        .drop("best")
    )
    with Workspace(docs.sparkSession) as workspace:
        texts = docs.select("doc_id", "text").where(_has_words())
        valid_labels = workspace.store(
            valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
        )
        ranker = fit_ranker(texts, sample_preference_pairs(valid_labels, max_documents))
        if reject_share is None:
            strengths = workspace.store(
                _score_labelled_documents(ranker, texts, valid_labels)
            )
            reject_share = strengths.agg(avg(1 - col("quality"))).first()[0] or 0.0
        else:
            strengths = workspace.store(ranker.rank(texts).select("strength"))
        return QualityClassifier(ranker, _quantile(strengths, reject_share))


def sample_preference_pairs(
    valid_labels: DataFrame, max_documents: int
) -> list[tuple[int, int]]:
    """Return (good, bad) id pairs, pairing each sampled document with several of the other class."""

    def sample_ids(quality: int) -> list[int]:
        ids = valid_labels.where(col("quality") == quality).orderBy(xxhash64("doc_id"))
        # Calling collect() directly on the limit would fetch that many ids from every partition.
        return (
            ids.limit(max_documents // 2)
            .agg(sort_array(collect_list("doc_id")))
            .first()[0]
        )

    good_ids = sample_ids(1)
    bad_ids = sample_ids(0)
    rng = random.Random(0)
    if not good_ids or not bad_ids:
        return []
    pairs = [
        (good_id, rng.choice(bad_ids)) for good_id in good_ids * _PAIRS_PER_DOCUMENT
    ]
    return pairs + [
        (rng.choice(good_ids), bad_id) for bad_id in bad_ids * _PAIRS_PER_DOCUMENT
    ]


def fit_ranker(docs: DataFrame, preferences: Sequence[tuple[int, int]]) -> Ranker:
    """Fit a ranker to (preferred, rejected) ``doc_id`` pairs.

    Pairs that reference a missing document are ignored. If several texts share an id, the first
    in code point order is used.
    """
    id_to_index: dict[int, int] = defaultdict(lambda: len(id_to_index))
    pairs = np.array(
        [[id_to_index[doc_id] for doc_id in pair] for pair in preferences], int
    )
    training_ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(id_to_index, pa.int64())})
    )
    texts = docs.select(col("doc_id").cast("long"), utf8_text().alias("text"))
    texts = (
        texts.join(broadcast(training_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text"))
    )

    features = np.full((len(id_to_index), len(FEATURE_NAMES)), np.nan)
    for doc_id, feature_bytes in map_partitions(
        texts, _extract_features, "doc_id long, features binary"
    ).collect():
        features[id_to_index[doc_id]] = np.frombuffer(feature_bytes)
    preferred_indices, rejected_indices = pairs.reshape(-1, 2).T
    differences = features[preferred_indices] - features[rejected_indices]
    differences = differences[~np.isnan(differences[:, 0])]

    sample_weights = np.ones(len(differences)) / max(len(differences), 1)
    scale = np.maximum(np.sqrt(sample_weights @ differences**2), _MIN_FEATURE_SCALE)
    weights = fit_logistic(
        differences / scale, np.ones(len(differences)), sample_weights, _RIDGE
    )
    return Ranker(tuple((weights / scale).tolist()))


def _score_labelled_documents(
    ranker: Ranker, texts: DataFrame, valid_labels: DataFrame
) -> DataFrame:
    """Return ``strength`` and ``quality`` for all labelled documents, without shuffling text.

    If the labels fit in a broadcast, the join runs first so that only labelled texts are scored.
    """
    if fits_broadcast(valid_labels):
        ranked = ranker.rank(texts.join(broadcast(valid_labels), "doc_id"))
    else:
        ranked = join_dimension(
            ranker.rank(texts).drop("text"), valid_labels, ["doc_id"], "inner"
        )
    return ranked.select("strength", "quality")


def _has_words() -> Column:
    return col("text").rlike(r"\S")


def _extract_features(rows: Iterator[tuple]) -> Iterator[tuple]:
    return ((doc_id, text_features(text).tobytes()) for doc_id, text in rows)


def _quantile(strengths: DataFrame, fraction: float) -> float:
    """Return the midpoint between the top strength in the lowest ``fraction`` and the next one."""
    cutoff_rank = round(fraction * strengths.count())
    with_tie_break = strengths.select(
        "strength", monotonically_increasing_id().alias("tie_break")
    )
    ranked = number_rows(with_tie_break, ["strength", "tie_break"], "rank")
    boundary_rows = ranked.where(col("rank").between(cutoff_rank, cutoff_rank + 1))
    return boundary_rows.agg(avg("strength")).first()[0] or 0.0
