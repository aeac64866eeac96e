"""PII detection using weak supervision, with no labelled examples.

Rules extract candidate spans, and regex, gazetteer and context labelers vote on each. Expectation-
maximisation estimates each labeler's accuracy from their agreement (Dawid and Skene, 1979;
Ratner et al., "Data Programming", 2016). The resulting probabilistic labels train a logistic
classifier, which decides on every span not already accepted by a base rule.

Documents and spans are processed entirely with DataFrame functions. Both models train on all
spans, aggregated into counts per vote pattern. The number of possible patterns does not depend
on the data.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    collect_list,
    desc,
    exp,
    greatest,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    when,
)

from tiffin.llm.corpus import ROW_KEY, join_results, row_key, text_or_empty
from tiffin.llm.logistic import fit_logistic, sigmoid
from tiffin.llm.pii_rules import (
    CONTEXT_AFTER,
    CONTEXT_BEFORE,
    KINDS,
    RULES,
    dispatch_by_rule,
    labeler_votes,
    span_features,
)
from tiffin.session import materialize_as_table

# Priors: a labeler is correct in 8 of 10 votes, and 3 of 10 candidate spans are PII.
_PRIOR_WEIGHT = 10
_PRIOR_RELIABILITY = 0.8
_PRIOR_SHARE = 0.3
# Labelers are not fully independent, so cap the accuracy inferred from their agreement.
_RELIABILITY_BOUNDS = (0.5, 0.95)
_SHARE_BOUNDS = (0.1, 0.5)
_MAX_EM_ITERATIONS = 200
_RIDGE = 0.05


@dataclass(frozen=True)
class PiiSpanClassifier:
    """A logistic span classifier, with the estimated labeler accuracies in ``reliabilities``."""

    reliabilities: Mapping[str, float]
    rule_biases: tuple[float, ...]
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the probability that a row from ``extract_candidate_spans`` is PII."""
        margin = lit(list(self.rule_biases))[col("rule")]
        margin += sum(col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-margin))


def detect_pii(
    docs: DataFrame, classifier: PiiSpanClassifier | None = None
) -> DataFrame:
    """Add PII ``spans`` to ``docs``, training a ``classifier`` on all documents if none is given.

    Each span has ``start`` and ``end`` (exclusive) offsets in code points, a ``kind``, an
    ``is_base`` flag and the classifier's ``probability``. Spans are sorted by start, then by kind
    in ``KINDS`` order. Base spans are valid email addresses, IPv4 addresses, card numbers and
    international phone numbers, and may overlap. Any other span needs at least one positive vote
    and a probability above 0.5, and is dropped if it is contained in another reported span.

    Null or empty texts have no spans, and long texts are not truncated. Each row gets the spans of
    its own text, regardless of its id. Duplicate rows count once in training. An existing
    ``spans`` column is overwritten and all other columns are preserved. Empty input returns an
    empty result.
    """
    candidates = materialize_as_table(extract_candidate_spans(docs))
    classifier = classifier or train_span_classifier(candidates)
    is_base = dispatch_by_rule(lambda rule: lit(rule.base)) & (col("regex_check") >= 0)
    is_predicted_pii = (col("probability") > 0.5) & (greatest(*labeler_votes()) > 0)
    preceding_window = (
        Window.partitionBy(*ROW_KEY)
        .orderBy("start", desc("end"), desc("is_base"), "rule")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = struct("start", "end", "kind", "is_base", "probability").alias("span")
    sortable_span = struct("start", array_position(lit(list(KINDS)), col("kind")), span)
    spans = (
        candidates.withColumns(
            {"is_base": is_base, "probability": classifier.probability()}
        )
        .where(col("is_base") | is_predicted_pii)
        .withColumn("covered_to", F.max("end").over(preceding_window))
        .where("is_base OR covered_to IS NULL OR covered_to < end")
        .withColumn("kind", dispatch_by_rule(lambda rule: lit(rule.kind)))
        .groupBy(*ROW_KEY)
        .agg(sort_array(collect_list(sortable_span))["span"].alias("spans"))
    )
    return join_results(docs, spans, {"spans": array()})


def extract_candidate_spans(docs: DataFrame) -> DataFrame:
    """Return one row per rule match, with ``ROW_KEY``, ``rule``, offsets, votes and features.

    Spark returns the text of each match but not its offset. Offsets are computed as the cumulative
    length of the matches and the gaps between them, found by splitting on the same pattern.
    """
    text = col("text")
    matched = docs.select(*row_key(), text_or_empty().alias("text")).withColumns(
        {
            f"values_{rule_index}": when(
                text.rlike(rule.trigger), regexp_extract_all(text, lit(rule.pattern), 0)
            )
            for rule_index, rule in enumerate(RULES)
        }
    )
    rule_structs = [
        struct(
            lit(rule_index).alias("rule"),
            col(f"values_{rule_index}").alias("values"),
            when(size(f"values_{rule_index}") > 0, split(text, rule.pattern)).alias(
                "gaps"
            ),
        )
        for rule_index, rule in enumerate(RULES)
    ]
    explode_matches_expr = f"""inline(transform(values, (value, i) -> named_struct(
        'number', i, 'value', value, 'advance', length(gaps[i]) + length(value),
        'before', right(gaps[i], {CONTEXT_BEFORE}), 'after', left(gaps[i + 1], {CONTEXT_AFTER})
    )))"""
    cumulative_window = Window.partitionBy(*ROW_KEY, "rule").orderBy("number")
    feature_columns = {**labeler_votes(), **span_features()}
    return (
        matched.select(*ROW_KEY, inline(array(*rule_structs)))
        .selectExpr(*ROW_KEY, "rule", explode_matches_expr)
        .distinct()
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .withColumns({"start": col("end") - length("value"), **feature_columns})
        .select(*ROW_KEY, "rule", "start", "end", *feature_columns)
    )


def train_span_classifier(candidates: DataFrame) -> PiiSpanClassifier:
    """Train on all rows from ``extract_candidate_spans``. With no rows, every probability is 0.5."""
    labelers = list(labeler_votes())
    feature_names = [*labelers, *span_features()]
    pattern_counts = candidates.groupBy("rule", *feature_names).count().collect()
    matrix = np.array(sorted(pattern_counts), float).reshape(-1, len(feature_names) + 2)
    one_hot_rules = np.eye(len(RULES))[matrix[:, 0].astype(int)]
    counts = matrix[:, -1]

    votes = matrix[:, 1 : 1 + len(labelers)]
    accuracies, posteriors = estimate_labeler_accuracies(votes, one_hot_rules, counts)
    weights = fit_logistic(
        np.hstack([one_hot_rules, matrix[:, 1:-1]]), posteriors, counts, _RIDGE
    ).tolist()
    return PiiSpanClassifier(
        dict(zip(labelers, accuracies.tolist())),
        tuple(weights[: len(RULES)]),
        dict(zip(feature_names, weights[len(RULES) :])),
    )


def estimate_labeler_accuracies(
    votes: np.ndarray, one_hot_rules: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each labeler's accuracy and each pattern's posterior PII probability with EM.

    Each row of ``votes`` is a pattern, with its rule in ``one_hot_rules`` and its frequency in
    ``counts``. Accuracy excludes abstentions. Each rule has its own class prior: the fraction of
    its candidate spans that are PII.
    """

    def log_odds(probabilities: np.ndarray) -> np.ndarray:
        return np.log(probabilities / (1 - probabilities))

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float, bounds: tuple
    ) -> np.ndarray:
        return np.clip(
            (successes + _PRIOR_WEIGHT * prior) / (trials + _PRIOR_WEIGHT), *bounds
        )

    accuracies = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    class_priors = np.full(one_hot_rules.shape[1], _PRIOR_SHARE)
    posteriors = np.zeros(len(votes))
    for _ in range(_MAX_EM_ITERATIONS):
        previous_posteriors = posteriors
        posteriors = sigmoid(
            one_hot_rules @ log_odds(class_priors) + votes @ log_odds(accuracies)
        )
        if np.allclose(posteriors, previous_posteriors, rtol=0, atol=1e-7):
            break
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        total_votes = counts @ (votes != 0)
        accuracies = estimate_rate(
            correct_votes, total_votes, _PRIOR_RELIABILITY, _RELIABILITY_BOUNDS
        )
        class_priors = estimate_rate(
            (counts * posteriors) @ one_hot_rules,
            counts @ one_hot_rules,
            _PRIOR_SHARE,
            _SHARE_BOUNDS,
        )
    return accuracies, posteriors
