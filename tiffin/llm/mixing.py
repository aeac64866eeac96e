"""Resample sources to target mixture weights using entropy balancing.

The per-document sampling rates r meet each source's target word count while staying as close to 1
as possible: they minimize ``sum(r * log(r) - r)``, subject to a cap on each rate. The dual problem
is convex with one Lagrange multiplier per source, and its solution is an exponential tilt:
``r = min(cap, exp(multiplier * size))``. Upsampling therefore mostly repeats long documents and
downsampling mostly drops them, which affects the fewest documents.

Targets and multipliers are stored in DataFrames, so there can be as many sources as documents.
Only built-in DataFrame functions are used; no Python runs on the executors.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    explode,
    floor,
    from_json,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tiffin.llm.corpus import WORD_PATTERN, text_or_empty
from tiffin.operators.joins import join_null_safe
from tiffin.operators.narrowing import broadcast_if_small
from tiffin.operators.ordered import OrderedGroups
from tiffin.session import Workspace, materialize_as_table

MAX_COPIES = 3

# Either a mapping from source to weight, or a function that adds a ``weight`` column to the
# DataFrame of all sources (``source``, ``source_size``).
Weights = Mapping[str | None, float] | Callable[[DataFrame], DataFrame]

_MAX_NEWTON_STEPS = 60
_RELATIVE_TOLERANCE = 1e-4


def mix_sources(
    docs: DataFrame, weights: Weights, max_copies: int = MAX_COPIES, seed: int = 0
) -> DataFrame:
    """Resample ``docs``, emitting each row unchanged as many times as ``plan_mix`` specifies."""
    plan = plan_mix(docs, weights, max_copies, seed).where("copies > 0")
    return plan.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Compute how many copies of each row (``doc_id``, ``source``, ``text``) to include in the mix.

    The corpus's total word count is allocated across sources by weight. Each source is capped at
    ``max_copies`` times its own word count, and any excess is redistributed. Null is treated as a
    separate source that sorts last, and sources without a weight get no copies. Null or empty text
    has size 0 and gets no copies; long text is never truncated. Duplicate rows are treated as
    separate documents, and ids may be null. Extra columns are nested in ``row`` to avoid name
    collisions. Empty input returns no rows. A negative weight raises ``ValueError``.

    Returns ``row`` (a struct of ``columns``), ``size`` in words, ``source_size``, the source's
    ``target``, ``rate`` and ``copies``. ``copies`` is the rate rounded up or down so that each
    source is within half a document of its target. Results are deterministic across runs.
    """
    sample_hash = xxhash64(lit(seed), "doc_id", "source", text_or_empty())
    docs_with_size = materialize_as_table(
        docs.select(
            struct(*columns).alias("row"),
            monotonically_increasing_id().alias("row_number"),
            col("source").cast("string"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
            ((shiftrightunsigned(sample_hash, 12) + 0.5) / 2.0**52).alias("draw"),
        )
    )
    with Workspace(docs.sparkSession) as workspace:
        histogram = workspace.store(
            docs_with_size.groupBy("source", "size").agg(F.sum("size").alias("words"))
        )
        sources = histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
        targets = compute_capped_targets(
            workspace.store(_add_weights(sources, weights)), max_copies
        )
        duals = materialize_as_table(
            _solve_duals(histogram, targets, max_copies, workspace)
        )

    docs_with_rate = join_null_safe(
        docs_with_size, broadcast_if_small(duals), ["source"], "inner"
    )
    docs_with_rate = docs_with_rate.withColumn("rate", _sampling_rate(max_copies))
    docs_with_extra = docs_with_rate.join(
        _sample_extra_copies(docs_with_rate), "row_number", "left"
    )
    copies = floor("rate").cast("int") + coalesce("extra", lit(0))
    return docs_with_extra.select(
        "row", "size", "source_size", "target", "rate", copies.alias("copies")
    )


def compute_capped_targets(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add a ``target`` word count to materialized ``sources`` (``source_size``, ``weight``).

    The total word count is allocated by weight. Any excess over a source's cap is redistributed to
    the other sources, repeating until no additional source reaches its cap.
    """
    size = col("source_size")
    weight = zeroifnull("weight").cast("double")
    cap = size * max_copies
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        num_capped, remaining_words, uncapped_weight, min_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, size - cap).otherwise(size)),
            F.sum(when(~is_capped, weight)),
            zeroifnull(F.min(weight)),
        ).first()
        if max_copies < 1 or min_weight < 0:
            raise ValueError(
                "weights must not be negative, and max_copies must be at least 1"
            )
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(allocation, cap))
        allocation = weight * remaining_words / uncapped_weight
        prev_num_capped = num_capped


def _add_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add a ``weight`` column. Mappings are inlined as a plan literal to avoid Python workers."""
    if callable(weights):
        return weights(sources)
    weights_json = json.dumps(
        [{"source": name, "weight": value} for name, value in weights.items()]
    )
    parsed = from_json(
        lit(weights_json), "array<struct<source: string, weight: double>>"
    )
    weight_lookup = sources.sparkSession.range(1, numPartitions=1).select(
        inline(parsed)
    )
    return join_null_safe(sources, weight_lookup, ["source"], "left")


def _solve_duals(
    histogram: DataFrame, targets: DataFrame, max_copies: int, workspace: Workspace
) -> DataFrame:
    """Solve the dual by Newton's method. One aggregation yields the gradient and diagonal Hessian.

    Documents with the same source and size share a rate, so the solver only needs the ``histogram``.
    Returns each source's ``multiplier`` and the ``remainder`` of its target after all rates are
    rounded down.
    """
    rate = _sampling_rate(max_copies)
    words = col("words")
    derivative = when(rate < max_copies, words * rate * col("size")).otherwise(0.0)
    duals = _initialize_duals(targets, max_copies)
    for _ in range(_MAX_NEWTON_STEPS):
        moments = workspace.store(
            join_null_safe(histogram, duals, ["source"], "inner")
            .groupBy(*duals.columns)
            .agg(
                F.sum(words * rate).alias("expected"),
                F.sum(derivative).alias("curvature"),
                (col("target") - F.sum(words * floor(rate))).alias("remainder"),
            )
        )
        if moments.where(~_has_converged()).isEmpty():
            return moments.select(
                "source", "source_size", "target", "multiplier", "remainder"
            )
        duals = _newton_step(moments).select(*duals.columns)
    raise ArithmeticError(f"the rates did not converge in {_MAX_NEWTON_STEPS} steps")


def _initialize_duals(targets: DataFrame, max_copies: int) -> DataFrame:
    """Initialize each source's ``multiplier`` and the ``low`` and ``high`` bounds on its solution.

    The bounds hold because single-word documents have the smallest exponential tilt.
    """
    size = col("source_size")
    target = col("target")
    fixed_multiplier = when(target == 0, -math.inf).when(
        target >= size * max_copies, math.inf
    )
    bound = log(try_divide(target, size))
    return targets.select(
        "source",
        size,
        target,
        fixed_multiplier.otherwise(0.0).alias("multiplier"),
        least(bound, lit(0.0)).alias("low"),
        greatest(bound, lit(0.0)).alias("high"),
    )


def _newton_step(moments: DataFrame) -> DataFrame:
    """Take a Newton step on the log expected word count, or bisect if the step is out of bounds."""
    multiplier, expected, target = map(col, ("multiplier", "expected", "target"))
    low = when(expected < target, multiplier).otherwise(col("low"))
    high = when(expected < target, col("high")).otherwise(multiplier)
    step = log(try_divide(target, expected)) * try_divide(expected, "curvature")
    next_multiplier = (
        when(_has_converged(), multiplier)
        .when((multiplier + step).between(low, high), multiplier + step)
        .otherwise((low + high) / 2)
    )
    return moments.withColumns(
        {"multiplier": next_multiplier, "low": low, "high": high}
    )


def _has_converged() -> Column:
    return F.abs(col("expected") - col("target")) <= col("target") * _RELATIVE_TOLERANCE


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("multiplier") * col("size")), lit(float(max_copies)))
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _sample_extra_copies(docs_with_rate: DataFrame) -> DataFrame:
    """Return the ``row_number`` of each row sampled for an ``extra`` copy.

    Uses Pareto order sampling: rows are ranked by the odds ratio of their random draw to the
    fractional part of their rate, then selected until they make up the words lost by rounding down.
    """
    fraction = col("rate") - floor("rate")
    draw = col("draw")
    log_odds_ratio = log(draw / (1 - draw)) - log(fraction) + log1p(-fraction)
    candidates = docs_with_rate.where(fraction > 0).select(
        "source", log_odds_ratio.alias("turn"), "row_number", "size", "remainder"
    )
    running_totals = OrderedGroups.in_slices(
        candidates, ["source"], ["turn", "row_number"]
    ).with_earlier({"words_before": col("size")})
    sampled = running_totals.rows.where(
        "coalesce(words_before, 0) + size / 2 <= remainder"
    )
    return sampled.select("row_number", lit(1).alias("extra"))
