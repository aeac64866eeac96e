"""Additive models of categorical factors, fitted and stored as tables.

A score is an intercept plus one effect per factor. Factors are fitted sequentially, each on the
residuals of the previous ones, and the effects of rare levels are shrunk towards zero. Each step
is a single aggregation that produces a table, so factors can have any cardinality. Unseen and
null levels have zero effect.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, lit, log, zeroifnull

from tiffin.operators.joins import join_dimension, union_all
from tiffin.session import materialize
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

_BASE = "base"


@dataclass(frozen=True)
class LinkFunction:
    """An inverse link from ``score`` to prediction, and the aggregate that fits a group effect."""

    predict: Callable[[Column], Column]
    correction: Callable[[float], Column]


def _mean_log_ratio(prior: float) -> Column:
    return F.sum(log("label") - col("score")) / (count("*") + prior)


def _sigmoid(score: Column) -> Column:
    return 1 / (1 + exp(-score))


def _log_odds_ratio(prior: float) -> Column:
    expected = avg(_sigmoid(col("score")))
    observed = (F.sum("label") + prior * expected) / (count("*") + prior)
    return log(observed / (1 - observed)) - log(expected / (1 - expected))


# Use the log link for positive labels with multiplicative effects, and logit for binary labels.
LOG_LINK = LinkFunction(exp, _mean_log_ratio)
LOGIT_LINK = LinkFunction(_sigmoid, _log_odds_ratio)


@dataclass(frozen=True)
class EffectsModel:
    """Additive model of categorical effects.

    ``priors`` maps each factor column, in fitting order, to its shrinkage pseudo-count.
    """

    name: str
    link: LinkFunction
    priors: Mapping[str, float]
    base_prior: float = 0.0

    @property
    def table(self) -> Table:
        return Table(
            f"models.{self.name}", "factor string, level string, effect double"
        )

    def fit(self, warehouse: Warehouse, train_df: DataFrame) -> None:
        """Fit and publish the model from a materialized DataFrame of factors and ``label``."""
        df = train_df.withColumns({"score": lit(0.0), _BASE: lit("")})
        effect_dfs = [self._fit_factor(df, _BASE, self.base_prior)]
        df = _with_base(df, effect_dfs[0])
        for factor, prior in self.priors.items():
            effect_dfs.append(self._fit_factor(df, factor, prior))
            df = _with_effect(df, effect_dfs[-1], factor)
        warehouse.overwrite(self.table, union_all(effect_dfs))

    def predict(self, warehouse: Warehouse, df: DataFrame) -> DataFrame:
        """Add the published model's ``prediction``, which is null if its training set was empty."""
        effects = warehouse.read(self.table)
        df = _with_base(df, effects)
        for factor in self.priors:
            df = _with_effect(df, effects, factor)
        return df.withColumn("prediction", self.link.predict(col("score"))).drop(
            "score"
        )

    def _fit_factor(self, df: DataFrame, factor: str, prior: float) -> DataFrame:
        grouped = df.groupBy(lit(factor).alias("factor"), _level(factor).alias("level"))
        return materialize(grouped.agg(self.link.correction(prior).alias("effect")))


def _level(factor: str) -> Column:
    return col(factor).cast("string")


def _with_base(df: DataFrame, effects: DataFrame) -> DataFrame:
    intercept = effects.where(col("factor") == _BASE).first()
    return df.withColumn("score", lit(intercept and intercept.effect).cast("double"))


def _with_effect(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    factor_effects = effects.where(col("factor") == factor).drop("factor")
    joined = join_dimension(
        df.withColumn("level", _level(factor)), factor_effects, ["level"]
    )
    return joined.withColumn("score", col("score") + zeroifnull("effect")).drop(
        "level", "effect"
    )
