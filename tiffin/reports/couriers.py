"""Reports on courier pay and working time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    when,
    zeroifnull,
)

from tiffin.functions.pay import PAY_FUNCTION, by_tier, register_pay_function
from tiffin.functions.times import MICROS_PER_MINUTE, micros_between
from tiffin.layers.ledger import (
    LEDGER_KEY,
    group_rating,
    build_ledger,
    build_cutoff_and_current_ledgers,
    read_ledger_deliveries_from_sources,
)
from tiffin.operators.constraints import all_not_null
from tiffin.operators.joins import join_null_safe, join_dimension
from tiffin.operators.ordered import OrderedGroups
from tiffin.session import materialize
from tiffin.sources.catalog import DEFAULT_CUTOFF, Sources
from tiffin.sources.delivery_system import DELIVERIES
from tiffin.sources.order_system import TOTAL_TYPE

# Session gap: a shift ends when a courier has no active delivery for longer than this.
SHIFT_BREAK = 60 * MICROS_PER_MINUTE


def compute_pay_lines(ledger_deliveries: DataFrame) -> DataFrame:
    """Enrich each delivery with its ledger group's rating, the matching tier terms and ``pay``."""
    register_pay_function(ledger_deliveries.sparkSession)
    ledger_deliveries = materialize(ledger_deliveries)
    ratings = ledger_deliveries.groupBy(*LEDGER_KEY).agg(
        group_rating().alias("rate_avg")
    )
    rating = col("rate_avg")
    pay_percent = by_tier(rating, lambda tier: tier.percent)
    minimum_pay = by_tier(rating, lambda tier: tier.minimum)
    return join_dimension(ledger_deliveries, ratings, LEDGER_KEY).withColumns(
        {
            "pay_percent": pay_percent,
            "minimum_pay": minimum_pay,
            "pay": call_function(PAY_FUNCTION, "order_sum", rating),
            "at_minimum": minimum_pay * 100 > col("order_sum") * pay_percent,
        }
    )


def restate_ledger(sources: Sources, paid_at: datetime) -> DataFrame:
    """Return ledger rows for months before ``paid_at`` whose reward has changed since then."""
    paid, due = (
        ledger.selectExpr(
            *LEDGER_KEY,
            f"courier_reward_sum AS {prefix}_sum",
            f"rate_avg AS {prefix}_rate_avg",
        )
        for prefix, ledger in zip(
            ("paid", "due"), build_cutoff_and_current_ledgers(sources, paid_at)
        )
    )
    was_settled = _month_number().isNull() | (
        _month_number() < paid_at.year * 12 + paid_at.month
    )
    adjustment = (col("due_sum") - col("paid_sum")).alias("adjustment")
    return (
        join_null_safe(paid, due, LEDGER_KEY, "full")
        .withColumns({name: zeroifnull(name) for name in ("paid_sum", "due_sum")})
        .select(
            *LEDGER_KEY,
            "paid_sum",
            "due_sum",
            adjustment,
            "paid_rate_avg",
            "due_rate_avg",
        )
        .where(was_settled & (col("adjustment") != 0))
    )


def count_tier_transitions(ledger: DataFrame) -> DataFrame:
    """Count couriers per month and tier transition; tier 0 means no work in the previous month."""
    previous_month_window = (
        Window.partitionBy("courier_key").orderBy(_month_number()).rangeBetween(-1, -1)
    )
    return (
        ledger.where(all_not_null(LEDGER_KEY))
        .withColumn("tier", by_tier(col("rate_avg"), lambda tier: tier.number))
        .withColumn(
            "previous_tier", coalesce(F.max("tier").over(previous_month_window), lit(0))
        )
        .groupBy("settlement_year", "settlement_month", "previous_tier", "tier")
        .agg(
            count("*").alias("couriers"),
            F.sum("courier_reward_sum").cast(TOTAL_TYPE).alias("reward_sum"),
        )
    )


def sessionize_shifts(deliveries: DataFrame) -> DataFrame:
    """Group each courier's deliveries into shifts and compute peak concurrent deliveries.

    Uses a sweep line over delivery start and end events. The running sum of starts minus ends
    gives the concurrency, and a start more than ``SHIFT_BREAK`` after all earlier deliveries
    have ended begins a new shift.
    """
    events = (
        deliveries.where(col("delivery_ts") > col("order_ts"))
        .selectExpr(
            "courier_id",
            "stack(2, order_ts, 1, delivery_ts, tip_sum, delivery_ts, -1, NULL, NULL)"
            " AS (instant, step, ends, tip_sum)",
        )
        .groupBy("courier_id", "instant")
        .agg(
            F.sum("step").alias("step"),
            F.max("ends").alias("ends"),
            count("ends").alias("started"),
            F.sum("tip_sum").alias("tip_sum"),
        )
    )
    idle_micros = micros_between("busy_until", "instant")
    new_shift_ts = when(
        idle_micros.isNull() | (idle_micros > SHIFT_BREAK), col("instant")
    )
    sessionized = (
        OrderedGroups.of(events, ["courier_id"], ["instant"])
        .with_earlier(sums={"carried": col("step")}, maxima={"busy_until": col("ends")})
        .with_earlier(maxima={"last_opening": new_shift_ts})
    )
    shift_start = coalesce(new_shift_ts, "last_opening").alias("shift_start")
    return sessionized.rows.groupBy("courier_id", shift_start).agg(
        F.max("ends").alias("shift_end"),
        F.sum("started").alias("deliveries"),
        F.sum("tip_sum").cast(TOTAL_TYPE).alias("tips_sum"),
        F.max(zeroifnull("carried") + col("step")).alias("peak_load"),
    )


def courier_pay_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return courier pay per delivery, with the tier terms used to calculate it."""
    ledger_deliveries = read_ledger_deliveries_from_sources(
        Sources.from_folder(spark, folder)
    )
    pay_lines = compute_pay_lines(
        ledger_deliveries.select("delivery_id", *LEDGER_KEY, "order_sum", "rate")
    )
    return pay_lines.drop("rate")


def courier_ledger_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Return back pay and overpayments for the months settled as of the default cutoff."""
    return restate_ledger(Sources.from_folder(spark, folder), DEFAULT_CUTOFF)


def pay_tier_movements(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-over-month pay tier transitions with courier counts and total pay."""
    return count_tier_transitions(
        build_ledger(
            read_ledger_deliveries_from_sources(Sources.from_folder(spark, folder))
        )
    )


def courier_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive courier shifts from the deliveries."""
    return sessionize_shifts(
        DELIVERIES.current(Sources.from_folder(spark, folder)[DELIVERIES.source])
    )


def _month_number() -> Column:
    return col("settlement_year") * 12 + col("settlement_month")
