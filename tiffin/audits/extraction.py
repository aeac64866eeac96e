"""Audits of incremental extraction on actual source data: batches, watermarks and late rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    get,
    greatest,
    lit,
    max_by,
    pmod,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from tiffin.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    time_literal,
    floor_divide,
)
from tiffin.operators.cursors import INITIAL_ID_CURSOR
from tiffin.operators.joins import join_dimension, union_all
from tiffin.operators.ordered import OrderedGroups, number_rows
from tiffin.session import materialize, run_concurrently
from tiffin.sources.catalog import COLLECTIONS, Sources
from tiffin.sources.order_system import INITIAL_WATERMARK, filter_extractable
from tiffin.sources.pages import PAGE_KEY, PAGE_SIZE, parse_responses

# Maximum number of rows per extract for each source.
BONUS_BATCH_SIZES = {"events": 10000, "users": 1000, "ranks": 10}
DOCUMENT_BATCH_SIZE = 10000

# Lookback windows to evaluate: none, one schedule interval, and so on up to 30 days.
LOOKBACK_MINUTES = (0, 15, 60, 360, 1440, 10080, 43200)


def build_id_batches(df: DataFrame, size: int) -> DataFrame:
    """Split the distinct ids into batches of ``size``, each with its starting cursor."""
    ids_df = df.select("id").where(col("id") > INITIAL_ID_CURSOR).distinct()
    batches_df = (
        _assign_batches(ids_df, ["id"], size)
        .groupBy("batch_no")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            count("*").alias("row_count"),
        )
    )
    cursors_df = batches_df.selectExpr(
        "batch_no + 1 AS batch_no", "last_id AS cursor_before"
    )
    return (
        batches_df.join(cursors_df, "batch_no", "left")
        .fillna({"cursor_before": INITIAL_ID_CURSOR})
        .select("batch_no", "cursor_before", "first_id", "last_id", "row_count")
    )


def time_batches(feed: DataFrame, size: int = DOCUMENT_BATCH_SIZE) -> DataFrame:
    """Split a feed into batches of ``size``, ordered by (``update_ts``, ``id``).

    ``ties_left`` counts the rows that a timestamp-only cursor would skip after the batch.
    """
    numbered_df = _assign_batches(
        filter_extractable(feed).select("update_ts", "id", "object_id"),
        ["update_ts", "id"],
        size,
    )
    batches_df = numbered_df.groupBy("batch_no").agg(
        F.min("update_ts").alias("first_ts"),
        F.max("update_ts").alias("last_ts"),
        max_by("id", "position").alias("last_id"),
        count("*").alias("row_count"),
        count_distinct("object_id").alias("document_count"),
        F.max("position").alias("last_position"),
    )
    ties_df = numbered_df.groupBy(col("update_ts").alias("last_ts")).agg(
        F.max("position").alias("last_tie")
    )
    return batches_df.join(ties_df, "last_ts").select(
        *batches_df.drop("last_position").columns,
        (col("last_tie") - col("last_position")).alias("ties_left"),
    )


def compute_run_watermarks(feed: DataFrame) -> DataFrame:
    """Return the starting ``update_ts`` watermark (``low_ts``) for each run (``load_ts``)."""
    runs = feed.groupBy("load_ts").agg(F.max("update_ts").alias("newest"))
    runs = OrderedGroups.of(runs, [], ["load_ts"]).with_earlier(
        maxima={"low_ts": col("newest")}
    )
    low_ts = greatest("low_ts", time_literal(INITIAL_WATERMARK))
    return runs.rows.select("load_ts", low_ts.alias("low_ts"))


def compute_run_windows(feed: DataFrame) -> DataFrame:
    """Return each run's watermark window with counts of loaded rows and missed late rows."""
    is_loaded = col("update_ts") > col("low_ts")
    return (
        join_dimension(feed, compute_run_watermarks(feed), ["load_ts"])
        .groupBy("load_ts", "low_ts")
        .agg(
            F.max(when(is_loaded, col("update_ts"))).alias("high_ts"),
            count_if(is_loaded).alias("loaded_rows"),
            count_if(~is_loaded).alias("missed_rows"),
        )
    )


def lookback_losses(
    feed: DataFrame, lookbacks: Sequence[int] = LOOKBACK_MINUTES
) -> DataFrame:
    """Count missed rows and the resulting lost or stale documents per lookback (in minutes)."""
    watermarked_df = join_dimension(feed, compute_run_watermarks(feed), ["load_ts"])
    delay = col("delay")
    documents_df = (
        watermarked_df.withColumn("delay", micros_between("update_ts", "low_ts"))
        .groupBy("object_id")
        .agg(
            array(*[count_if(delay >= m * MICROS_PER_MINUTE) for m in lookbacks]).alias(
                "missed"
            ),
            F.min(delay).alias("least_delay"),
            max_by(delay, struct("update_ts", -delay)).alias("newest_delay"),
        )
    )
    exploded_df = documents_df.select(
        "*", posexplode(lit(list(lookbacks))).alias("place", "lookback_minutes")
    )
    lookback_micros = col("lookback_minutes").cast("bigint") * MICROS_PER_MINUTE
    is_lost = col("least_delay") >= lookback_micros
    return exploded_df.groupBy("lookback_minutes").agg(
        F.sum(get("missed", "place")).alias("missed_rows"),
        count_if(is_lost).alias("lost_documents"),
        count_if(~is_lost & (col("newest_delay") >= lookback_micros)).alias(
            "stale_documents"
        ),
    )


def check_pagination_completeness(responses_df: DataFrame) -> DataFrame:
    """Count responses, documents and missing pages for each paginated extract.

    An extract is complete if it has every page up to the final empty one. Missing pages are
    counted by subtraction rather than enumerated, so an outlier offset adds no cost.
    """
    extract_key = PAGE_KEY[:2]
    offset = col("page_offset")
    document_count = col("size")
    pages_df = (
        parse_responses(responses_df)
        .withColumn("size", array_size("documents"))
        .groupBy(*PAGE_KEY)
        .agg(
            count("*").alias("replies"),
            count_if(document_count.isNull()).alias("bad_replies"),
            max_by(document_count, when(document_count.isNotNull(), col("id"))).alias(
                "size"
            ),
        )
    )
    pages_df = materialize(pages_df)
    is_valid_page = (
        document_count.isNotNull() & (offset >= 0) & (pmod(offset, lit(PAGE_SIZE)) == 0)
    )
    extracts_df = pages_df.groupBy(*extract_key).agg(
        F.sum("replies").alias("replies"),
        F.sum("bad_replies").alias("bad_replies"),
        zeroifnull(F.sum(document_count)).alias("documents"),
        (
            greatest(floor_divide(F.max(offset), PAGE_SIZE) + 1, lit(0))
            - count_if(is_valid_page)
        ).alias("missing_pages"),
        max_by(document_count, offset).eqNullSafe(0).alias("reached_end"),
        bool_or(is_valid_page & (offset == 0)).alias("has_start"),
    )
    valid_pages_df = pages_df.where(is_valid_page).select(*PAGE_KEY)
    first_gaps_df = (
        valid_pages_df.withColumn("page_offset", offset + PAGE_SIZE)
        .join(valid_pages_df, [*PAGE_KEY], "left_anti")
        .groupBy(*extract_key)
        .agg(F.min(offset).alias("first_gap"))
    )
    has_gap = col("missing_pages") > 0
    first_missing_offset = when(col("has_start"), col("first_gap")).otherwise(0)
    return extracts_df.join(first_gaps_df, [*extract_key], "left").select(
        *extracts_df.drop("reached_end", "has_start").columns,
        when(has_gap, first_missing_offset).alias("first_missing_offset"),
        (~has_gap & col("reached_end")).alias("is_complete"),
    )


def id_cursor_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batches needed to fully extract each bonus table with an id cursor."""
    sources = Sources.from_folder(spark, folder)
    return _run_and_union_audits(
        spark,
        "source",
        BONUS_BATCH_SIZES,
        lambda name: build_id_batches(
            sources[f"bonussystem_{name}"], BONUS_BATCH_SIZES[name]
        ),
    )


def time_cursor_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the batches an (``update_ts``, ``id``) cursor reads from each order-system feed."""
    return _audit_each_feed(spark, folder, time_batches)


def watermark_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Count the order rows that a plain ``update_ts`` watermark loads and misses in each run."""
    return compute_run_windows(Sources.from_folder(spark, folder)["ordersystem_orders"])


def late_row_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Report losses per lookback window, showing which one each feed needs to avoid data loss."""
    return _audit_each_feed(spark, folder, lookback_losses)


def page_walk_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each paginated extract from the delivery API is complete."""
    return check_pagination_completeness(
        Sources.from_folder(spark, folder)["deliverysystem_pages"]
    )


def _assign_batches(df: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    numbered_df = number_rows(df, order_by, "position")
    return numbered_df.withColumn(
        "batch_no", floor_divide(col("position") - 1, size) + 1
    )


def _audit_each_feed(
    spark: SparkSession, folder: str, audit_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    sources = Sources.from_folder(spark, folder)
    return _run_and_union_audits(
        spark,
        "collection",
        COLLECTIONS,
        lambda name: audit_fn(sources[f"ordersystem_{name}"]),
    )


def _run_and_union_audits(
    spark: SparkSession,
    label_column: str,
    names: Iterable[str],
    audit_fn: Callable[[str], DataFrame],
) -> DataFrame:
    def run_audit(name: str) -> DataFrame:
        return audit_fn(name).select(lit(name).alias(label_column), "*")

    return union_all(
        run_concurrently(spark, *[partial(run_audit, name) for name in names])
    )
