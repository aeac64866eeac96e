"""Sandbox runs of the staging jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tiffin.functions.json_fields import parse_fields
from tiffin.layers import staging, tables
from tiffin.layers.load_settings import SOURCE_WORKFLOWS, progress
from tiffin.operators.joins import union_all
from tiffin.plans.schedule import run_staging
from tiffin.plans.trial import create_sandbox, run_twice
from tiffin.session import run_concurrently, create_scratch_folder
from tiffin.sources.catalog import COLLECTIONS
from tiffin.sources.delivery_system import ENTITIES
from tiffin.sources.pages import write_responses


def stg_order_system_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest document per order, restaurant and user, with its second-run merge action."""

    def stage_collection(collection: str) -> DataFrame:
        snapshots = run_twice(
            spark,
            folder,
            tables.STG_DOCUMENTS[collection],
            lambda warehouse, sources: staging.stage_documents(
                warehouse, collection, sources[f"ordersystem_{collection}"]
            ),
        )
        return snapshots.with_action(["update_ts", "object_value"]).select(
            lit(collection).alias("collection"),
            "object_id",
            "update_ts",
            "object_value",
            "action",
        )

    return union_all(
        run_concurrently(
            spark, *[partial(stage_collection, name) for name in COLLECTIONS]
        )
    )


def stg_bonus_events_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the bonus outbox in two runs and tag each event with the run that loaded it."""
    snapshots = run_twice(
        spark,
        folder,
        tables.STG_BONUS["events"],
        lambda warehouse, sources: staging.stage_bonus_rows(
            warehouse, "events", sources["bonussystem_events"]
        ),
    )
    return snapshots.with_run_number("run_no")


def stg_bonus_users_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the staging table of bonus accounts."""
    return _load_staged_bonus_table(spark, folder, "users")


def stg_bonus_ranks_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the staging table of bonus ranks."""
    return _load_staged_bonus_table(spark, folder, "ranks")


def stg_delivery_pages_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load API responses from the landing folder and union the three delivery staging tables."""
    warehouse, sources = create_sandbox(spark, folder)
    landing_folder = create_scratch_folder(spark)
    write_responses(sources["deliverysystem_pages"], landing_folder)
    staging.stage_pages(warehouse, landing_folder)
    return union_all(
        parse_fields(
            warehouse.read(tables.STG_PULLS[entity.endpoint]),
            "object_value",
            {"object_key": entity.fields[entity.key]},
        ).select(
            lit(entity.endpoint).alias("endpoint"),
            "walk_id",
            "page_offset",
            "entry_no",
            "object_key",
            "object_value",
        )
        for entity in ENTITIES
    )


def load_state_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's stored cursor after the first and second staging runs."""
    snapshots = run_twice(spark, folder, tables.LOAD_SETTINGS["stg"], run_staging)
    first_cursors = progress(snapshots.first).withColumnRenamed("value", "value_run_1")
    second_cursors = progress(snapshots.second).withColumnRenamed(
        "value", "value_run_2"
    )
    cursors = first_cursors.join(second_cursors, ["workflow_key", "setting_name"])
    return cursors.where(col("workflow_key").isin(*SOURCE_WORKFLOWS))


def _load_staged_bonus_table(
    spark: SparkSession, folder: str, table_name: str
) -> DataFrame:
    warehouse, sources = create_sandbox(spark, folder)
    staging.stage_bonus_rows(
        warehouse, table_name, sources[f"bonussystem_{table_name}"]
    )
    return warehouse.read(tables.STG_BONUS[table_name])
