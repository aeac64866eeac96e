"""Catalog of source tables, with their declared schemas and point-in-time views."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiffin.functions.times import time_literal

# Each row is a full snapshot of an order-system document. Arrival order is (load_ts, id).
FEED_COLUMNS = (
    "id bigint, object_id string, object_value string, update_ts timestamp_ntz, "
    "load_ts timestamp_ntz"
)
# Each row is a delivery API document. A pull is the batch of rows that share a load_ts.
PULL_COLUMNS = "id bigint, object_value string, load_ts timestamp_ntz"
# Each row is a raw delivery API response. walk_id identifies one pagination run over an endpoint.
RESPONSE_COLUMNS = (
    "id bigint, walk_id bigint, endpoint string, page_offset bigint, http_status int, "
    "page_body string, load_ts timestamp_ntz"
)
EVENT_COLUMNS = (
    "id bigint, event_ts timestamp_ntz, event_type string, event_value string"
)
ACCOUNT_COLUMNS = "id bigint, order_user_id string"
RANK_COLUMNS = (
    "id bigint, name string, bonus_percent double, min_payment_threshold double"
)

COLLECTIONS = ("orders", "restaurants", "users")
ENDPOINTS = ("couriers", "deliveries", "restaurants")

SOURCE_COLUMNS = {
    **{f"ordersystem_{collection}": FEED_COLUMNS for collection in COLLECTIONS},
    "bonussystem_events": EVENT_COLUMNS,
    "bonussystem_users": ACCOUNT_COLUMNS,
    "bonussystem_ranks": RANK_COLUMNS,
    **{f"deliverysystem_{endpoint}": PULL_COLUMNS for endpoint in ENDPOINTS},
    "deliverysystem_pages": RESPONSE_COLUMNS,
}

# Default end time of the earlier run in jobs that compare two runs.
DEFAULT_CUTOFF = datetime(2023, 2, 1)


def loaded_before(cutoff: datetime) -> Column:
    """Return a predicate for rows loaded before ``cutoff``."""
    return col("load_ts") < time_literal(cutoff)


class Sources:
    """Source tables accessed by name. ``reader`` can use any backend, including JDBC."""

    def __init__(self, reader: Callable[[str], DataFrame]) -> None:
        self._read = reader

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Return sources backed by the Parquet tables at ``<folder>/<name>.parquet``."""
        return cls(
            lambda name: spark.read.schema(SOURCE_COLUMNS[name]).parquet(
                f"{folder}/{name}.parquet"
            )
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def arrived_before(self, cutoff: datetime) -> Sources:
        """Keep only rows loaded before ``cutoff``; tables without ``load_ts`` are not filtered."""

        def read(name: str) -> DataFrame:
            df = self[name]
            return df.where(loaded_before(cutoff)) if "load_ts" in df.columns else df

        return Sources(read)

    def before(self, cutoff: datetime) -> Sources:
        """Return a point-in-time view of the sources just before ``cutoff``.

        The bonus outbox has no load timestamp, so it is read up to the highest id among events
        before the cutoff. Bonus accounts and ranks have no timestamps and are always read in full.
        """

        def read(name: str) -> DataFrame:
            df = self.arrived_before(cutoff)[name]
            if "event_ts" in df.columns:
                prior_events = df.where(col("event_ts") < time_literal(cutoff))
                return df.where(
                    col("id") <= lit(prior_events.agg(F.max("id")).first()[0])
                )
            return df

        return Sources(read)
