"""Gap-free SCD Type 2 user history, ordered by event time regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from tiffin.functions.json_fields import IS_OBJECT
from tiffin.functions.times import time_literal
from tiffin.operators.history import HISTORY_END
from tiffin.operators.latest import get_latest_records
from tiffin.operators.ordered import OrderedGroups
from tiffin.sources.order_system import USER_FIELDS, parse_user_states
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

USER_HISTORY = Table(
    "dds.dm_user_history",
    """user_key string, active_from timestamp_ntz, active_to timestamp_ntz, user_name string,
    user_login string, is_current boolean""",
    key=("user_key", "active_from"),
)


def build_user_versions(feed: DataFrame) -> DataFrame:
    """Build one version per name or login change, including changes to or from null."""
    states = get_latest_records(
        parse_user_states(feed).where(IS_OBJECT), ["user_key", "update_ts"], ["row_id"]
    )
    states = states.select("user_key", "update_ts", *USER_FIELDS)
    versions = (
        OrderedGroups.of(states, ["user_key"], ["update_ts"])
        .changes_of(struct(*USER_FIELDS))
        .with_next("next_change", col("update_ts"))
    )
    return versions.rows.withColumns(
        {
            "active_from": col("update_ts"),
            "active_to": coalesce("next_change", time_literal(HISTORY_END)),
            "is_current": col("next_change").isNull(),
        }
    )


def rebuild_user_history(warehouse: Warehouse, feed: DataFrame) -> None:
    """Overwrite the user history table with versions rebuilt from the full feed."""
    warehouse.overwrite(USER_HISTORY, build_user_versions(feed))
