"""Parsing, validation and deduplication of delivery API documents."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, length, when

from tiffin.functions import json_fields as json
from tiffin.operators.constraints import (
    all_not_null,
    validation_error,
    validation_errors,
)
from tiffin.operators.latest import get_latest_records
from tiffin.session import repartition_small_input

MAX_ID_LENGTH = 24

# Nulls sort lowest, so paginated rows take precedence over older pulls staged in the same batch.
_PULL_POSITION_COLUMNS = ("walk_id", "page_offset", "entry_no", "pulled_ts", "row_id")


@dataclass(frozen=True)
class Entity:
    """A document type. All fields are required, and the ``ids`` fields have a maximum length."""

    endpoint: str
    key: str
    fields: Mapping[str, json.Field]
    ids: tuple[str, ...]

    @property
    def source(self) -> str:
        return f"deliverysystem_{self.endpoint}"

    @property
    def values(self) -> list[str]:
        """The names of the typed non-key columns."""
        return [name for name in self.fields if name != self.key]

    def typed(self, pulls: DataFrame) -> DataFrame:
        """Parse rows into typed columns and add ``is_valid``; only invalid rows keep the raw JSON.

        Input that is already typed is returned unchanged.
        """
        if is_typed(pulls):
            return pulls
        is_valid = all_not_null(list(self.fields))
        for name in self.ids:
            is_valid &= length(name) <= MAX_ID_LENGTH
        raw_df = repartition_small_input(pulls).withColumnRenamed("id", "row_id")
        return (
            json.parse_fields(raw_df, "object_value", self.fields)
            .withColumn("is_valid", is_valid)
            .withColumn("object_value", when(~col("is_valid"), col("object_value")))
            .drop(json.IS_OBJECT)
        )

    def valid(self, pulls: DataFrame) -> DataFrame:
        """Parse ``pulls`` and return the valid rows."""
        return filter_valid(self.typed(pulls))

    def pull_winners(self, valid_df: DataFrame) -> DataFrame:
        """Deduplicate by key within each pull, keeping the last row by page position or row id."""
        order_cols = [
            name for name in _PULL_POSITION_COLUMNS if name in valid_df.columns
        ]
        return get_latest_records(valid_df, [self.key, "load_ts"], order_cols)

    def last_winners(self, valid_df: DataFrame) -> DataFrame:
        """Return the latest record for each key across all pulls."""
        return get_latest_records(valid_df, [self.key], ["load_ts", "row_id"])

    def current(self, pulls: DataFrame) -> DataFrame:
        """Parse ``pulls`` and return the latest valid record for each key."""
        return self.last_winners(self.valid(pulls))

    def rejects(self, typed_df: DataFrame) -> DataFrame:
        """Return the invalid rows with their raw JSON and all validation errors in ``problems``."""
        text_fields = {
            f"_text_{name}": json.text(field.path)
            for name, field in self.fields.items()
        }
        invalid_df = typed_df.where(~col("is_valid")).select(
            "row_id", "load_ts", "object_value"
        )
        errors = validation_errors(
            [
                validation_error(f.path, self._reason(name))
                for name, f in self.fields.items()
            ]
        )
        not_json_error = array(validation_error("object_value", "not_json"))
        return json.parse_fields(
            invalid_df, "object_value", {**self.fields, **text_fields}
        ).select(
            *invalid_df.columns,
            when(col(json.IS_OBJECT), errors)
            .otherwise(not_json_error)
            .alias("problems"),
        )

    def _reason(self, field_name: str) -> Column:
        reason = when(col(f"_text_{field_name}").isNull(), "missing")
        if field_name in self.ids:
            return reason.when(length(field_name) > MAX_ID_LENGTH, "too_long")
        return reason.when(col(field_name).isNull(), "unreadable")


def is_typed(pulls: DataFrame) -> bool:
    """Return whether ``pulls`` has already been parsed by ``Entity.typed``."""
    return "is_valid" in pulls.columns


def filter_valid(typed_df: DataFrame) -> DataFrame:
    """Return the valid rows of an already typed DataFrame."""
    return typed_df.where("is_valid").drop("is_valid", "object_value")


_NAMED_ENTITY_FIELDS = {"object_id": json.text("_id"), "name": json.text("name")}

COURIERS = Entity("couriers", "object_id", _NAMED_ENTITY_FIELDS, ids=("object_id",))
RESTAURANTS = Entity(
    "restaurants", "object_id", _NAMED_ENTITY_FIELDS, ids=("object_id",)
)
DELIVERIES = Entity(
    "deliveries",
    "delivery_id",
    {
        "delivery_id": json.text("delivery_id"),
        "order_id": json.text("order_id"),
        "order_ts": json.time("order_ts"),
        "courier_id": json.text("courier_id"),
        "address": json.text("address"),
        "delivery_ts": json.time("delivery_ts"),
        "rate": json.integer("rate"),
        "order_sum": json.money("sum", digits=17),
        "tip_sum": json.money("tip_sum", digits=17),
    },
    ids=("delivery_id", "order_id", "courier_id"),
)

ENTITIES = (COURIERS, DELIVERIES, RESTAURANTS)
