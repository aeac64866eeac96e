"""Field profiling and canonicalization of raw JSON documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    isnull,
    lit,
    schema_of_variant,
    str_to_map,
    struct,
    substring_index,
    to_json,
    try_element_at,
    when,
)

from tiffin.functions import json_fields as json
from tiffin.functions.times import format_to_seconds
from tiffin.operators.joins import union_all
from tiffin.session import repartition_small_input
from tiffin.sources.catalog import Sources
from tiffin.sources.order_system import ORDER_FIELDS

# Maps each profiled table to its (JSON column, timestamp column).
PROFILED_TABLES = {
    "ordersystem_orders": ("object_value", "load_ts"),
    "deliverysystem_deliveries": ("object_value", "load_ts"),
    "bonussystem_events": ("event_value", "event_ts"),
}

_CANONICAL_FIELDS = {
    **{
        name: ORDER_FIELDS[name]
        for name in ("order_ts", "order_status", "restaurant_key", "user_key")
    },
    "order_items": json.struct_array(
        "order_items",
        id=json.text("id"),
        name=json.text("name"),
        price=json.money("price"),
        quantity=json.integer("quantity"),
    ),
}


def canonicalize_orders(feed: DataFrame) -> DataFrame:
    """Return each row's ``id`` and its order as compact JSON with sorted keys and typed values."""
    document = struct(
        col("object_id").alias("_id"),
        format_to_seconds("order_ts").alias("date"),
        col("order_status").alias("final_status"),
        "order_items",
        struct(col("restaurant_key").alias("id")).alias("restaurant"),
        format_to_seconds("update_ts").alias("update_ts"),
        struct(col("user_key").alias("id")).alias("user"),
    )
    canonical_json = when(
        col(json.IS_OBJECT), to_json(document, {"ignoreNullFields": "false"})
    )
    return json.parse_fields(
        repartition_small_input(feed), "object_value", _CANONICAL_FIELDS
    ).select("id", canonical_json.alias("canonical"))


def profile_fields(df: DataFrame, json_column: str, timestamp_column: str) -> DataFrame:
    """Count top-level fields by JSON type. Documents that are not objects count as ``invalid``."""
    fields_df = json.parse_variant(
        repartition_small_input(df), json_column, "fields", "map<string,variant>"
    ).select(
        timestamp_column,
        explode_outer("fields").alias("field_name", "value"),
        isnull("fields").alias("bad"),
    )
    json_type = when(col("bad"), "invalid").otherwise(_json_type(col("value")))
    return (
        fields_df.where(col("bad") | col("field_name").isNotNull())
        .groupBy("field_name", json_type.alias("json_type"))
        .agg(
            count("*").alias("row_count"),
            F.min(timestamp_column).alias("first_seen"),
            F.max(timestamp_column).alias("last_seen"),
        )
    )


def canonical_json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return every order document as canonical JSON, so equal content serializes identically."""
    return canonicalize_orders(Sources.from_folder(spark, folder)["ordersystem_orders"])


def json_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the fields and value types of the three large JSON tables to detect schema drift."""
    sources = Sources.from_folder(spark, folder)
    return union_all(
        profile_fields(sources[table_name], *columns).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name, columns in PROFILED_TABLES.items()
    )


def _json_type(variant: Column) -> Column:
    """Return the JSON type name of a variant. Unlisted types map to ``number``."""
    type_mapping = lit(
        "STRING:string,ARRAY:array,OBJECT:object,BOOLEAN:boolean,VOID:null"
    )
    variant_type = coalesce(
        substring_index(schema_of_variant(variant), "<", 1), lit("VOID")
    )
    return coalesce(
        try_element_at(str_to_map(type_mapping), variant_type), lit("number")
    )
