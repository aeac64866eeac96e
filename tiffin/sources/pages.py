"""Landing-file I/O and parsing for raw responses from the paginated delivery API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, when

from tiffin.functions.json_fields import parse_array_elements
from tiffin.operators.latest import get_latest_records
from tiffin.session import repartition_small_input
from tiffin.sources.catalog import RESPONSE_COLUMNS

PAGE_SIZE = 50
HTTP_OK = 200

PAGE_KEY = ("endpoint", "walk_id", "page_offset")

_FILE_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}


def write_responses(responses: DataFrame, folder: str) -> None:
    """Append responses as JSON Lines, one per line, in the format an API client would write."""
    responses.write.options(**_FILE_OPTIONS).json(folder, mode="append")


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses from a landing folder.

    A malformed line fails the read; a malformed page body does not.
    """
    return spark.read.schema(RESPONSE_COLUMNS).options(**_FILE_OPTIONS).json(folder)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add a ``documents`` array with each entry's JSON text, or null if the response is invalid.

    A response is valid if its status is HTTP 200 and its body is a complete JSON array.
    """
    with_body_df = repartition_small_input(responses).withColumn(
        "_body", when(col("http_status") == HTTP_OK, col("page_body"))
    )
    return parse_array_elements(with_body_df, "_body", "documents").drop("_body")


def explode_page_documents(parsed_df: DataFrame) -> DataFrame:
    """Explode each page's latest valid response into its entries, with a 1-based ``entry_no``."""
    valid_df = parsed_df.where(col("documents").isNotNull()).select(
        *PAGE_KEY, "id", "documents"
    )
    entries = get_latest_records(valid_df, PAGE_KEY, ["id"]).select(
        *PAGE_KEY, "id", posexplode("documents").alias("position", "object_value")
    )
    return entries.withColumn("entry_no", col("position") + 1).drop("position")
