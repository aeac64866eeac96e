"""Helpers for reading a corpus, building row keys and joining results back to documents."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from tiffin.operators.joins import join_dimension
from tiffin.operators.latest import get_top_n_per_key
from tiffin.session import repartition_small_input

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document even when ids are null or duplicated; see ``row_key``.
ROW_KEY = ("doc", "text_key")

_MAX_ID = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents in a corpus, repartitioning small inputs to use all cores."""
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def utf8_text() -> Column:
    """Return ``text_or_empty`` as bytes, so Python splits and lowercases it using ASCII rules."""
    return text_or_empty().cast("binary")


def sortable_id() -> Column:
    """Return ``doc_id`` with nulls replaced by the maximum id so they sort last."""
    return coalesce(col("doc_id").cast("long"), lit(_MAX_ID))


def original_id(id_col: Column) -> Column:
    """Convert a ``sortable_id`` back to the original nullable id."""
    return when(id_col != _MAX_ID, id_col)


def row_key() -> list[Column]:
    """Return the ``ROW_KEY`` columns: the sortable id and a hash of the text."""
    return [sortable_id().alias("doc"), xxhash64(text_or_empty()).alias("text_key")]


def join_results(
    docs: DataFrame, results: DataFrame, defaults: Mapping[str, Column] | None = None
) -> DataFrame:
    """Left join the non-key columns of ``results``, which must be unique by ``ROW_KEY``, to ``docs``.

    Unmatched documents get ``defaults`` where provided, otherwise nulls. The text column is only
    shuffled if it is used downstream.
    """
    join_keys = {name: f"{name}_{uuid.uuid4().hex}" for name in ROW_KEY}
    result_cols = [name for name in results.columns if name not in join_keys]
    keyed = docs.withColumns(dict(zip(join_keys.values(), row_key()))).drop(
        *result_cols
    )
    joined = join_dimension(
        keyed, results.withColumnsRenamed(join_keys), list(join_keys.values())
    )
    filled_cols = {
        name: coalesce(name, value) for name, value in (defaults or {}).items()
    }
    return joined.drop(*join_keys.values()).withColumns(filled_cols)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Select ``ROW_KEY`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*row_key(), struct("*").alias("row"))


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged document for each ``ROW_KEY`` in ``keys``.

    Ties between rows with the same id and text go to the row whose other columns sort first as a string.
    """
    tiebreaker = col("row").dropFields("text").cast("string")
    deduplicated = get_top_n_per_key(
        pack_documents(docs), ROW_KEY, [tiebreaker.asc()], 1
    )
    return deduplicated.join(keys, list(ROW_KEY), "left_semi").select("row.*")
