"""Queries that run each operator on a corpus folder and return one row per document or page.

Texts, spans and ids are summarized as counts and digests, so results are cheap to compare across
runs or against an independent implementation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    isnull,
    lit,
    regexp_extract_all,
    sha2,
    size,
)

from tiffin.llm import pii_rules, secret_scan
from tiffin.llm.corpus import WORD_PATTERN, read_documents, read_table
from tiffin.llm.decontamination import find_contamination
from tiffin.llm.exact_dedup import find_exact_duplicates
from tiffin.llm.minhash import MinHash
from tiffin.llm.mixing import plan_mix
from tiffin.llm.near_dedup import find_near_duplicates
from tiffin.llm.pii import detect_pii
from tiffin.llm.quality import train_quality_classifier
from tiffin.llm.substring_dedup import remove_repeated_spans
from tiffin.llm.token_files import read_token_files, tokenizer_path, write_token_files
from tiffin.operators.ordered import number_rows
from tiffin.session import create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the PII spans in each document."""
    return _summarize_spans(
        detect_pii(read_documents(spark, folder)), pii_rules.BASE_KINDS
    )


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the password, token and key spans in each document."""
    docs_with_spans = secret_scan.find_secrets(read_documents(spark, folder))
    return _summarize_spans(docs_with_spans, secret_scan.BASE_KINDS)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram from the ``benchmark`` table."""
    benchmark = read_table(spark, folder, "benchmark")
    contamination = find_contamination(read_documents(spark, folder), benchmark)
    return contamination.select(
        "doc_id",
        "n_words",
        _array_size("hit_positions").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier fit on the training split of ``labels``."""
    docs = read_documents(spark, folder)
    classifier = train_quality_classifier(docs, training_labels(spark, folder))
    return classifier.score(docs).select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return two thirds of ``labels`` for training; the rest are held out for evaluation."""
    return read_table(spark, folder, "labels").where(~_is_held_out())


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and read back each document's offset and checksum."""
    return write_and_summarize_tokens(read_documents(spark, folder))


def write_and_summarize_tokens(docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in a scratch folder and summarize their contents."""
    output_dir = create_scratch_folder(docs.sparkSession)
    write_token_files(docs, output_dir, tokenizer_path(TOKENIZER), END_ID)
    return read_token_files(docs.sparkSession, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-word sequences seen in an earlier document."""
    deduplicated = remove_repeated_spans(read_documents(spark, folder)).select(
        "doc_id",
        F.expr(
            "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("kept_words"),
    )
    return deduplicated.select(
        "doc_id",
        (_array_size("kept_words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(concat_ws(" ", "kept_words"), 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a data mix weighted by ``cycling_weights``."""
    plan = plan_mix(read_documents(spark, folder), cycling_weights, columns=["doc_id"])
    return plan.selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def cycling_weights(sources: DataFrame) -> DataFrame:
    """Add a ``weight`` cycling through 1, 2, 3 over sources in code point order, nulls last."""
    with_null_flag = sources.withColumn("is_null", isnull("source"))
    numbered = number_rows(with_null_flag, ["is_null", "source"], "place")
    return numbered.select(*sources.columns, F.expr("(place - 1) % 3 + 1 AS weight"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a group of exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(read_documents(spark, folder)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "text_digest AS text_sha256"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents into connected components at 80% word-bigram similarity."""
    components = find_near_duplicates(
        read_documents(spark, folder), MinHash(shingle_words=2)
    )
    return components.select("doc_id", "n_shingles", "component_id", "kept")


def _summarize_spans(docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return base span counts by kind, a base span digest, and all spans as ``kind:start:end``."""

    def format_spans(spans_expr: str) -> Column:
        expr = f"transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end))"
        return array_join(F.expr(expr), ",")

    base_expr = "filter(spans, span -> span.is_base)"
    count_cols = [
        _array_size(F.expr(f"filter({base_expr}, span -> span.kind = '{kind}')")).alias(
            f"n_{kind}"
        )
        for kind in base_kinds
    ]
    digest_col = sha2(format_spans(base_expr), 256).alias("base_sha256")
    return docs.select(
        "doc_id", *count_cols, digest_col, format_spans("spans").alias("spans")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _array_size(array: Column | str) -> Column:
    return size(array).cast("long")
