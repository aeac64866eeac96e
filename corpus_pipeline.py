"""Convert a raw corpus to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory,
which also contains the ``labels`` and ``benchmark`` tables. All stages except the last return
unmodified input rows, preserving extra columns of any name. Every stage processes texts without
truncation, accepts null ids, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiffin.llm.corpus import read_table
from tiffin.llm.decontamination import drop_contaminated
from tiffin.llm.mixing import mix_sources
from tiffin.llm.near_dedup import drop_near_duplicates
from tiffin.llm.quality import train_quality_classifier
from tiffin.llm.queries import (
    cycling_weights,
    training_labels,
    write_and_summarize_tokens,
)
from tiffin.session import materialize_as_table, repartition_small_input


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on ``labels``.

    Null and blank texts are dropped. Duplicate rows are all kept or all dropped, and documents
    that score exactly at the threshold are kept.
    """
    docs = repartition_small_input(docs)
    return train_quality_classifier(docs, training_labels(spark, sf_dir)).filter(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the row with the smallest id in each cluster.

    Documents match when the Jaccard similarity of their five-word shingles is at least 0.8.
    Only one copy of a duplicate row is kept. Null ids sort last, and null or blank texts never
    match another document.
    """
    return drop_near_duplicates(repartition_small_input(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a ``benchmark`` item.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(
        repartition_small_input(docs), read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights that cycle through 1, 2, 3.

    A null source sorts last. Null and blank texts are dropped, and duplicate rows count separately.
    """
    return mix_sources(repartition_small_input(docs), cycling_weights)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows to token files and return the offset and checksum of each.

    Duplicate rows are written too. Null ids sort last, and a null or empty text is encoded as
    just the end-of-document token.
    """
    return write_and_summarize_tokens(docs)


STAGES = [
    ("quality", keep_good),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
