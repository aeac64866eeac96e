"""Detect benchmark contamination in a training corpus using phrase search on a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    transform,
)

from tiffin.llm.corpus import ROW_KEY, join_results, text_or_empty, pack_documents
from tiffin.llm.positional_index import PositionalIndex, term_of, tokenize
from tiffin.operators.joins import join_dimension
from tiffin.operators.narrowing import broadcast_if_small
from tiffin.session import Workspace, materialize_as_table

WINDOW_WORDS = 10


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Annotate ``docs`` with their n-gram overlap with ``benchmark`` items (``item_id``, ``text``).

    Each n-gram of ``ngram_size`` words in an item is searched as a phrase, ignoring ASCII case and
    punctuation. Shorter items form a single phrase, and items without words are skipped. ``slop``
    allows words to be displaced by up to that many positions. Pass a prebuilt ``index`` of ``docs``
    to check a new benchmark without tokenizing the corpus again.

    Adds ``n_words``, ``hit_positions`` (sorted zero-based positions of matched words), ``item_ids``
    (sorted ids of matched items, as strings) and ``contaminated``. Existing columns with these
    names are replaced; all others are preserved.

    Duplicate items count once. Items with a null id produce matches but are omitted from
    ``item_ids``. Null or empty text has no words and is never contaminated, and long text is indexed
    in full. Every row, including duplicates, is evaluated on its own text regardless of id. An empty
    benchmark flags no documents, and empty input returns no rows.
    """
    with Workspace(docs.sparkSession) as workspace:
        index = index or PositionalIndex.build(docs, workspace.new_path())
        matches = _find_phrase_matches(
            index, workspace.store(_build_benchmark_ngrams(benchmark, ngram_size)), slop
        )
        results = materialize_as_table(
            join_dimension(index.lengths(), matches, ROW_KEY)
        )
    defaults = {"n_words": lit(0), "hit_positions": array(), "item_ids": array()}
    return join_results(docs, results, defaults).withColumn(
        "contaminated", size("hit_positions") > 0
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the rest unchanged."""
    with Workspace(docs.sparkSession) as workspace:
        index = PositionalIndex.build(docs, workspace.new_path())
        matches = index.search(
            _build_benchmark_ngrams(benchmark, ngram_size).select("phrase", "terms"),
            slop,
        )
    contaminated_keys = broadcast_if_small(matches.select(*ROW_KEY).distinct())
    return join_dimension(
        pack_documents(docs), contaminated_keys, ROW_KEY, "left_anti"
    ).select("row.*")


def _find_phrase_matches(
    index: PositionalIndex, phrases: DataFrame, slop: int
) -> DataFrame:
    matches = index.search(phrases.select("phrase", "terms"), slop)
    return (
        join_dimension(matches, phrases.select("phrase", "item_ids"), ["phrase"])
        .groupBy(*ROW_KEY)
        .agg(
            _union_arrays("positions").alias("hit_positions"),
            _union_arrays("item_ids").alias("item_ids"),
        )
    )


def _build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram's ``phrase`` id, ``terms`` and the ``item_ids`` containing it."""
    items = benchmark.select(
        col("item_id").cast("string"),
        transform(tokenize(text_or_empty()), term_of).alias("words"),
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    ngrams = transform(starts, lambda start: F.slice("words", start, ngram_size))
    return (
        items.select("item_id", explode(ngrams).alias("terms"))
        .where(size("terms") > 0)
        .groupBy("terms")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumn("phrase", monotonically_increasing_id())
    )


def _union_arrays(array_col: str) -> Column:
    return sort_array(array_distinct(flatten(collect_set(array_col))))
