"""A positional inverted index of a corpus, with phrase and proximity search.

Uses only built-in DataFrame functions, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    translate,
    when,
)

from tiffin.llm.corpus import ROW_KEY, row_key, text_or_empty
from tiffin.operators.joins import join_dimension
from tiffin.operators.narrowing import broadcast_if_small
from tiffin.session import Workspace, materialize_as_table, write_and_read

# A token is a run of ASCII letters, ASCII digits and non-ASCII characters.
TOKEN_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"


def tokenize(text: Column) -> Column:
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def term_of(token: Column) -> Column:
    """Lowercase the ASCII letters in ``token``, leaving all other characters unchanged."""
    is_ascii = octet_length(token) == length(token)
    ascii_lowered = translate(token, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(token)).otherwise(ascii_lowered)


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one ``postings`` row per token: ``term``, ``ROW_KEY``, 0-based ``position``."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index all of ``docs`` into a new table at ``path``, without a shuffle.

        The index is partitioned by document: each task writes the postings for its own documents.
        This spreads even the most frequent term's posting list evenly across files, and a search
        can read the posting lists of thousands of terms in one columnar scan.
        """
        tokenized = docs.select(*row_key(), tokenize(text_or_empty()).alias("tokens"))
        tokens = tokenized.select(
            *ROW_KEY, posexplode_outer("tokens").alias("position", "token")
        )
        postings = tokens.where("position IS NOT NULL").select(
            term_of(col("token")).alias("term"), *ROW_KEY, "position"
        )
        return cls(write_and_read(postings, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PositionalIndex:
        return cls(spark.read.parquet(path))

    def lengths(self) -> DataFrame:
        """Return ``ROW_KEY`` and ``n_words`` for each document with at least one token."""
        return self.postings.groupBy(*ROW_KEY).agg(
            (F.max("position").cast("long") + 1).alias("n_words")
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of ``phrases``, each given as a unique ``phrase`` id and ``terms``.

        Each position of a phrase's rarest term, minus that term's offset, is a candidate ``start``.
        Candidates are intersected with the offset-adjusted posting list of the second rarest term.
        The longer posting lists of the other terms are then read only for the remaining documents.

        Each term but the rarest may be up to ``slop`` positions from its expected position. The
        nearest occurrence is used, and no token may match two terms. The result has ``ROW_KEY``,
        ``phrase``, ``start``, the ``positions`` of the terms, and whether the match is ``exact``.
        A phrase without terms matches nothing.
        """
        with Workspace(phrases.sparkSession) as workspace:
            plans = workspace.store(self._plans(workspace.store(phrases)))
            plans = broadcast_if_small(plans)
            candidates = workspace.store(self._proposals(plans, slop))
            return materialize_as_table(self._matches(candidates, plans, slop))

    def _plans(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's ``slots`` (term and offset), rarest term first.

        Phrases containing a term that is not in the index are dropped.
        """
        slots = phrases.select("phrase", posexplode("terms").alias("offset", "term"))
        terms = broadcast_if_small(slots.select("term").distinct())
        frequencies = (
            self.postings.join(terms, "term", "left_semi").groupBy("term").count()
        )
        slot = struct(coalesce("count", lit(0)).alias("frequency"), "offset", "term")
        return (
            join_dimension(slots, frequencies, ["term"])
            .groupBy("phrase")
            .agg(sort_array(collect_list(slot)).alias("slots"))
            .where("slots[0].frequency > 0")
        )

    def _proposals(self, plans: DataFrame, slop: int) -> DataFrame:
        """Return candidate start positions where a phrase's two rarest terms both match."""
        rarest_terms = plans.selectExpr(
            "phrase",
            "slots[0].term AS term",
            "slots[0].offset AS offset",
            "slots[least(1, size(slots) - 1)] AS second",
        )
        candidates = self.postings.join(rarest_terms, "term").selectExpr(
            *ROW_KEY,
            "phrase",
            "position - offset AS start",
            "second.term",
            "second.offset",
        )
        second_postings = self.postings.join(
            rarest_terms.select("second.term"), "term", "left_semi"
        )
        matched = join_dimension(
            _expected_positions(candidates, slop),
            second_postings.drop("text_key"),
            ["doc", "position", "term"],
            "left_semi",
        )
        return matched.select(*ROW_KEY, "phrase", "start").distinct()

    def _matches(self, candidates: DataFrame, plans: DataFrame, slop: int) -> DataFrame:
        """Return the candidates for which every phrase term matches a distinct token."""
        candidate_docs = broadcast_if_small(candidates.select("doc").distinct())
        candidate_postings = self.postings.join(candidate_docs, "doc", "left_semi")
        slots = candidates.join(plans, "phrase").select(
            *candidates.columns, size("slots").alias("width"), inline("slots")
        )
        term_matches = join_dimension(
            candidate_postings,
            _expected_positions(slots, slop),
            [*ROW_KEY, "position", "term"],
            "inner",
        )
        match_struct = struct("offset", F.abs("shift").alias("distance"), "position")
        nearest_matches_expr = "filter(fillings, (one, i) -> i = 0 OR one.offset <> fillings[i - 1].offset)"
        return (
            term_matches.groupBy(*candidates.columns, "width")
            .agg(sort_array(collect_set(match_struct)).alias("fillings"))
            .withColumn("fillings", expr(nearest_matches_expr))
            .where("size(array_distinct(fillings.position)) = width")
            .selectExpr(
                *candidates.columns,
                "fillings.position AS positions",
                "array_max(fillings.distance) = 0 AS exact",
            )
        )


def _expected_positions(slots: DataFrame, slop: int) -> DataFrame:
    """Explode each slot into one row per ``position`` within ``slop`` of its expected position."""
    shifted = slots.withColumn("shift", explode(sequence(lit(-slop), lit(slop))))
    return shifted.withColumn("position", expr("start + offset + shift"))
