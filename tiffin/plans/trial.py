"""Helpers for sandbox runs, which execute a job on given sources in a scratch warehouse.

Functions in the ``*_runs`` modules take a session and a folder of source tables, run real jobs
in a sandbox and return the published output. They show how initial and subsequent loads behave
on real data without touching the production warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tiffin.operators.merge import label_actions
from tiffin.sources.catalog import DEFAULT_CUTOFF, Sources
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

Job = Callable[[Warehouse, Sources], object]


@dataclass(frozen=True)
class RunSnapshots:
    """Snapshots of a table after the ``first`` and ``second`` runs of its job."""

    warehouse: Warehouse
    table: Table
    first: DataFrame
    second: DataFrame

    def with_action(self, compare_columns: Sequence[str]) -> DataFrame:
        """Label the final rows with their second-run merge action, based on ``compare_columns``."""
        return label_actions(self.first, self.second, self.table.key, compare_columns)

    def with_run_number(self, column_name: str) -> DataFrame:
        """Label the final rows with the run that inserted them. Assumes ids increase across runs."""
        first_run_max_id = self.first.agg(F.max("id")).first()[0]
        return self.second.withColumn(
            column_name, when(col("id") <= first_run_max_id, 1).otherwise(2)
        )


def create_sandbox(spark: SparkSession, folder: str) -> tuple[Warehouse, Sources]:
    """Return an empty scratch warehouse and the sources in ``folder``."""
    return Warehouse.scratch(spark), Sources.from_folder(spark, folder)


def run_twice(
    spark: SparkSession,
    folder: str,
    table: Table,
    job: Job,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> RunSnapshots:
    """Run ``job`` on the source data before ``cutoff``, then on all source data."""
    warehouse, sources = create_sandbox(spark, folder)
    job(warehouse, sources.before(cutoff))
    first_snapshot = warehouse.read(table)
    job(warehouse, sources)
    return RunSnapshots(warehouse, table, first_snapshot, warehouse.read(table))
