"""Shared stream runner with a file source and exactly-once micro-batch processing.

These streams must not drop late data, so they cannot evict state with a watermark. State is
therefore kept in warehouse tables, where it can grow with the data, rather than in the executors'
state store. Each micro-batch commits its state, output and batch ID in a single manifest.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tiffin.functions.json_fields import allow_duplicate_keys
from tiffin.sources.catalog import SOURCE_COLUMNS, Sources
from tiffin.storage.table import Table
from tiffin.storage.warehouse import Load, Warehouse

# Load state keys for the last committed batch ID and the query ID from its checkpoint.
LAST_BATCH_ID_KEY = "last_batch_id"
QUERY_ID_KEY = "query_id"

DEFAULT_CHECKPOINT = "stream"


class MissingBatches(RuntimeError):
    """The table's committed batches are out of sync with the stream's checkpoint."""


@dataclass(frozen=True)
class Stream:
    """A streaming job that incrementally updates ``table`` from the source tables in ``inputs``.

    ``apply(load, batch)`` applies one micro-batch to the load and may return load state to publish.
    """

    table: Table
    inputs: Sequence[str]
    apply: Callable[[Load, Sources], Mapping[str, Any] | None]

    def start(
        self,
        warehouse: Warehouse,
        landing_path: str,
        trigger_interval: str | None = None,
        checkpoint: str = DEFAULT_CHECKPOINT,
    ) -> StreamingQuery:
        """Stream Parquet files from ``<landing_path>/<input>``, resuming from the checkpoint.

        With ``trigger_interval`` (e.g. ``"15 minutes"``) the query keeps running; otherwise it
        stops after processing all available data. A new ``checkpoint`` name reprocesses all landed
        files, which is idempotent for rows that are already loaded.
        """
        # Set this before starting, because the query uses a copy of the session config.
        allow_duplicate_keys(warehouse.spark)
        checkpoint = f"{self.table.folder}/_{checkpoint}"
        source_streams = [
            warehouse.spark.readStream.schema(SOURCE_COLUMNS[name])
            .parquet(f"{landing_path}/{name}")
            .withColumn("_source", lit(name))
            for name in self.inputs
        ]
        combined_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            source_streams,
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(warehouse.folder.read_text(f"{checkpoint}/metadata"))[
                "id"
            ]
            self.process(warehouse, _split_by_source(batch_df), batch_id, query_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            combined_df.writeStream.foreachBatch(process_batch)
            .option("checkpointLocation", warehouse.folder.path(checkpoint))
            .trigger(**trigger)
            .start()
        )

    def process(
        self, warehouse: Warehouse, batch: Sources, batch_id: int, query_id: str = ""
    ) -> None:
        """Apply and commit one micro-batch, skipping the last committed one if it is replayed.

        Batch IDs start at 0 for each ``query_id``. An out-of-sequence batch raises
        ``MissingBatches``, for example after the table is rolled back.
        """
        load = warehouse.begin(self.table)
        is_same_query = load.state.get(QUERY_ID_KEY, query_id) == query_id
        last_batch_id = load.state.get(LAST_BATCH_ID_KEY, -1) if is_same_query else -1
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise MissingBatches(
                f"{self.table.name} needs batch {last_batch_id + 1}, but the stream is at {batch_id}; "
                "start it under a new checkpoint name to read the landed files again"
            )
        state = self.apply(load, batch) or {}
        load.publish({**state, LAST_BATCH_ID_KEY: batch_id, QUERY_ID_KEY: query_id})


def _split_by_source(batch_df: DataFrame) -> Sources:
    def read_source(name: str) -> DataFrame:
        columns = StructType.fromDDL(SOURCE_COLUMNS[name]).names
        return batch_df.where(col("_source") == name).select(*columns)

    return Sources(read_source)
