"""Publish and read model evaluation metrics computed on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tiffin.storage.table import Table
from tiffin.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


def publish_metrics(warehouse: Warehouse, model: str, metrics: DataFrame) -> None:
    """Publish and log ``metrics``, a single-row DataFrame with one column per metric."""
    warehouse.overwrite(
        _table(model), metrics.unpivot([], metrics.columns, "measure", "value")
    )
    logger.info("quality of %s: %s", model, read_metrics(warehouse, model))


def read_metrics(warehouse: Warehouse, model: str) -> dict[str, float | None]:
    """Return the latest published metrics for ``model``."""
    return dict(warehouse.read(_table(model)).collect())


def _table(model: str) -> Table:
    return Table(
        f"models.{model}_quality", "measure string, value double", key=("measure",)
    )
