"""Storage for a job's side outputs: tables, exports and models."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.runtime import new_scratch_path
from shelfrank.sources.csv_files import publish_csv
from shelfrank.sources.tables import DatedTable, KeyedTable, Snapshot

log = logging.getLogger(__name__)


class OutputStores:
    """The stores in a job's output directory, which defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "output")
        log.info("outputs go to %s", self.folder)

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.folder}/{name}"

    def snapshot(self, name: str) -> Snapshot:
        """Return a snapshot that is fully overwritten on each run."""
        return Snapshot(self.spark, self.path(name))

    def keyed(self, name: str, key_columns: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts on ``key_columns``."""
        return KeyedTable(self.spark, self.path(name), key_columns)

    def dated(self, name: str, date_column: str) -> DatedTable:
        """Return a table that is updated incrementally by ``date_column``."""
        return DatedTable(self.spark, self.path(name), date_column)

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Overwrite the CSV export ``name`` with ``df``, preserving row order, and return its stable directory path."""
        publish_csv(df, self.path(name))
        log.info("exported %s", self.path(name))
        return self.path(name)
