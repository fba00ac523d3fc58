"""Versioned tables and snapshots that stay readable during writes.

Every change is an ordinary Spark write to a new directory under ``<path>/data``, committed by a small numbered
manifest under ``<path>/versions`` that lists the active directories. Readers use the highest version, so a job that
fails before committing changes nothing and can be rerun. Nothing is overwritten or deleted;
:meth:`VersionedStore.unused_folders` lists what a retention job may remove. A store supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, broadcast, col, count, lit, row_number
from pyspark.sql.types import StringType, StructType

from shelfrank.errors import BatchKeyError
from shelfrank.runtime import materialize, create_local_df
from shelfrank.sources import files

_WRITE_ID_COLUMN = "write_id"


@dataclass(frozen=True)
class Version:
    """The state of a store after a commit. Version 0 represents a store that doesn't exist yet."""

    number: int = 0
    schema: dict | None = None
    writes: list[str] = field(default_factory=list)
    write_of_date: dict[str, str] = field(default_factory=dict)
    last_batch: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class BatchId:
    """Identifies a batch for idempotent writes. Batch numbers must increase within each source."""

    source: str
    number: int = 0


class VersionedStore:
    """Base class that manages version metadata and commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._has_version(1)

    def version(self) -> Version:
        """Return the current version. Version numbers are contiguous, so a binary search avoids listing them all."""
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._has_version(n),
        )
        if number == 0:
            return Version()
        return Version(
            **json.loads(files.first_line(self.spark, self._version_file(number)))
        )

    def last_batch(self, source: str) -> int | None:
        """Return the number of the last batch committed from ``source``."""
        return self.version().last_batch.get(source)

    def unused_folders(self) -> list[str]:
        """List the data directories of superseded versions and of rejected, interrupted or in-progress writes."""
        active_folders = {self._folder(write_id) for write_id in self.version().writes}
        folders = (
            f"{self.path}/data/{name}"
            for name in files.list_names(self.spark, f"{self.path}/data")
        )
        return [folder for folder in folders if folder not in active_folders]

    def _existing_version(self) -> Version:
        version = self.version()
        if version.number == 0:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return version

    def _write(self, write_fn: Callable[[str], None]) -> str:
        write_id = uuid.uuid4().hex
        write_fn(self._folder(write_id))
        return write_id

    def _scan(self, write_ids: Collection[str], schema: dict) -> DataFrame:
        """Read the given writes, tagging each row with its write ID."""
        read_schema = StructType.fromJson(schema).add(_WRITE_ID_COLUMN, StringType())
        if not write_ids:
            return create_local_df(self.spark, [], read_schema)
        reader = self.spark.read.schema(read_schema).option(
            "basePath", f"{self.path}/data"
        )
        return reader.parquet(*map(self._folder, write_ids))

    def _commit(
        self, previous: Version, batch_id: BatchId | None = None, **changes: object
    ) -> None:
        last_batch = previous.last_batch | (
            {batch_id.source: batch_id.number} if batch_id else {}
        )
        version = replace(
            previous, number=previous.number + 1, last_batch=last_batch, **changes
        )
        files.create_text_file_atomic(
            self.spark, self._version_file(version.number), json.dumps(asdict(version))
        )

    def _has_version(self, number: int) -> bool:
        return files.exists(self.spark, self._version_file(number))

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _folder(self, write_id: str) -> str:
        return f"{self.path}/data/{_WRITE_ID_COLUMN}={write_id}"


class Snapshot(VersionedStore):
    """A table or saved model that is fully replaced on each run."""

    def replace_with(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a new directory and commit its output as the current snapshot."""
        self._commit(self.version(), writes=[self._write(write_fn)])

    def folder(self) -> str:
        """Return the directory of the current snapshot."""
        return self._folder(self._existing_version().writes[0])

    def replace(self, rows: DataFrame) -> None:
        """Replace the snapshot with ``rows``, stored as Parquet."""
        self.replace_with(rows.write.parquet)

    def read(self) -> DataFrame:
        """Read the current snapshot as a DataFrame."""
        return self.spark.read.parquet(self.folder())


class KeyedTable(VersionedStore):
    """A merge-on-read table with one row per key. An upsert writes only its own batch.

    Recent writes are compacted periodically. An older write is included only once the newer ones total at least half
    its size, so small changes never rewrite a large table.
    """

    MAX_WRITES = 16

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]) -> None:
        super().__init__(spark, path)
        self.key = list(key)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        version = self._existing_version()
        return self._latest_rows(version.writes, version.schema)

    def upsert(self, batch_df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Insert or update the batch's rows by key, creating the table if it doesn't exist."""
        version = self.version()
        schema = version.schema or batch_df.schema.toNullable().jsonValue()
        target_schema = StructType.fromJson(schema)
        write_id = self._write(
            batch_df.select(*target_schema.names).to(target_schema).write.parquet
        )
        validate_unique_keys(self._scan([write_id], schema), self.key)
        write_ids = [*version.writes, write_id]
        if len(write_ids) > self.MAX_WRITES:
            write_ids = self._folded(write_ids, schema)
        self._commit(version, batch_id, schema=schema, writes=write_ids)

    def insert_new(self, batch_df: DataFrame) -> None:
        """Insert only rows with new keys. An existing table is left unchanged if there are none."""
        if self.exists():
            batch_df = materialize(batch_df.join(self.read(), self.key, "left_anti"))
            if batch_df.isEmpty():
                return
        self.upsert(batch_df)

    def _folded(self, write_ids: list[str], schema: dict) -> list[str]:
        sizes = [
            files.get_size_bytes(self.spark, self._folder(write_id))
            for write_id in write_ids
        ]
        compact_from = len(write_ids) - 2
        while compact_from and sizes[compact_from - 1] <= 2 * sum(sizes[compact_from:]):
            compact_from -= 1
        return [
            *write_ids[:compact_from],
            self._write(
                self._latest_rows(write_ids[compact_from:], schema).write.parquet
            ),
        ]

    def _latest_rows(self, write_ids: list[str], schema: dict) -> DataFrame:
        df = self._scan(write_ids[:1], schema)
        if len(write_ids) > 1:
            newest_first = Window.partitionBy(*self.key).orderBy(
                array_position(lit(write_ids), col(_WRITE_ID_COLUMN)).desc()
            )
            updates_df = self._scan(write_ids[1:], schema)
            latest_df = (
                updates_df.withColumn("_age", row_number().over(newest_first))
                .filter("_age = 1")
                .drop("_age")
            )
            df = df.join(updates_df, self.key, "left_anti").unionByName(latest_df)
        return df.select(*StructType.fromJson(schema).names)


class DatedTable(VersionedStore):
    """A table logically partitioned by date. A write replaces only the affected dates."""

    def __init__(self, spark: SparkSession, path: str, date_column: str) -> None:
        super().__init__(spark, path)
        self.date_column = date_column

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        """Read the rows for ``dates``, or all rows if ``dates`` is None."""
        version = self._existing_version()
        writes_by_date = {
            date.fromisoformat(day): write_id
            for day, write_id in version.write_of_date.items()
        }
        selected_writes = {
            day: writes_by_date[day]
            for day in (writes_by_date if dates is None else dates)
            if day in writes_by_date
        }
        df = self._scan(sorted(set(selected_writes.values())), version.schema)
        if selected_writes:
            # Safe to broadcast: at most one row per calendar date, regardless of table size.
            active_writes_df = create_local_df(
                self.spark,
                selected_writes.items(),
                f"{self.date_column} date, {_WRITE_ID_COLUMN} string",
            )
            df = df.filter(
                col(self.date_column).between(
                    min(selected_writes).isoformat(), max(selected_writes).isoformat()
                )
            )
            df = df.join(
                broadcast(active_writes_df), active_writes_df.columns, "left_semi"
            )
        return df.select(*StructType.fromJson(version.schema).names)

    def dates(self) -> list[date]:
        """Return the dates that have been written, in ascending order."""
        return sorted(map(date.fromisoformat, self.version().write_of_date))

    def replace_dates(
        self, rows: DataFrame, dates: Collection[date], batch_id: BatchId | None = None
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``rows``. A date with no rows becomes empty."""
        version = self.version()
        # Clustering by date lets readers skip files; rebalancing splits a date too large for one task.
        clustered_df = rows.hint("rebalance", self.date_column).sortWithinPartitions(
            self.date_column
        )
        write_id = self._write(clustered_df.write.parquet)
        writes_by_date = version.write_of_date | {
            day.isoformat(): write_id for day in dates
        }
        self._commit(
            version,
            batch_id,
            schema=rows.schema.jsonValue(),
            writes=sorted(set(writes_by_date.values())),
            write_of_date=writes_by_date,
        )

    def accumulate(
        self, increments_df: DataFrame, key: Sequence[str], batch_id: BatchId
    ) -> list[date]:
        """Add ``increments_df`` to the stored totals by date and ``key``, unless the batch was already applied.

        Returns the dates in ``increments_df``. The input is read twice, so pass a materialized DataFrame.
        """
        dates = self._dates_in(increments_df)
        last_applied = self.last_batch(batch_id.source)
        if last_applied is None or batch_id.number > last_applied:
            combined_df = (
                increments_df.unionByName(self.read(dates))
                if self.exists()
                else increments_df
            )
            group_columns = [self.date_column, *key]
            sums = [
                F.sum(column).alias(column)
                for column in combined_df.columns
                if column not in group_columns
            ]
            self.replace_dates(
                combined_df.groupBy(*group_columns)
                .agg(*sums)
                .select(*combined_df.columns),
                dates,
                batch_id,
            )
        return dates

    def _dates_in(self, rows: DataFrame) -> list[date]:
        dates = [day for (day,) in rows.select(self.date_column).distinct().collect()]
        if None in dates:
            raise BatchKeyError(f"the batch has rows without {self.date_column}")
        return sorted(dates)


def validate_unique_keys(batch_df: DataFrame, key: Sequence[str]) -> None:
    """Raise ``BatchKeyError`` with an example if the batch has a null or duplicate key."""
    is_invalid = col("_rows") > 1
    for column in key:
        is_invalid |= col(column).isNull()
    invalid_key = (
        batch_df.groupBy(*key)
        .agg(count("*").alias("_rows"))
        .filter(is_invalid)
        .drop("_rows")
        .first()
    )
    if invalid_key is not None:
        reason = "null" if None in tuple(invalid_key) else "repeated"
        raise BatchKeyError(f"the batch has a {reason} key: {invalid_key.asDict()}")


def cast_to_strings(rows: DataFrame) -> DataFrame:
    """Cast every column to string, the format used by serving tables. Doubles keep their full precision."""
    return rows.select(*(col(column).cast("string") for column in rows.columns))
