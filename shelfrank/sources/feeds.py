"""Read feeds from a data directory containing ``NAME.parquet`` or ``NAME.csv``, each a file or a directory."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from shelfrank.errors import FeedError
from shelfrank.functions.numbers import parse_as
from shelfrank.runtime import run_concurrently
from shelfrank.sources import files
from shelfrank.sources.csv_files import read_feed_csv
from shelfrank.sources.schemas import Feed, Feeds, column_type

_PARQUET_MAGIC = b"PAR1"


class FeedPaths(str):
    """A data directory with path overrides in ``paths``, keyed by feed name. Any job accepts it as ``data_dir``."""

    paths: Mapping[str, str]

    def __new__(cls, data_dir: str, paths: Mapping[str, str]) -> "FeedPaths":
        instance = super().__new__(cls, data_dir)
        instance.paths = dict(paths)
        return instance


class StoredFeed(NamedTuple):
    """A feed's location (file or directory) and format (Parquet or CSV with a header)."""

    feed: Feed
    path: str
    is_parquet: bool

    def read(
        self, spark: SparkSession, file_paths: list[str] | None = None
    ) -> DataFrame:
        """Read all of the feed's files, or only ``file_paths`` if given."""
        if self.is_parquet:
            return cast_to_feed_schema(
                spark.read.parquet(*file_paths or [self.path]), self.feed
            )
        return read_feed_csv(spark, file_paths or self.path, self.feed)


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list data files without opening them, returning ``path``, ``size`` and ``modified`` columns."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.select(
        "path",
        col("length").alias("size"),
        unix_millis("modificationTime").alias("modified"),
    )


def find_feed(spark: SparkSession, data_dir: str, feed: Feed) -> StoredFeed:
    """Locate a feed. A path override may have any file name, so its format is detected from the magic bytes."""
    if isinstance(data_dir, FeedPaths) and (path := data_dir.paths.get(feed.name)):
        first_file = (
            list_files(spark, path).first() if files.exists(spark, path) else None
        )
        if first_file is None:
            raise FeedError(f"feed {feed.name} has no file at {path}")
        return StoredFeed(
            feed, path, files.has_magic_bytes(spark, first_file.path, _PARQUET_MAGIC)
        )
    for suffix in ("parquet", "csv"):
        if files.exists(spark, path := f"{data_dir}/{feed.name}.{suffix}"):
            return StoredFeed(feed, path, suffix == "parquet")
    raise FeedError(f"{data_dir} holds neither {feed.name}.parquet nor {feed.name}.csv")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the declared columns present in a feed, matched by name and cast to their declared types.

    Required columns are validated by each operator, so an export with missing columns still works for jobs that
    don't need them.
    """
    return find_feed(spark, data_dir, feed).read(spark)


def read_feeds(spark: SparkSession, data_dir: str, feeds: Sequence[Feed]) -> Feeds:
    """Read several feeds from one data directory, listing their files concurrently."""
    dfs = run_concurrently(spark, lambda feed: read_feed(spark, data_dir, feed), feeds)
    return dict(zip(feeds, dfs, strict=True))


def cast_to_feed_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Select the feed's columns present in ``df``, such as a catalog table, and cast them to their declared types."""
    source_types = dict(df.dtypes)
    present_columns = [column for column in feed.columns if column in source_types]
    cast_exprs = {
        column: parse_as(col(column).cast("string"), column_type(column)).alias(column)
        for column in present_columns
        if source_types[column] != column_type(column)
    }
    return df.select(*(cast_exprs.get(column, column) for column in present_columns))
