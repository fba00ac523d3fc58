"""File-based streaming sources for the feeds."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfrank.errors import FeedError, SettingError
from shelfrank.runtime import input_file_count, run_concurrently
from shelfrank.sources import files
from shelfrank.sources.feeds import StoredFeed, find_feed
from shelfrank.sources.intake import IngestionLog, by_version
from shelfrank.sources.outputs import OutputStores
from shelfrank.sources.schemas import Feed, Feeds

MAX_FILES_PER_BATCH = 10_000

# By default, Spark ignores files modified over a week before the newest file, which could drop late-arriving copies.
_NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def read_feed_stream(
    spark: SparkSession, source_dir: str, feed: Feed, files_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files under ``source_dir`` using the feed's declared schema."""
    reader = spark.readStream.schema(feed.schema).options(
        **_NO_FILE_AGE_LIMIT, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(source_dir, recursiveFileLookup=True)


def stream_file_paths(
    spark: SparkSession, source_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the ``path`` of each existing and new file under ``source_dir`` without opening the files."""
    reader = spark.readStream.format("binaryFile").options(
        **_NO_FILE_AGE_LIMIT, maxFilesPerTrigger=files_per_batch
    )
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.load(source_dir, schema=schema, recursiveFileLookup=True).select(
        "path"
    )


def stream_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[Feed],
    outputs: OutputStores,
    num_batches: int,
) -> Feeds:
    """Open each feed in ``data_dir`` as a stream that reads the existing data in about ``num_batches`` micro-batches.

    A Parquet directory is read in place. CSV files (whose headers may differ) and single files (which can't be split
    across batches) are first staged to a Parquet directory, each file once. Either way, later runs pick up new files.
    """
    if num_batches < 1:
        raise SettingError(f"a stream needs one batch or more, not {num_batches}")

    def open_stream(feed: Feed) -> DataFrame:
        stored_feed = find_feed(spark, data_dir, feed)
        if stored_feed.is_parquet and files.is_directory(spark, stored_feed.path):
            source_dir = stored_feed.path
            file_count = input_file_count(feed.require(stored_feed.read(spark)))
        else:
            source_dir = outputs.path(f"staged/{feed.name}")
            file_count = _stage_new_files(
                IngestionLog(spark, outputs.path(f"intake/{feed.name}")),
                stored_feed,
                source_dir,
                num_batches,
            )
        files_per_batch = min(
            max(1, math.ceil(file_count / num_batches)), MAX_FILES_PER_BATCH
        )
        return read_feed_stream(spark, source_dir, feed, files_per_batch)

    return dict(zip(feeds, run_concurrently(spark, open_stream, feeds), strict=True))


def _stage_new_files(
    ingestion_log: IngestionLog,
    stored_feed: StoredFeed,
    staging_dir: str,
    min_files: int,
) -> int:
    """Stage each load of new files in its own subdirectory and return the file count of the latest staged load."""
    spark, load_dir = ingestion_log.spark, None
    for load_number, manifest in enumerate(
        ingestion_log.admit([stored_feed], by_version), start=1
    ):
        if not files.exists(spark, load_dir := f"{staging_dir}/lot-{load_number}"):
            df = stored_feed.feed.require(
                stored_feed.read(spark, manifest[stored_feed.feed.name])
            )
            if input_file_count(df) < min_files:
                df = df.repartition(max(df.rdd.getNumPartitions(), min_files))
            files.create_directory_atomic(spark, load_dir, df.write.parquet)
    if load_dir is None:
        raise FeedError(
            f"feed {stored_feed.feed.name} has no file at {stored_feed.path}"
        )
    return input_file_count(
        spark.read.schema(stored_feed.feed.schema).parquet(load_dir)
    )
