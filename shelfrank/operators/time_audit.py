"""Count invalid event timestamps across the full history, for jobs that read only the most recent weeks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from shelfrank.operators.events import (
    conform,
    log_invalid_count,
    log_invalid_timestamps,
)
from shelfrank.runtime import run_concurrently, create_local_df
from shelfrank.sources.feeds import StoredFeed, find_feed, list_files, read_feeds
from shelfrank.sources.intake import normalize_file_uri
from shelfrank.sources.schemas import Feed
from shelfrank.sources.tables import KeyedTable

AUDIT_DIR_SETTING = "spark.shelfrank.timeAudit.dir"


def log_invalid_timestamps_per_file(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> None:
    """Log the number of invalid event timestamps in each feed.

    If ``spark.shelfrank.timeAudit.dir`` is set, per-file counts are stored in that directory and only new or modified
    files are read. Otherwise the timestamp column of every file is scanned.
    """
    audit_dir = spark.conf.get(AUDIT_DIR_SETTING, None)
    if not audit_dir:
        log_invalid_timestamps(read_feeds(spark, data_dir, feeds))
        return

    def audit_feed(feed: Feed) -> None:
        stored_feed = find_feed(spark, data_dir, feed)
        files_df = list_files(spark, stored_feed.path)
        counts_table = KeyedTable(spark, f"{audit_dir}/{feed.name}", ["path"])
        pending_files_df = (
            files_df.join(counts_table.read(), files_df.columns, "left_anti")
            if counts_table.exists()
            else files_df
        )
        if not counts_table.exists() or not pending_files_df.isEmpty():
            counts_table.upsert(_count_invalid_per_file(stored_feed, pending_files_df))
        total = (
            counts_table.read()
            .join(files_df, files_df.columns)
            .agg(F.sum("unreadable"))
            .first()[0]
        )
        log_invalid_count(f"times in {feed.name}.original_timestamp", total or 0)

    run_concurrently(spark, audit_feed, feeds)


def _count_invalid_per_file(stored_feed: StoredFeed, files_df: DataFrame) -> DataFrame:
    spark = files_df.sparkSession
    files = files_df.collect()
    dates_df = conform(
        stored_feed.read(spark, [file.path for file in files]),
        stored_feed.feed,
        ["event_date"],
    )
    invalid_counts = (
        dates_df.filter(col("event_date").isNull())
        .groupBy(input_file_name())
        .count()
        .collect()
    )
    counts_by_path = {normalize_file_uri(uri): count for uri, count in invalid_counts}
    rows = [(*file, counts_by_path.get(file.path, 0)) for file in files]
    return create_local_df(spark, rows, f"{files_df.schema.toDDL()}, unreadable bigint")
