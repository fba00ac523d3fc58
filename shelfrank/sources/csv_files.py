"""Read and write RFC 4180 CSV files with a header row."""

import uuid
from collections import defaultdict
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    min_by,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from shelfrank.errors import FeedError, SettingError
from shelfrank.functions.numbers import parse_as
from shelfrank.runtime import (
    LINE_BREAKS_SETTING,
    MAX_CONCURRENT_ACTIONS,
    input_file_count,
    run_concurrently,
)
from shelfrank.sources import files
from shelfrank.sources.schemas import Feed, column_type

# By default Spark escapes quotes with a backslash and trims fields on write; both would alter payloads and brands.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# If unset, charToEscapeQuoteEscaping defaults to NUL, which the reader would then drop from quoted fields.
_READ_OPTIONS = {"enforceSchema": False, "charToEscapeQuoteEscaping": '"'}

_EXPORT_MARKER = "_EXPORT"

# Cap the file size because a multiline CSV file is not splittable and is read by a single task.
MAX_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as CSV with headers and nulls as empty fields. File names sort in row order."""
    df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=MAX_ROWS_PER_FILE
    ).csv(path)


def publish_csv(df: DataFrame, path: str) -> None:
    """Replace the CSV export directly under ``path`` with ``df``, so that readers can rely on a stable location.

    The files are written to a sibling staging directory and then swapped in. The previous export is archived under
    ``<path>.earlier``. Raises ``SettingError`` if the directory is non-empty and is not a previous export.
    """
    spark = df.sparkSession
    path = files.qualify_path(spark, path)
    if (
        existing_names := files.list_names(spark, path)
    ) and _EXPORT_MARKER not in existing_names:
        raise SettingError(f"{path} holds something other than an earlier export")
    export_id = uuid.uuid4().hex
    staging_dir = f"{path}.{export_id}.draft"
    write_csv(df, staging_dir)
    files.create_text_file_atomic(spark, f"{staging_dir}/{_EXPORT_MARKER}", export_id)
    if files.exists(spark, path):
        files.move(spark, path, f"{path}.earlier/before-{export_id}")
    files.move(spark, staging_dir, path)


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: str | None = None
) -> DataFrame:
    """Read CSV files that share the same header. Without a schema, all columns are read as strings."""
    reader = spark.read.options(
        **_CSV_OPTIONS,
        **_READ_OPTIONS,
        multiLine=spark.conf.get(LINE_BREAKS_SETTING, "true"),
    )
    return reader.csv(paths, schema)


def read_feed_csv(spark: SparkSession, path: str | list[str], feed: Feed) -> DataFrame:
    """Read a feed's CSV file or directory, matching columns by name and casting them to the declared types.

    Files may differ in column order and have extra columns. The result contains the declared columns common to all
    files. Empty fields become null, as do NaN and non-numeric values in numeric columns.
    """
    dfs = [read_csv(spark, paths) for paths in _group_files_by_header(spark, path)]
    if not dfs:
        raise FeedError(f"feed {feed.name} has no headed CSV file at {path}")
    common_columns = [
        column for column in feed.columns if all(column in df.columns for df in dfs)
    ]
    raw_df = reduce(DataFrame.unionByName, (df.select(*common_columns) for df in dfs))
    return raw_df.select(
        *(_cast_column(column).alias(column) for column in common_columns)
    )


def _group_files_by_header(
    spark: SparkSession, path: str | list[str]
) -> list[list[str]]:
    """Group files by header line, since Spark applies one header to all the files it reads together.

    Headers are read on the driver when there are few files, and on the executors otherwise.
    """
    lines = spark.read.text(path)
    if input_file_count(lines) <= MAX_CONCURRENT_ACTIONS:
        headers = run_concurrently(
            spark,
            lambda uri: (uri, files.first_line(spark, unquote(uri))),
            lines.inputFiles(),
        )
    else:
        first_blocks = lines.filter(col("_metadata.file_block_start") == 0).select(
            "_metadata.file_path",
            xxhash64("value").alias("line"),
            monotonically_increasing_id().alias("place"),
        )
        headers = (
            first_blocks.groupBy("file_path").agg(min_by("line", "place")).collect()
        )
    paths_by_header = defaultdict(list)
    for uri, header in sorted(headers):
        if header is not None:
            paths_by_header[header].append(unquote(uri))
    return list(paths_by_header.values())


def _cast_column(column: str) -> Column:
    raw = col(column)
    parsed = parse_as(col(column), column_type(column))
    if column_type(column) == "double":
        return when(
            raw.isin("Infinity", "-Infinity"), raw.try_cast("double")
        ).otherwise(parsed)
    return parsed
