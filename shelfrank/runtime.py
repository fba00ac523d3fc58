"""Cluster runtime helpers: shared scratch space, materialized intermediate results and concurrent actions."""

import io
import tempfile
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar
from urllib.parse import unquote
from zipfile import ZipFile

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.errors import SettingError
from shelfrank.sources.files import (
    create_file_atomic,
    get_fs_and_path,
    qualify_path,
    get_size_bytes,
)

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16

# Set to false for CSV exports with no multiline fields, so that Spark can split a large file across tasks.
LINE_BREAKS_SETTING = "spark.shelfrank.csv.lineBreaksInCells"

_ROW_GROUP_BYTES = 128 << 20
_MIN_TASK_BYTES = 128 << 10
_PACKAGE_DIR = Path(__file__).parent

Item = TypeVar("Item")
Result = TypeVar("Result")

_materialized_tables_by_app: dict[str, list[str]] = defaultdict(list)
_apps_with_package: set[str] = set()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Falls back to a temporary directory in local mode only."""
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not is_local(spark):
        raise SettingError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfrank-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_dir = f"shelfrank-{spark.sparkContext.applicationId}"
    return f"{get_shared_dir(spark).rstrip('/')}/{app_dir}/{prefix}-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. No-op if it was already shipped or submitted as an archive."""
    sc = spark.sparkContext
    if sc.applicationId in _apps_with_package or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    path = f"{new_scratch_path(spark, 'code')}.zip"
    create_file_atomic(spark, path, zip_buffer.getvalue())
    sc.addPyFile(qualify_path(spark, path))
    _apps_with_package.add(sc.applicationId)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back, so that the result survives executor loss.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the planner size statistics.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.mode("errorifexists").parquet(path)
    _materialized_tables_by_app[df.sparkSession.sparkContext.applicationId].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_bucketed(df: DataFrame, key: str, min_buckets: int) -> DataFrame:
    """Like :func:`materialize`, but bucket the table by ``key`` so that grouping by it avoids a shuffle.

    Each task writes one file per bucket it has rows for, so use this only when each task produces few distinct keys.
    """
    spark = df.sparkSession
    table_name = f"shelfrank_{uuid.uuid4().hex}"
    path = new_scratch_path(spark, "table")
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        max(min_buckets, shuffle_partitions),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", "errorifexists", path=qualify_path(spark, path)
    )
    _materialized_tables_by_app[spark.sparkContext.applicationId].append(path)
    # Bucketing metadata comes only from the catalog. Once the plan is resolved, the external table can be dropped
    # without deleting its files.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def drop_materialized(df: DataFrame) -> None:
    """Delete the input tables of ``df`` that :func:`materialize` created in this application. Other inputs are kept."""
    spark = df.sparkSession
    table_paths = _materialized_tables_by_app[spark.sparkContext.applicationId]
    input_dirs = {file.split("/")[-2] for file in df.inputFiles()}
    for path in [path for path in table_paths if path.rpartition("/")[2] in input_dirs]:
        table_paths.remove(path)
        fs, hadoop_path = get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def remove_intermediate_tables(spark: SparkSession) -> None:
    """Delete all tables that :func:`materialize` created in this application. Call once no result depends on them."""
    for path in _materialized_tables_by_app.pop(spark.sparkContext.applicationId, []):
        fs, hadoop_path = get_fs_and_path(spark, path)
        fs.delete(hadoop_path, True)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike :func:`materialize`, this preserves partitioning and row order within partitions."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def input_file_count(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching each file name from the JVM."""
    return len(df._jdf.inputFiles())


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition ``df`` before expensive per-row work if its scan would leave most cores idle.

    Assumes one task per 128 MB of a splittable file, since Parquet row groups rarely allow smaller splits.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * input_file_count(df) > num_cores:
        return df
    file_sizes = {uri: get_size_bytes(spark, unquote(uri)) for uri in df.inputFiles()}
    splittable_suffixes = (
        (".parquet", ".csv")
        if spark.conf.get(LINE_BREAKS_SETTING, None) == "false"
        else ".parquet"
    )
    scan_tasks = sum(
        max(1, size // _ROW_GROUP_BYTES * uri.endswith(splittable_suffixes))
        for uri, size in file_sizes.items()
    )
    target_partitions = min(num_cores, sum(file_sizes.values()) // _MIN_TASK_BYTES)
    return (
        df.repartition(target_partitions)
        if 0 < 2 * scan_tasks <= target_partitions
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame backed by a local relation, so that reading it needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool so that its Spark jobs overlap. Results are in input order."""
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
