"""The ``warc`` Spark data source, with one row per WARC record.

The reader plans partitions of similar size. Small files are combined, and large files with one gzip member per record
are split into byte ranges. Each task reads from the first record in its range up to the first record after it. Its
last member must end exactly there, so a bad split is reported as corruption. Any other file is read by a single task.

Predicates on header columns are pushed down to the scan, which parses a record's headers first and skips the payload
if they don't match. Paths are opened through PyArrow filesystems.
"""

import heapq
import logging
import math
import operator
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.errors import SettingError
from shelfrank.llm.batches import BATCH_BYTES, Batches
from shelfrank.llm.warc.records import (
    ArchiveError,
    RecordReader,
    encode_record,
    find_first_record,
    encode_gzip_member,
    split_http,
)
from shelfrank.runtime import ship_package
from shelfrank.sources.files import qualify_path

log = logging.getLogger(__name__)

# Standard WARC headers that are exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

_HEADER_FIELDS = [
    *((column, pa.string()) for column in HEADER_COLUMNS),
    ("content_length", pa.int64()),
    ("headers", pa.map_(pa.string(), pa.string())),
    ("file", pa.string()),
]
_BLOCK_FIELDS = [("http_head", pa.string()), ("payload", pa.binary())]
_FILTERABLE_COLUMNS = {(column,) for column in (*HEADER_COLUMNS, "content_length")}

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, choices: value in choices
    or (None if None in choices else False),
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}

_TARGET_FILE_BYTES = 128 << 20
_MIN_RANGE_BYTES = 4 << 20
_BYTES_PER_HEAD = 1 << 10


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    *,
    payloads: bool = True,
    skip_damaged: bool = False,
) -> DataFrame:
    """Read records matching ``where`` from one archive, or all ``.warc`` and ``.warc.gz`` files under a directory.

    ``headers`` holds all WARC headers, keyed by lowercase name. The content block of an HTTP record is split into
    ``http_head`` and ``payload``; any other block becomes the payload. If ``payloads`` is false, no blocks are decoded.
    Corrupt data fails the job. With ``skip_damaged``, it is logged and reading resumes at the next run of valid gzip
    members; in an uncompressed file, the rest of the file is skipped.

    Only ``where`` is pushed down. Spark 4.1 reuses the predicates last pushed to a Python data source for all queries
    on the same DataFrame, so pushing down filters added later would silently drop rows from other queries.
    """
    _register_data_source(spark)
    options = {"payloads": payloads, "skipDamaged": skip_damaged}
    options["minPartitions"] = spark.sparkContext.defaultParallelism
    records_df = (
        spark.read.format(WarcDataSource.name())
        .options(**options)
        .load(qualify_path(spark, path))
    )
    # Pushdown barrier: Spark won't push later predicates past a filter that it considers nondeterministic.
    return records_df.where(where).where(spark_partition_id() >= 0)


def write_warc(
    df: DataFrame,
    folder: str,
    *,
    gzip_level: int = 1,
    file_bytes: int = _TARGET_FILE_BYTES,
) -> None:
    """Append rows with the :func:`read_warc` schema to ``folder``, in files of about ``file_bytes``.

    Headers are omitted for missing columns and null values. A ``gzip_level`` of 0 disables compression. Files are
    staged and renamed only after all tasks succeed, so failed or retried tasks leave no output visible to readers.
    """
    spark = df.sparkSession
    _register_data_source(spark)
    writer = df.write.format(WarcDataSource.name()).options(
        gzipLevel=gzip_level, fileBytes=file_bytes
    )
    writer.mode("append").save(qualify_path(spark, folder))


def _register_data_source(spark: SparkSession) -> None:
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


class WarcDataSource(api.DataSource):
    """Spark data source for reading and writing WARC files."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        include_blocks = self.options.get("payloads", "true").lower() == "true"
        return from_arrow_schema(
            pa.schema(_HEADER_FIELDS + (_BLOCK_FIELDS if include_blocks else []))
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise SettingError(
                "archives are never overwritten; append, or name a new folder"
            )
        return WarcWriter(self.options)


class _ByteRange(NamedTuple):
    path: str
    start: int
    stop: int

    @property
    def size(self) -> int:
        return self.stop - self.start


class WarcReader(api.DataSourceReader):
    """Scans archives for records that match the pushed-down predicates."""

    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self.path = options["path"]
        self.partition_bytes = int(options.get("maxPartitionBytes", _TARGET_FILE_BYTES))
        self.min_partitions = int(options.get("minPartitions", 1))
        self.skip_damaged = options.get("skipDamaged", "false").lower() == "true"
        self.schema = to_arrow_schema(schema)
        self.predicates: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> list[api.Filter]:
        self.predicates = [
            predicate for predicate in filters if _is_supported(predicate)
        ]
        return [predicate for predicate in filters if not _is_supported(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        """Balance partitions by assigning each byte range, largest first, to the currently smallest partition."""
        files = _list_archive_files(self.path)
        total_bytes = sum(file.size for file in files)
        target_partitions = max(
            1, self.min_partitions, math.ceil(total_bytes / self.partition_bytes)
        )
        range_bytes = min(
            self.partition_bytes,
            max(_MIN_RANGE_BYTES, total_bytes // target_partitions),
        )
        byte_ranges = [
            byte_range
            for file in files
            for byte_range in _split_into_ranges(file, range_bytes)
        ]
        heap = [
            (0, partition_id, [])
            for partition_id in range(max(1, min(target_partitions, len(byte_ranges))))
        ]
        for byte_range in sorted(byte_ranges, key=lambda r: (-r.size, r)):
            size, partition_id, assigned_ranges = heap[0]
            assigned_ranges.append(byte_range)
            heapq.heapreplace(
                heap, (size + byte_range.size, partition_id, assigned_ranges)
            )
        return [api.InputPartition(assigned_ranges) for _, _, assigned_ranges in heap]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in chain.from_iterable(map(self._scan, partition.value)):
            rows.append(row)
            buffered_bytes += _BYTES_PER_HEAD + len(row.get("payload", b""))
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _scan(self, byte_range: _ByteRange) -> Iterator[dict]:
        with _resolve_filesystem(self.path)[0].open_input_file(byte_range.path) as file:
            start = find_first_record(file, byte_range.start, byte_range.stop)
            stop = (
                find_first_record(file, byte_range.stop, file.size())
                if start < byte_range.stop
                else start
            )
            while start < stop:
                reader = RecordReader(file, start, stop)
                try:
                    yield from self._wanted_records(reader, byte_range.path)
                    return
                except ArchiveError as error:
                    if not self.skip_damaged:
                        raise ArchiveError(f"{byte_range.path}: {error}") from error
                    start = find_first_record(file, reader.member_start + 1, stop)
                    log.warning(
                        "skipping to byte %d of %s: %s", start, byte_range.path, error
                    )

    def _wanted_records(self, reader: RecordReader, path: str) -> Iterator[dict]:
        include_blocks = any(name in self.schema.names for name, _ in _BLOCK_FIELDS)
        for headers in reader:
            row = {
                column: headers.get(name.lower())
                for column, name in HEADER_COLUMNS.items()
            }
            row.update(
                content_length=int(headers["content-length"]),
                headers=headers,
                file=path,
            )
            if not all(
                _evaluate_predicate(predicate, row) for predicate in self.predicates
            ):
                continue
            if include_blocks:
                is_http = (
                    (row["content_type"] or "").lower().startswith("application/http")
                )
                row["http_head"], row["payload"] = (
                    split_http(reader.block()) if is_http else (None, reader.block())
                )
            yield row


@dataclass
class _StagedFiles(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes each task's records to hidden staging files, and renames those from successful attempts on commit."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.gzip_level = int(options.get("gzipLevel", 1))
        self.file_bytes = int(options.get("fileBytes", _TARGET_FILE_BYTES))

    def write(self, iterator: Batches) -> _StagedFiles:
        file_system, folder = _resolve_filesystem(self.path)
        file_system.create_dir(folder)
        records = (
            self._stored_form(row) for batch in iterator for row in batch.to_pylist()
        )
        suffix = ".warc.gz" if self.gzip_level else ".warc"
        file_names = []
        for first_record in records:
            file_names.append(
                f"part-{TaskContext.get().partitionId():05}-{len(file_names):03}-{uuid.uuid4().hex}{suffix}"
            )
            with file_system.open_output_stream(
                _staging_path(folder, file_names[-1]), None, BATCH_BYTES
            ) as file:
                bytes_written = file.write(first_record)
                while bytes_written < self.file_bytes and (
                    record := next(records, None)
                ):
                    bytes_written += file.write(record)
        return _StagedFiles(file_names)

    def commit(self, messages: list[_StagedFiles]) -> None:
        file_system, folder = _resolve_filesystem(self.path)
        file_system.create_dir(folder)
        for name in chain.from_iterable(message.names for message in messages):
            file_system.move(_staging_path(folder, name), f"{folder}/{name}")

    def abort(self, messages: list[_StagedFiles | None]) -> None:
        file_system, folder = _resolve_filesystem(self.path)
        for name in chain.from_iterable(
            message.names for message in messages if message
        ):
            file_system.delete_file(_staging_path(folder, name))

    def _stored_form(self, row: dict) -> bytes:
        headers = [
            (name, row[column])
            for column, name in HEADER_COLUMNS.items()
            if row.get(column) is not None
        ]
        reserved_names = {"content-length", *(name.lower() for name, _ in headers)}
        headers += [
            header
            for header in row.get("headers") or ()
            if header[0].lower() not in reserved_names and header[1] is not None
        ]
        http_head = (
            b""
            if row.get("http_head") is None
            else f"{row['http_head']}\r\n\r\n".encode()
        )
        record = encode_record(headers, http_head + (row.get("payload") or b""))
        return (
            encode_gzip_member(record, self.gzip_level) if self.gzip_level else record
        )


def _staging_path(folder: str, name: str) -> str:
    return f"{folder}/.{name}.draft"


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    # Hadoop doesn't escape spaces or percent signs in local paths, so they can't be parsed as URIs.
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _list_archive_files(path: str) -> list[fs.FileInfo]:
    file_system, root = _resolve_filesystem(path)
    if (root_info := file_system.get_file_info(root)).is_file:
        return [root_info]
    entries = file_system.get_file_info(fs.FileSelector(root, recursive=True))
    return [
        file
        for file in entries
        if file.is_file and file.base_name.endswith((".warc", ".warc.gz"))
    ]


def _split_into_ranges(file: fs.FileInfo, range_bytes: int) -> list[_ByteRange]:
    num_ranges = (
        max(1, round(file.size / range_bytes)) if file.base_name.endswith(".gz") else 1
    )
    offsets = (file.size * index // num_ranges for index in range(num_ranges + 1))
    return [_ByteRange(file.path, start, stop) for start, stop in pairwise(offsets)]


def _is_supported(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_supported(predicate.child)
    return (
        isinstance(predicate, (api.IsNull, api.IsNotNull, *_COMPARISONS))
        and predicate.attribute in _FILTERABLE_COLUMNS
    )


def _evaluate_predicate(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where a comparison with null returns ``None``."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_predicate(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
