"""Running numpy and Arrow code in tasks, on batches whose size in bytes is bounded."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from shelfrank.runtime import ship_package

BATCH_BYTES = 4 << 20

Batches = Iterable[pa.RecordBatch]

_BYTES_PER_ROW = 32


def map_batches(
    rows: DataFrame, transform: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """``mapInArrow`` for a function of this library. An idle worker doesn't hold on to the memory it used."""
    ship_package(rows.sparkSession)

    def run(batches: Batches) -> Batches:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def release_memory() -> None:
    """Hand freed memory back to the system. Arrow's pool keeps it, and so does the C heap, where numpy's arrays lie."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def compute_text_column(
    documents: DataFrame, compute: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """The column that ``compute`` derives from ``text``. It is given a few megabytes at a time, and no nulls."""
    ship_package(documents.sparkSession)

    @arrow_udf(result_type)
    def of_text(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        return pa.concat_arrays(
            [
                compute(texts[part])
                for part in slice_by_size(byte_lengths(texts), BATCH_BYTES)
            ]
        )

    return of_text("text")


def add_text_columns(
    documents: DataFrame, compute: Callable[[pa.Array], dict], fields: dict[str, str]
) -> DataFrame:
    """Add the columns that ``compute`` derives from ``text`` in one call. ``fields`` gives their names and types."""

    def as_struct(texts: pa.Array) -> pa.Array:
        values = compute(texts)
        return pa.StructArray.from_arrays(
            [values[name] for name in fields], list(fields)
        )

    result = compute_text_column(
        documents,
        as_struct,
        ", ".join(f"{name} {kind}" for name, kind in fields.items()),
    )
    return documents.withColumns({name: result[name] for name in fields})


def unique_column_name(frame: DataFrame, name: str) -> str:
    """A name for a working column that ``frame`` doesn't have."""
    taken = {column.lower() for column in frame.columns}
    while name in taken:
        name += "_"
    return name


def rebatch_by_text_size(
    batches: Batches, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of up to ``max_bytes`` of ``text``, or of one longer row. Null texts become empty."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        batch = batch.set_column(
            batch.schema.get_field_index("text"), "text", batch["text"].fill_null("")
        )
        room = max_bytes - sum(_estimate_row_bytes(waiting).sum() for waiting in rest)
        fitting = int(
            np.searchsorted(_estimate_row_bytes(batch).cumsum(), room, "right")
        )
        rest, batch = [*rest, batch[:fitting]] if fitting else rest, batch[fitting:]
        for part in slice_by_size(_estimate_row_bytes(batch), max_bytes):
            if rest:
                yield pa.concat_batches(rest)
            rest = [batch[part]]
    if rest:
        yield pa.concat_batches(rest)


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    return byte_lengths(batch["text"]) + _BYTES_PER_ROW


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text in UTF-8."""
    return pc.binary_length(texts).to_numpy()


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into runs whose sizes sum to at most ``limit``. A larger row is a run of its own."""
    bounds, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, followed by the end of the last."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All of ``start, start + 1, ... start + size - 1`` for each start and size, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """For runs of these sizes laid end to end, the number of the run that each element lies in."""
    return np.repeat(np.arange(len(sizes)), sizes)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different integers among ``values``, ascending. Sorting beats the hash table of ``np.unique`` here."""
    ordered = np.sort(values)
    return ordered[find_run_starts(ordered)]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """``values`` cut into one list between each two ``bounds``."""
    return pa.ListArray.from_arrays(np.asarray(bounds, np.int32), values)


def serialize_batch(batch: pa.RecordBatch) -> bytes:
    """Rows as one compressed cell, in which they cross a shuffle together."""
    cell = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(cell, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return cell.getvalue().to_pybytes()


def deserialize_batch(cell: pa.BinaryScalar) -> pa.RecordBatch:
    """The reverse of :func:`packed`."""
    return pa.ipc.open_stream(
        cell.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def first_id_of_task() -> int:
    """The first of 2**32 ids that belong to the running task's partition, the same in every attempt."""
    return TaskContext.get().partitionId() << 32
