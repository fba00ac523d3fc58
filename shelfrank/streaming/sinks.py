"""Streaming sinks that process all available input and then stop."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from shelfrank.sources.tables import KeyedTable


def apply_changes(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
) -> None:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its batch number.

    After a restart, the last batch may be replayed with the same rows.
    """
    _run_available_now(
        stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint_dir,
    )


def upsert_changes(
    totals_df: DataFrame, table: KeyedTable, checkpoint_dir: str
) -> None:
    """Upsert a streaming aggregate into ``table``. The rows are running totals, so replaying a batch is idempotent."""
    apply_changes(totals_df, lambda batch_df, _: table.upsert(batch_df), checkpoint_dir)


def append_rows(stream_df: DataFrame, output_dir: str, checkpoint_dir: str) -> None:
    """Append a stream to a Parquet directory. Spark's file sink log prevents duplicate or partial batches."""
    _run_available_now(
        stream_df.writeStream.format("parquet").option("path", output_dir),
        checkpoint_dir,
    )


def _run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
