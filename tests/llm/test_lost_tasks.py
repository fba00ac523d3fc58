"""Task retry tests for jobs that write their own files or assign row IDs. Each Python task fails its first attempt."""

import uuid
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from shelfrank.llm import jobs
from shelfrank.llm.warc import source
from shelfrank.session import build_session
from tests.llm.corpora import sort_rows, make_clean_rows, write_corpus

JOBS = [jobs.page_archive, jobs.compressed_token_shards, jobs.sequence_packing]


def results_despite_failures(data_dir, failure_dir):
    """Run the jobs with injected task failures. Needs a separate process because the shared test session never retries tasks."""
    original_map_in_arrow = DataFrame.mapInArrow

    def fail_first_attempt(task_type):
        if TaskContext.get().attemptNumber() == 0:
            Path(failure_dir, f"{uuid.uuid4().hex}.{task_type}").touch()
            raise ConnectionError(
                "a made-up loss, after the task has done all its work"
            )

    def failing_map_in_arrow(df, transform, schema):
        def transform_then_fail(batches):
            yield from transform(batches)
            fail_first_attempt("map")

        return original_map_in_arrow(df, transform_then_fail, schema)

    class FailingWriter(source.WarcWriter):
        def write(self, iterator):
            commit_message = super().write(iterator)
            fail_first_attempt("write")
            return commit_message

    class FailingSource(source.WarcDataSource):
        def writer(self, schema, overwrite):
            return FailingWriter(self.options)

    with build_session("local[2,2]", {"spark.sql.shuffle.partitions": "2"}) as spark:
        spark.sparkContext.setLogLevel("OFF")
        spark.dataSource.register(FailingSource)
        with patch.object(DataFrame, "mapInArrow", failing_map_in_arrow), patch.object(
            type(spark.dataSource), "register"
        ):
            return [sort_rows(job(spark, data_dir).collect()) for job in JOBS]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, tmp_path, tmp_path_factory):
    pages = [
        (i, f"https://example.org/{i}", "<p>" * (200 + i % 3 * 100)) for i in range(30)
    ]
    data_dir = write_corpus(tmp_path, documents=make_clean_rows(), pages=pages)
    failure_dir = tmp_path_factory.mktemp("lost")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        future = pool.submit(results_despite_failures, data_dir, failure_dir)
        expected = [sort_rows(job(spark, data_dir).collect()) for job in JOBS]
        assert future.result() == expected
    assert {marker_file.suffix for marker_file in failure_dir.iterdir()} == {
        ".map",
        ".write",
    }
