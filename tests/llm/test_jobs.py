import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfrank.errors import SettingError
from shelfrank.llm import jobs
from tests.helpers import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm.corpora import (
    make_corpus_df,
    make_edge_case_rows,
    make_clean_rows,
    generate_text,
    write_corpus,
)

PER_DOCUMENT_JOBS = [
    jobs.toxicity_scores,
    jobs.benchmark_contamination,
    jobs.document_languages,
    jobs.simhash_groups,
    jobs.quality_verdicts,
    jobs.common_line_removal,
    jobs.language_model_scores,
    jobs.compressed_token_shards,
]
JOBS_WITH_SQL = [
    jobs.page_archive,
    jobs.benchmark_contamination,
    jobs.common_line_removal,
]
MODEL_TRAINING_JOBS = [
    jobs.toxicity_scores,
    jobs.document_languages,
    jobs.quality_verdicts,
    jobs.language_model_scores,
]
LEAKED_BENCHMARK_TEXT = generate_text("benchmark item", 25)
FOOTER = "All rights reserved"


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    documents = (
        make_clean_rows()
        + make_edge_case_rows()
        + [
            (
                200,
                f"{generate_text(200)} {LEAKED_BENCHMARK_TEXT} {generate_text(201)}",
                "north",
            )
        ]
    )
    documents += [
        (300 + i, f"{generate_text(300 + i)}\n {FOOTER.upper()}", "north")
        for i in range(12)
    ]
    pages = [
        (doc_id, f"https://example.org/{doc_id}", text)
        for doc_id, text, _ in make_edge_case_rows()
    ]
    pages += [
        (doc_id, None, "é" * size)
        for doc_id, size in enumerate([499, 499, 500, 500, 500])
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=documents,
        labels=[(n, n % 2, n % 3 % 2) for n in range(40)]
        + [(9000, 1, 1), (41, None), (None, 1, 1)],
        benchmark=[
            (10, LEAKED_BENCHMARK_TEXT),
            (9, LEAKED_BENCHMARK_TEXT),
            (9, "two words"),
            (3, None),
            (4, "..."),
            (None, "again again"),
        ],
        pages=pages,
    )


@pytest.fixture(scope="module")
def no_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus"])
@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), job.__name__, data_dir)


@pytest.mark.parametrize(
    "job", [job for job in PER_DOCUMENT_JOBS if job not in JOBS_WITH_SQL]
)
def test_job_returns_one_row_per_document_without_unexpected_nulls(
    spark, odd_corpus, job
):
    result = job(spark, odd_corpus).toArrow()
    expected = jobs.read_table(spark, odd_corpus, "documents").toArrow()
    assert result["doc_id"].sort().to_pylist() == expected["doc_id"].sort().to_pylist()
    assert {name for name in result.column_names if result[name].null_count} <= {
        "doc_id",
        "component_id",
    }


@pytest.mark.parametrize(
    "job",
    [*PER_DOCUMENT_JOBS, jobs.page_archive, jobs.sequence_packing, corpus_pipeline.run],
)
def test_empty_input_returns_no_rows(spark, no_corpus, job):
    assert job(spark, no_corpus).collect() == []


@pytest.mark.parametrize("job", MODEL_TRAINING_JOBS)
def test_saved_model_matches_fitted_model_on_unlabelled_corpus(
    spark, odd_corpus, tmp_path, job
):
    model_dir = str(tmp_path / "model")
    job(spark, odd_corpus, model_dir=model_dir)
    unlabelled_dir = write_corpus(
        tmp_path, documents=[row[:2] for row in make_clean_rows(9)]
    )
    expected = collect_rows(job(spark, odd_corpus).filter("doc_id BETWEEN 0 AND 8"))
    assert_same_rows(
        collect_rows(job(spark, unlabelled_dir, model_dir=model_dir)), expected
    )
    with pytest.raises(SettingError, match="no model"):
        job(spark, unlabelled_dir, model_dir=unlabelled_dir)


def test_pipeline_resumes_after_interruption_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def filter_even_ids(spark, docs, sf_dir):
        started_stages.append("even")
        return docs.filter("doc_id % 2 = 0")

    def fail_on_first_call(spark, docs, sf_dir):
        started_stages.append("ids")
        if started_stages.count("ids") == 1:
            raise InterruptedError
        return docs.select("doc_id")

    def run_pipeline():
        return sorted(
            collect_rows(
                corpus_pipeline.run(
                    spark, str(tmp_path), output_dir=str(tmp_path / "stages")
                )
            )
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("even", filter_even_ids), ("ids", fail_on_first_call)],
    )
    write_corpus(tmp_path, documents=make_clean_rows(3))
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert (run_pipeline(), started_stages) == ([(0,), (2,)], ["even", "ids", "ids"])
    write_corpus(tmp_path, documents=make_clean_rows(5))
    assert (run_pipeline(), started_stages[3:]) == ([(0,), (2,), (4,)], ["even", "ids"])


def test_each_stage_removes_only_expected_rows(spark, odd_corpus):
    long_text = generate_text("original", 2000)
    injected_rows = [(500, long_text), (501, long_text), (502, f"{long_text} vinga")]
    injected_rows += [(503, "12 34"), (504, None), (505, "日本語")]
    injected_rows += [
        (506, f"{generate_text(506)} {LEAKED_BENCHMARK_TEXT}"),
        (507, generate_text(507)),
        (507, generate_text(507)),
        (None, generate_text("no id")),
    ]
    injected_rows += [
        (600 + i, f"{generate_text(600 + i)}\n{FOOTER}", None, 0) for i in range(10)
    ]
    docs = make_corpus_df(spark, make_clean_rows() + injected_rows)
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = spark.createDataFrame(stage(spark, docs, odd_corpus).toArrow())
        assert output_df.dtypes == docs.dtypes
        removed_ids[name] = sorted(
            row.doc_id
            for row in docs.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        )
        docs = output_df
    assert list(removed_ids.values()) == [[503, 504, 505], [], [501, 502, 507], [506]]
    cleaned_row = docs.filter("doc_id = 600").first()
    assert (cleaned_row.text, cleaned_row.n_chars) == (
        generate_text(600),
        len(generate_text(600)),
    )
    assert cleaned_row.score == cleaned_row.n_lines == "extra"

    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs, odd_corpus)
    fully_packed_df = (
        pieces_df.groupBy("doc_id", "doc_tokens")
        .agg(F.sum("length").alias("packed"))
        .filter("packed = doc_tokens")
    )
    assert fully_packed_df.count() == docs.count()
