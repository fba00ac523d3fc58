"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Stage outputs are
materialized as Parquet, so losing an executor only recomputes part of a single stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, length, struct, when, xxhash64

from shelfrank.cli import main
from shelfrank.llm.decontamination import drop_contaminated
from shelfrank.llm.jobs import packed_pieces, read_table
from shelfrank.llm.language_id import LanguageIdentifier
from shelfrank.llm.line_dedup import drop_common_lines
from shelfrank.llm.simhash import drop_near_duplicates
from shelfrank.runtime import materialize
from shelfrank.sources.feeds import list_files
from shelfrank.sources.files import short_hash
from shelfrank.sources.outputs import OutputStores


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's ``lang`` labels.

    Drops texts that are null, empty, contain no letters, or have no likely language. If no row has a ``lang`` label,
    there are no known languages and every document is dropped.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents. All rows are kept, even if their text becomes empty."""
    cleaned_df = drop_common_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(
        col("original.n_chars")
    )
    updates = {"text": col("text"), "n_chars": n_chars}
    return cleaned_df.select(
        *(updates.get(name, col("original")[name]).alias(name) for name in docs.columns)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact and near duplicates. All texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents that hold no passage of a benchmark item. An empty benchmark keeps all."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents, returning one row per piece with its token ids and position in a sequence."""
    return packed_pieces(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory.

    If ``output_dir`` is set, each stage is checkpointed there, and a rerun on the same input files resumes after the
    last completed stage. Changing any ``documents`` or ``benchmark`` file reruns all stages.
    """
    docs = read_table(spark, sf_dir, "documents")
    outputs = output_dir and OutputStores(
        spark, f"{output_dir}/{_input_fingerprint(spark, sf_dir)}"
    )
    for name, stage in STAGES:
        if outputs:
            checkpoint = outputs.snapshot(name)
            if not checkpoint.exists():
                checkpoint.replace(stage(spark, docs, sf_dir))
            docs = checkpoint.read()
        else:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    files_df = list_files(spark, f"{sf_dir}/documents.parquet").union(
        list_files(spark, f"{sf_dir}/benchmark.parquet")
    )
    return short_hash(
        tuple(files_df.agg(count("*"), bit_xor(xxhash64(*files_df.columns))).first())
    )


if __name__ == "__main__":
    main(jobs={"run": run})
