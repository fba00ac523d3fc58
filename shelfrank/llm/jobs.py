"""Jobs that run the corpus operators on a data directory and return results small enough to audit.

The directory holds Parquet tables: ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). Texts and token ids are reported as digests.

Jobs that train a model accept a ``model_dir``. If the path does not exist, the fitted model is saved there. Otherwise
the job loads the saved model, skips training and needs no labels.
"""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from shelfrank.llm.decontamination import find_contamination
from shelfrank.llm.inverted_index import PositionalIndex
from shelfrank.llm.language_id import LanguageIdentifier
from shelfrank.llm.language_model import LanguageModel
from shelfrank.llm.line_dedup import drop_common_lines
from shelfrank.llm.packing import pack_documents, explode_pieces
from shelfrank.llm.quality import COUNT_COLUMNS, QualityModel
from shelfrank.llm.sampling import in_fold
from shelfrank.llm.simhash import near_duplicate_groups
from shelfrank.llm.token_shards import TokenStore
from shelfrank.llm.tokenizing import TextEncoder
from shelfrank.llm.toxicity import ToxicityClassifier
from shelfrank.llm.warc.pages import archive_pages, read_archived_pages
from shelfrank.runtime import new_scratch_path, repartition_small_scan
from shelfrank.sources.files import create_directory_atomic, exists, qualify_path

Model = TypeVar(
    "Model", ToxicityClassifier, LanguageIdentifier, QualityModel, LanguageModel
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def page_archive(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record without its payload."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir).drop("payload")


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels from training."""
    documents = _read_documents(spark, data_dir)
    is_held_out = in_fold(0, 5)

    def fit_model() -> ToxicityClassifier:
        return ToxicityClassifier.fit(
            documents, read_table(spark, data_dir, "labels").filter(~is_held_out)
        )

    classifier = _load_or_fit(spark, model_dir, ToxicityClassifier, fit_model)
    return classifier.score(documents).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that lie in a ten-word passage of a benchmark item, and the items concerned."""
    index = PositionalIndex.build(_read_documents(spark, data_dir))
    return find_contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Predict every document's language, holding out one quarter of the documents from training."""
    documents = _read_documents(spark, data_dir)
    is_held_out = in_fold(2, 4)

    def fit_model() -> LanguageIdentifier:
        return LanguageIdentifier.fit(documents.filter(~is_held_out))

    predictions = _load_or_fit(spark, model_dir, LanguageIdentifier, fit_model).predict(
        documents
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents, and return line counts and a digest of each remaining text."""
    kept_digest = sha2(coalesce("text", lit("")), 256).alias("kept_sha256")
    documents = read_table(spark, data_dir, "documents")
    return drop_common_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", kept_digest
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Evaluate every document with the base rules and a tree model trained on the quality labels."""
    documents = _read_documents(spark, data_dir)

    def fit_model() -> QualityModel:
        return QualityModel.fit(documents, read_table(spark, data_dir, "labels"))

    predictions = _load_or_fit(spark, model_dir, QualityModel, fit_model).judge(
        documents
    )
    return predictions.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "quality_score"
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Score every document with language models of the corpus, holding out one seventh from training."""
    documents = _read_documents(spark, data_dir)
    is_held_out = in_fold(2, 7)

    def fit_model() -> LanguageModel:
        return LanguageModel.fit(documents.filter(~is_held_out))

    scores = _load_or_fit(spark, model_dir, LanguageModel, fit_model).score(documents)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def compressed_token_shards(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write all documents' token ids to compressed shards, then read them back and summarize each document."""
    encoder = TextEncoder.from_file(spark, "word_bpe_49k.json", end_id=2)
    shard_dir = output_dir or new_scratch_path(spark, "tokens")
    store = TokenStore.write(
        read_table(spark, data_dir, "documents"), encoder, shard_dir
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens and return the position of each piece."""
    return packed_pieces(read_table(spark, data_dir, "documents")).drop("token_ids")


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack ``documents`` into sequences of 2,048 byte-level BPE tokens; return each piece with token ids and checksum."""
    encoder = TextEncoder.from_file(
        documents.sparkSession, "byte_bpe_50k.json", end_id=1
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    pieces = explode_pieces(pack_documents(documents, encoder))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def _load_or_fit(
    spark: SparkSession,
    model_dir: str | None,
    model_cls: type[Model],
    fit_fn: Callable[[], Model],
) -> Model:
    if model_dir is None:
        return fit_fn()
    if not exists(spark, model_dir):
        create_directory_atomic(
            spark,
            qualify_path(spark, model_dir),
            lambda tmp_dir: fit_fn().save(spark, tmp_dir),
        )
    return model_cls.load(spark, model_dir)


JOBS = (
    page_archive,
    toxicity_scores,
    benchmark_contamination,
    document_languages,
    simhash_groups,
    quality_verdicts,
    common_line_removal,
    language_model_scores,
    compressed_token_shards,
    sequence_packing,
)
