"""Archive web pages as WARC records, deduplicating identical payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    lit,
    octet_length,
    sha1,
    split_part,
    substring_index,
    when,
)

from shelfrank.llm.warc.source import read_warc, write_warc
from shelfrank.operators.joins import join_lookup

MIN_REVISIT_BYTES = 1000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

# Profile URI that the WARC standard defines for revisit records with an identical payload digest.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: str = UNKNOWN_DATE
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``, with the UTF-8 encoded HTML as its payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest id is written as a
    response and the others as revisit records that refer to it and have no payload. Null ``html`` becomes an empty
    payload, and a null ``url`` omits the target URI. Duplicate rows each produce a record, and null ids rank lowest.
    Other columns are ignored.
    """
    payload = coalesce("html", lit("")).cast("binary")
    hashed_pages = pages.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    duplicate_digests = (
        hashed_pages.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    records = join_lookup(
        hashed_pages, duplicate_digests.drop("copies"), ["digest"]
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _format_record_id("page_id").alias("record_id"),
        lit(fetched_at).alias("date"),
        col("url").alias("target_uri"),
        when(is_revisit, _format_record_id("original")).alias("refers_to"),
        concat(lit("sha1:"), "digest").alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        when(is_revisit, create_map(lit("WARC-Profile"), lit(_REVISIT_PROFILE))).alias(
            "headers"
        ),
        concat(lit(_HTTP_HEAD), octet_length("payload")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )
    write_warc(records, folder)


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per page written by :func:`archive_pages`, with the size and SHA-1 of its full payload.

    For responses, the size and digest are computed from ``payload``; for revisits, they are read from the headers.
    """
    records = read_warc(spark, folder, col("record_type").isin("response", "revisit"))
    is_response = col("record_type") == "response"
    declared_bytes = substring_index("http_head", " ", -1).try_cast("bigint")
    declared_digest = substring_index("payload_digest", ":", -1)
    return records.select(
        _parse_page_id("record_id").alias("page_id"),
        when(is_response, octet_length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha1("payload"))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        _parse_page_id("refers_to").alias("refers_to"),
        col("target_uri").alias("url"),
        when(is_response, col("payload")).alias("payload"),
    )


def _format_record_id(page_id_col: str) -> Column:
    return concat_ws(
        "",
        lit("<urn:page:"),
        col(page_id_col).cast("string"),
        lit(":"),
        "digest",
        lit(">"),
    )


def _parse_page_id(record_id_col: str) -> Column:
    return split_part(record_id_col, lit(":"), lit(3)).try_cast("bigint")
