"""Resolve the serving database from a URL or the Spark config."""

from pyspark.sql import SparkSession

from shelfrank.sources.cassandra import URL_SCHEME, Keyspace
from shelfrank.sources.database import Database

SERVING_SETTINGS_PREFIX = "spark.shelfrank.serving"


def get_serving_database(
    spark: SparkSession, url: str | None = None
) -> Database | Keyspace | None:
    """Return the database for a JDBC or ``cassandra://HOST/KEYSPACE`` URL, or None if no URL is given or configured.

    ``user``, ``password`` and the default ``url`` are read from the Spark config under ``spark.shelfrank.serving``.
    """
    credentials = {
        name: spark.conf.get(f"{SERVING_SETTINGS_PREFIX}.{name}", None)
        for name in ("user", "password")
    }
    url = url or spark.conf.get(f"{SERVING_SETTINGS_PREFIX}.url", None)
    if url is None:
        return None
    if url.startswith(f"{URL_SCHEME}:"):
        return Keyspace.at(url, **credentials)
    return Database(
        spark, url, {name: value for name, value in credentials.items() if value}
    )
