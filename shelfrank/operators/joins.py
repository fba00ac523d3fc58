"""Union helpers and skew-aware joins for tables whose size isn't known in advance."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfrank.runtime import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 2_000_000

# Any key outside the 4096 most frequent accounts for less than 1/4096 of the rows and is not salted.
_MAX_SALTED_KEYS = 4096
_STREAM_SALT_COUNT = 32
_MAX_COLLECT_ROWS = 5000
_BYTES_PER_VALUE = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_column`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join ``lookup`` to ``df`` without sending a skewed key to a single task.

    The lookup is broadcast if its estimated size is small enough. Otherwise skewed keys are salted, and rows with a
    null join key bypass the shuffle. A stream can't be counted in advance, so all its keys use a fixed salt count.
    """
    lookup = materialize(lookup)
    if _estimate_size_bytes(lookup) <= max_broadcast_bytes:
        return df.join(broadcast(lookup), list(on), "left")
    has_key = reduce(operator.and_, (col(column).isNotNull() for column in on))
    if df.isStreaming:
        row_hash = xxhash64(spark_partition_id(), *df.columns)
        salted_df = df.withColumn(
            "_salt",
            when(has_key, pmod(row_hash, lit(_STREAM_SALT_COUNT))).otherwise(row_hash),
        )
        replicated_lookup = lookup.withColumn(
            "_salt", explode(sequence(lit(0), lit(_STREAM_SALT_COUNT - 1)))
        )
        return salted_df.join(
            replicated_lookup.hint("merge"), [*on, "_salt"], "left"
        ).drop("_salt")
    df = materialize(df)
    joined = salted_join(df.filter(has_key), lookup, on, "left", rows_per_salt)
    return joined.unionByName(df.filter(~has_key), allowMissingColumns=True)


def join_aggregate(df: DataFrame, summary: DataFrame, on: Sequence[str]) -> DataFrame:
    """Like :func:`join_lookup`, for an aggregate of a materialized table.

    A small aggregate is collected to the driver and broadcast without being materialized.
    """
    head = summary.limit(_MAX_COLLECT_ROWS + 1).toArrow()
    if len(head) > _MAX_COLLECT_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
        return join_lookup(df, summary, on)
    return df.join(
        broadcast(df.sparkSession.createDataFrame(head, summary.schema)),
        list(on),
        "left",
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
    *,
    repeating: DataFrame | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Shuffle-join with one salt per ``rows_per_salt`` rows of each key in ``df``. Neither side is broadcast.

    ``how`` is 'inner', 'left' or 'left_semi'. ``df`` is counted first, so it should be materialized. If only a known
    subset of rows can have skewed keys, pass it as ``repeating`` to count only that subset. The 'shuffle_hash'
    ``strategy`` avoids sorting, but each partition of the lookup must then fit in memory.
    """
    repeating = df if repeating is None else repeating
    if repeating.count() <= rows_per_salt:
        return df.join(lookup.hint(strategy), list(on), how)
    skewed_keys = (
        repeating.groupBy(*on)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
    )
    top_keys = skewed_keys.orderBy(desc("_salts")).limit(_MAX_SALTED_KEYS)
    salt_counts = materialize(top_keys.select(struct(*on).alias("_key"), "_salts"))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_counts = (
            side.withColumn("_key", struct(*on))
            .join(broadcast(salt_counts), "_key", "left")
            .fillna({"_salts": 1})
        )
        return with_counts.withColumn("_salt", salt).drop("_key", "_salts")

    salted_df = add_salt(
        df, pmod(xxhash64(spark_partition_id(), *df.columns), "_salts")
    )
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), col("_salts") - 1)))
    return salted_df.join(replicated_lookup.hint(strategy), [*on, "_salt"], how).drop(
        "_salt"
    )


def blocked_cross_join(df: DataFrame, settings: DataFrame, key: str) -> DataFrame:
    """Cross-join ``df`` with a settings table.

    Rows are hashed into blocks by ``key`` and the settings are replicated for each block, so neither side has
    to fit in one task's memory.
    """
    num_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocked_df = df.withColumn("_block", pmod(F.hash(key), lit(num_blocks)))
    replicated_settings = settings.withColumn(
        "_block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    return blocked_df.join(replicated_settings, "_block").drop("_block")


def _estimate_size_bytes(df: DataFrame) -> int:
    lengths = [
        coalesce(octet_length(name), lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    row_bytes = reduce(
        operator.add, lengths, lit(_BYTES_PER_VALUE * len(df.columns)).cast("bigint")
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0
