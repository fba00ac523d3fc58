"""Sorting and ranking that avoid window functions which would move a whole table or group into one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfrank.functions.numbers import comparable
from shelfrank.operators.joins import join_lookup, join_aggregate
from shelfrank.runtime import materialize, create_local_df

SortOrder = Sequence[Column | str]


def sort_descending(
    df: DataFrame, column: str, *tie_breakers: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sort each ``by`` group by ``column`` in descending order, with nulls last."""
    return df.orderBy(*by, desc_nulls_last(column), *tie_breakers)


def with_row_number(
    df: DataFrame, sort_order: SortOrder, by: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each ``by`` group. ``sort_order`` should break all ties between distinct rows.

    The sort range-partitions the table. Each partition numbers its own rows, which are then offset by the sizes of
    the preceding partitions. A large group can span multiple partitions. Grouping columns must not be null.
    """
    sorted_df = materialize(
        df.orderBy(*by, *sort_order).withColumns(
            {"_slice": spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    # Collects one row per shuffle partition, regardless of table size.
    partition_stats = sorted(
        sorted_df.groupBy("_slice").agg(F.min(name), count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets_df = create_local_df(
        df.sparkSession,
        [
            (partition_id, start - first_id)
            for (partition_id, first_id, _), start in zip(
                partition_stats, starts, strict=False
            )
        ],
        "_slice int, _shift bigint",
    )
    numbered_df = sorted_df.join(broadcast(offsets_df), "_slice").withColumn(
        name, col(name) + col("_shift")
    )
    if by:
        group_offsets_df = numbered_df.groupBy(*by).agg(
            (F.min(name) - 1).alias("_earlier")
        )
        numbered_df = join_aggregate(numbered_df, group_offsets_df, by).withColumn(
            name, col(name) - col("_earlier")
        )
    return numbered_df.select(*df.columns, name)


def with_score_rank(
    df: DataFrame,
    score_col: str,
    key: str,
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Rank rows by descending score, compared at nine significant digits. Ties and nulls are ordered by ``key``."""
    # Round in a column so it runs once per row; a sort expression would be evaluated in every comparison.
    rounded_df = df.withColumn("_compared", comparable(col(score_col)))
    return with_row_number(
        rounded_df, [desc_nulls_last("_compared"), key], by, name
    ).drop("_compared")


def with_average_rank(
    df: DataFrame, value_col: str, key: str, by: Sequence[str], name: str = "mean_rank"
) -> DataFrame:
    """Rank each group's rows by ``value_col``, giving ties their average rank. ``key`` must be unique per group."""
    numbered_df = with_row_number(df, [value_col, key], by, "_position")
    ranks_df = numbered_df.groupBy(*by, value_col).agg(
        ((F.min("_position") + F.max("_position")) / 2).alias(name)
    )
    return join_lookup(numbered_df, ranks_df, [*by, value_col]).select(
        *df.columns, name
    )


def top_n_rows(
    df: DataFrame, sort_order: SortOrder, n: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows in ``sort_order``, overall or per ``by`` group, with their ``position``.

    Spark applies the limit in every task before the shuffle, so a large group shuffles no more data than a small one.
    """
    if not by:
        numbered_df = with_row_number(df.orderBy(*sort_order).limit(n), sort_order)
        return numbered_df.withColumn("position", col("position").cast("int"))
    position = row_number().over(Window.partitionBy(*by).orderBy(*sort_order))
    return df.withColumn("position", position).filter(col("position") <= n)
