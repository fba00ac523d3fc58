"""Data quality metrics for feed issues that distort scores without failing a job."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfrank.functions.numbers import nan_to_null
from shelfrank.functions.text import fold_spelling
from shelfrank.functions.times import interval_seconds
from shelfrank.operators.joins import join_lookup
from shelfrank.operators.modes import FORTNIGHT_DAYS
from shelfrank.runtime import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, the total row count and the count of non-null, non-NaN values."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(dtype).alias("data_type"),
            count("*").alias("row_count"),
            count(nan_to_null(col(name)) if dtype == "double" else name).alias(
                "non_null_count"
            ),
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def value_counts(df: DataFrame, column: str, count_column: str = "count") -> DataFrame:
    """Count the occurrences of each non-null value of ``column``."""
    return (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_column))
    )


def profile_duplicates(df: DataFrame) -> DataFrame:
    """Return a one-row summary of exact and modified duplicates by event ``id``. Null ids are never duplicates."""
    has_id = col("id").isNotNull()
    # Rows are only compared within the same id, so it is enough to shuffle a 64-bit hash instead of the full row.
    # xxhash64 ignores nulls, so each column's null flag is hashed too.
    row_hash = xxhash64(*df.columns, *(col(column).isNull() for column in df.columns))
    variant_counts = df.groupBy("id", when(has_id, row_hash)).agg(
        count("*").alias("copies")
    )
    id_counts = variant_counts.groupBy("id").agg(
        F.sum("copies").alias("copies"), count("*").alias("variants")
    )
    metrics = {
        "row_count": col("copies"),
        "event_count": when(has_id, 1).otherwise(col("copies")),
        "exact_copies": when(has_id, col("copies") - col("variants")),
        "changed_copies": col("variants") - 1,
    }
    totals = id_counts.agg(
        *(
            coalesce(F.sum(metric), lit(0)).alias(name)
            for name, metric in metrics.items()
        )
    )
    return totals.withColumn("inflation", try_divide("row_count", "event_count"))


def profile_arrival_delays(events: DataFrame) -> DataFrame:
    """Count events whose arrival delay is negative, at least a day or at least 14 days, per feed and arrival date."""
    delays = events.select(
        "feed",
        col("arrival_time").cast("date").alias("arrival_date"),
        (col("arrival_time") - col("event_time")).alias("delay"),
    )
    delay = col("delay")
    return delays.groupBy("feed", "arrival_date").agg(
        count("*").alias("row_count"),
        count_if(delay.isNull()).alias("unknown_count"),
        count_if(delay < timedelta(0)).alias("ahead_count"),
        count_if(delay >= timedelta(days=1)).alias("late_day_count"),
        count_if(delay >= timedelta(days=FORTNIGHT_DAYS)).alias("late_fortnight_count"),
        interval_seconds(F.max(delay)).alias("max_delay_seconds"),
    )


def find_brand_spelling_variants(views: DataFrame) -> DataFrame:
    """Find brands that differ only in case, surrounding spaces or Unicode form, with their most frequent spelling."""
    spellings = materialize(
        value_counts(views, "brand", "clicks").withColumn(
            "folded_brand", fold_spelling("brand")
        )
    )
    groups = spellings.groupBy("folded_brand").agg(
        min_by("brand", struct(-col("clicks"), "brand")).alias("main_spelling"),
        F.sum("clicks").alias("group_clicks"),
        count("*").alias("spellings"),
    )
    variant_groups = groups.filter((col("spellings") > 1) & (col("folded_brand") != ""))
    return (
        join_lookup(spellings, variant_groups, ["folded_brand"])
        .filter(col("spellings").isNotNull())
        .select("brand", "folded_brand", "main_spelling", "clicks", "group_clicks")
    )
