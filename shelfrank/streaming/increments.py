"""Incremental processing helpers that limit recomputation and writes to the data a batch affects."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, lit, when

from shelfrank.operators.events import explode_trailing_windows
from shelfrank.runtime import materialize
from shelfrank.sources import files

_VIEW_DEDUP_KEY = ["event_date", "product_id", "id"]


@dataclass(frozen=True)
class ViewDeduplicationStore:
    """Tracks views already counted, partitioned by date. A batch reads and appends to only its own partitions."""

    spark: SparkSession
    folder: str

    def take_in(self, views_df: DataFrame, batch_number: int) -> DataFrame:
        """Record a batch's views and count those not seen in earlier batches as ``clicks`` per date and product.

        Views with a null ID are never treated as duplicates. Replaying a batch returns the same counts.
        """
        deduped_df = materialize(
            views_df.groupBy(*_VIEW_DEDUP_KEY).agg(count("*").alias("copies"))
        )
        batch_partitions = {
            f"event_date={day}"
            for (day,) in deduped_df.select("event_date").distinct().collect()
        }
        if existing_partitions := sorted(
            batch_partitions.intersection(files.list_names(self.spark, self.folder))
        ):
            reader = self.spark.read.schema(
                "event_date date, product_id bigint, id string, batch_no bigint"
            )
            seen_df = reader.option("basePath", self.folder).parquet(
                *(f"{self.folder}/{name}" for name in existing_partitions)
            )
            deduped_df = materialize(
                deduped_df.join(
                    seen_df.filter(col("batch_no") < batch_number),
                    _VIEW_DEDUP_KEY,
                    "left_anti",
                )
            )
        new_keys_df = deduped_df.filter(col("id").isNotNull()).select(
            *_VIEW_DEDUP_KEY, lit(batch_number).cast("bigint").alias("batch_no")
        )
        new_keys_df.hint("rebalance", "event_date").write.partitionBy(
            "event_date"
        ).parquet(self.folder, mode="append")
        clicks = F.sum(when(col("id").isNull(), col("copies")).otherwise(1))
        return deduped_df.groupBy("event_date", "product_id").agg(
            clicks.alias("clicks")
        )


def get_dates_in_affected_windows(
    dates: Iterable[date], changed_dates: Iterable[date], window_days: int
) -> list[date]:
    """Return the ``dates`` that share a window of ``window_days`` days with any changed date."""
    affected_ordinals = {
        day.toordinal() + offset
        for day in changed_dates
        for offset in range(1 - window_days, window_days)
    }
    return [day for day in dates if day.toordinal() in affected_ordinals]


def get_affected_window_ends(
    changed_dates: Iterable[date], window_days: int
) -> list[date]:
    """Return the end date of every window of ``window_days`` days that contains a changed date."""
    end_ordinals = {
        day.toordinal() + offset
        for day in changed_dates
        for offset in range(window_days)
    }
    return [
        date.fromordinal(ordinal)
        for ordinal in sorted(end_ordinals)
        if ordinal <= date.max.toordinal()
    ]


def sum_clicks_per_window(
    daily_df: DataFrame, key: str, end_dates: Collection[date], window_days: int
) -> DataFrame:
    """Sum ``clicks`` per ``key`` over the windows of ``window_days`` days that end on ``end_dates``."""
    return (
        explode_trailing_windows(daily_df.repartition(key), window_days, "last_date")
        .filter(
            col("last_date").isin(
                [lit(day.isoformat()).cast("date") for day in end_dates]
            )
        )
        .groupBy("last_date", key)
        .agg(F.sum("clicks").alias("clicks"))
        .select(
            date_sub("last_date", window_days - 1).alias("first_date"),
            "last_date",
            key,
            "clicks",
        )
    )
