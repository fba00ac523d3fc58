"""Scheduled jobs that update stored aggregates incrementally instead of reprocessing the full history."""

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shelfrank.errors import SettingError
from shelfrank.functions.recency import DEFAULT_INVERSE_DECAY_RATE
from shelfrank.operators.events import (
    UNREADABLE_ORDER,
    filter_by_arrival_time,
    log_invalid_count,
)
from shelfrank.operators.features import compute_signals_from_counts
from shelfrank.operators.history import (
    compute_daily_totals,
    date_range,
    compute_half_day_counts,
)
from shelfrank.operators.modes import (
    ALL_TIME,
    RECENT_PURCHASE_WEIGHT,
    SignalColumns,
    fortnight,
    month,
    recency_mode,
)
from shelfrank.operators.scoring import (
    SCORE_COLUMN,
    Importances,
    adaptive_weights,
    fixed_weights,
    compute_importance_shares,
    score_within_groups,
)
from shelfrank.plans.defaults import AS_OF_DATE, DEFAULT_IMPORTANCES
from shelfrank.runtime import materialize, create_local_df
from shelfrank.sources.feeds import StoredFeed, find_feed, read_feeds
from shelfrank.sources.intake import IngestionLog, LoadManifest, by_content
from shelfrank.sources.outputs import OutputStores
from shelfrank.sources.schemas import EVENT_FEEDS
from shelfrank.sources.tables import BatchId, DatedTable

RUN_TIME = time(12)

# Merge progress is checkpointed as an increasing batch ID: load number * this value + ordinal of the batch's end date.
_BATCH_IDS_PER_LOAD = 10**7


def daily_signals_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[date] = (date(2023, 6, 1), date(2023, 6, 24)),
) -> DataFrame:
    """Incrementally merge new files in ``data_dir`` into the daily product signals table.

    Files are deduplicated by content, so a redelivered file adds nothing, even under another path. Merged files are
    not read again, and a file rewritten with different rows is rejected. New files are merged in batches split at the
    ``cutoffs`` arrival dates; rows without an arrival date go in the last batch. Late-arriving events are added to
    earlier days' totals, and an interrupted run resumes from the first unapplied batch.
    """
    outputs = OutputStores(spark, output_dir)
    stored_feeds = [find_feed(spark, data_dir, feed) for feed in EVENT_FEEDS]
    table = outputs.dated("daily_product_signals", "event_date")
    manifests = IngestionLog(spark, outputs.path("intake/daily_product_signals")).admit(
        stored_feeds, by_content
    )
    last_load_no, merged_until = divmod(
        table.last_batch("files") or 0, _BATCH_IDS_PER_LOAD
    )
    for load_no, manifest in enumerate(manifests, start=1):
        start = date.fromordinal(merged_until) if load_no == last_load_no else date.min
        if load_no < last_load_no or start == date.max or not manifest:
            continue
        feeds = {
            stored_feed.feed: _read_load_rows(spark, manifest, stored_feed)
            for stored_feed in stored_feeds
        }
        for end in sorted(
            {cutoff for cutoff in (*cutoffs, date.max) if cutoff > start}
        ):
            is_last = end == date.max
            batch = filter_by_arrival_time(
                feeds,
                _start_of_day(start),
                None if is_last else _start_of_day(end),
                undated=is_last,
            )
            batch_id = BatchId("files", load_no * _BATCH_IDS_PER_LOAD + end.toordinal())
            table.accumulate(
                materialize(compute_daily_totals(batch, "product_id")),
                ["product_id"],
                batch_id,
            )
            start = end
    return table.read()


def refresh_daily_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str,
    as_of: date,
    rate: float = DEFAULT_INVERSE_DECAY_RATE,
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Ingest rows that arrived since the last run and publish product scores in all modes, as of noon on ``as_of``.

    The first run ingests all earlier rows and those without a valid arrival time. Each run stores event counts for
    its own arrivals and computes scores from the counts up to its date, so reruns are idempotent.
    """
    shares = compute_importance_shares(importances)
    outputs = OutputStores(spark, output_dir)
    modes = [
        ALL_TIME,
        fortnight(as_of),
        month(as_of),
        recency_mode(datetime.combine(as_of, RUN_TIME), rate),
    ]
    counts_table = outputs.dated("arrival_tallies", "as_of")
    history = outputs.dated("product_score_history", "as_of")
    if as_of not in counts_table.dates():
        _ingest_new_arrivals(spark, data_dir, counts_table, as_of)

    event_counts = counts_table.read(
        [day for day in counts_table.dates() if day <= as_of]
    )
    signals = materialize(
        compute_signals_from_counts(event_counts, modes, "product_id")
    )
    adaptive_weight = when(
        col("mode") == ALL_TIME.name, adaptive_weights(shares).w_purchase
    )
    weights = fixed_weights(shares, adaptive_weight.otherwise(RECENT_PURCHASE_WEIGHT))
    scores = score_within_groups(
        signals, SignalColumns(*SignalColumns._fields).scored, weights, ["mode"]
    )
    history.replace_dates(
        scores.select(lit(as_of).alias("as_of"), "mode", "product_id", SCORE_COLUMN),
        [as_of],
    )
    return history.read([as_of])


def daily_scores_refresh_job(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_as_of: date = AS_OF_DATE - timedelta(days=2),
    last_as_of: date = AS_OF_DATE,
    importances: Importances = DEFAULT_IMPORTANCES,
) -> DataFrame:
    """Run the daily refresh sequentially for each date in a range, and return the score history for those dates."""
    dates = date_range(first_as_of, last_as_of)
    outputs = OutputStores(spark, output_dir)
    for as_of in dates:
        refresh_daily_scores(
            spark,
            data_dir,
            output_dir=outputs.folder,
            as_of=as_of,
            importances=importances,
        )
    return outputs.dated("product_score_history", "as_of").read(dates)


def _ingest_new_arrivals(
    spark: SparkSession, data_dir: str, tallies: DatedTable, as_of: date
) -> None:
    previous = max(tallies.dates(), default=None)
    if previous and previous > as_of:
        raise SettingError(
            f"the arrivals up to {as_of} have already gone into a later run; the last was on {previous}"
        )
    start, end = (
        day and datetime.combine(day, RUN_TIME) + datetime.resolution
        for day in (previous, as_of)
    )
    arrivals = filter_by_arrival_time(
        read_feeds(spark, data_dir, EVENT_FEEDS), start, end, undated=previous is None
    )
    tallies.replace_dates(
        compute_half_day_counts(arrivals, "product_id", RUN_TIME).withColumn(
            "as_of", lit(as_of)
        ),
        [as_of],
    )
    invalid_count_df = (
        tallies.read([as_of])
        .filter(col("feed") == UNREADABLE_ORDER)
        .agg(F.sum("event_count"))
    )
    log_invalid_count("order payloads", invalid_count_df.first()[0] or 0)


def _read_load_rows(
    spark: SparkSession, lot: LoadManifest, stored: StoredFeed
) -> DataFrame:
    paths = lot.get(stored.feed.name)
    return (
        stored.read(spark, paths)
        if paths
        else create_local_df(spark, [], stored.feed.schema)
    )


def _start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min)
