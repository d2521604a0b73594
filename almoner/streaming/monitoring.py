"""Streaming jobs that monitor page captures: fetch health, rating alerts and fetch bursts.

Each job reads ``page_captures`` files incrementally and stores its checkpoint and tables in
``output_dir``. By default it processes the available data and returns, so a scheduler can resume
it by calling it again with the same ``output_dir``. With an ``interval`` such as ``"5 minutes"``
it keeps running instead.

Captures are counted however late they arrive, so there is no watermark or state store. Each batch
appends to a narrow log partitioned by fetch date, then recomputes the affected partitions of the
result table. Duplicate captures share a timestamp, so they land in the same partition. Batches are
idempotent: if Spark retries one, the repeated log rows are deduplicated on read.

Input paths are written as brace globs, because a plain path must be a directory and cannot be a
single file.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.skew import repartition_if_few_splits, with_neighbours
from almoner.operators.extraction import parse_profiles
from almoner.schemas import CAPTURE_SCHEMA, HIGH_RATING_THRESHOLD
from almoner.sources.tables import (
    MIN_PARTITIONS,
    list_partition_folders,
    read_partitions,
    overwrite_partitions,
)
from almoner.streaming import FILES_PER_BATCH
from almoner.streaming.logs import KeyedLog, latest_by
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

# Schemas of the result tables and their logs. All except the ratings are partitioned by day.
HOURLY_SCHEMA = "hour_start timestamp_ntz, result string, n_captures bigint, day date"
FETCH_LOG_SCHEMA = "seq bigint, hour_start timestamp_ntz, result string, day date"

ALERT_SCHEMA = "seq bigint, url string, old_rating double, new_rating double, direction string, day date"
RATING_SCHEMA = "url string, seq bigint, rating double, day date"
COMPARISON_SCHEMA = "seq bigint, url string, old_rating double, new_rating double, batch bigint, day date"

FETCH_SESSION_SCHEMA = (
    "url string, started_at timestamp_ntz, ended_at timestamp_ntz, "
    "n_captures bigint, n_failed bigint"
)
BURST_SCHEMA = f"{FETCH_SESSION_SCHEMA}, day date"
FETCH_SESSION_LOG_SCHEMA = (
    f"{FETCH_SESSION_SCHEMA}, sign bigint, batch bigint, day date"
)
SEEN_LOG_SCHEMA = "seq bigint, batch bigint, day date"


def capture_health_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``hourly_results``: capture counts by fetch hour and result."""
    output_dir = output_dir or new_work_dir(spark, "health-stream")
    ensure_checkpoint_dir(spark)
    log_path = f"{output_dir}/fetch_results"
    results_path = f"{output_dir}/hourly_results"
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    captures = reader.schema(CAPTURE_SCHEMA).parquet(
        f"{data_dir}/{{page_captures.parquet}}"
    )

    status = F.col("status")
    result = (
        F.when(status.isNull(), "no_response")
        .when(status == 429, "throttled")
        .when(status == 404, "not_found")
        .when(status >= 500, "server_error")
        .when(status >= 400, "client_error")
        .when(status >= 300, "redirect")
        .when(F.col("html") != "", "ok")
        .otherwise("empty")
    )
    # date_trunc would convert through the session time zone and lose an hour when DST starts.
    hour_parts = [part("fetched_at") for part in (F.year, F.month, F.day, F.hour)]
    fetches = captures.select(
        "seq",
        F.make_timestamp_ntz(*hour_parts, F.lit(0), F.lit(0)).alias("hour_start"),
        result.alias("result"),
        F.to_date("fetched_at").alias("day"),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = batch_df.distinct().hint("rebalance", "day").checkpoint()
        incoming.write.parquet(log_path, mode="append", partitionBy="day")
        days = [day for (day,) in incoming.select("day").distinct().collect()]
        counts = (
            read_partitions(batch_df.sparkSession, log_path, FETCH_LOG_SCHEMA, days)
            .distinct()
            .groupBy("hour_start", "result", "day")
            .agg(F.count("*").alias("n_captures"))
        )
        overwrite_partitions(counts, results_path, "day", days)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    (
        fetches.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output_dir}/health_progress")
        .awaitTermination()
    )
    return read_partitions(spark, results_path, HOURLY_SCHEMA).drop("day")


def rating_alert_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = HIGH_RATING_THRESHOLD,
    interval: str | None = None,
    n_partitions: int = MIN_PARTITIONS,
) -> DataFrame:
    """Append to ``alerts`` whenever a page's rating crosses ``threshold``, ``up`` or ``down``.

    Each valid, rated capture is compared with the previous one for its URL, ordered by ``seq``.
    That capture is normally in the same batch or in ``last_ratings``, and the alerts are appended
    as new files. An out-of-order capture requires the URL's full history from the ``ratings`` log.
    A day partition is rewritten only if that capture retracts or changes the next capture's alert.
    Both logs are partitioned by URL into ``n_partitions``; allow one partition per 500,000 URLs.
    """
    output_dir = output_dir or new_work_dir(spark, "alert-stream")
    ensure_checkpoint_dir(spark)
    comparisons_path = f"{output_dir}/comparisons"
    alerts_path = f"{output_dir}/alerts"
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    captures = reader.schema(CAPTURE_SCHEMA).parquet(
        f"{data_dir}/{{page_captures.parquet}}"
    )
    pages = captures.filter((F.col("status") < 400) & (F.col("html") != ""))
    rating_cols = ["url", "seq", "rating", "day"]
    day = F.to_date("fetched_at").alias("day")
    is_high = F.col("new_rating") > threshold
    crosses_threshold = is_high != (F.col("old_rating") > threshold)

    get_latest = latest_by("url", "seq")
    ratings_log, last_ratings_log = (
        KeyedLog.open(
            spark, f"{output_dir}/{name}", RATING_SCHEMA, "url", reducer, n_partitions
        )
        for name, reducer in [
            ("ratings", lambda df: df.distinct()),
            ("last_ratings", get_latest),
        ]
    )

    def read_rating_history(incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return each URL's latest rating, or all its ratings if a capture is out of order."""
        urls = incoming.groupBy("url").agg(F.min("seq").alias("first_seq")).checkpoint()
        latest = (
            get_latest(last_ratings_log.entries_of(urls, batch_id))
            .join(urls, "url")
            .checkpoint()
        )
        out_of_order = latest.filter(F.col("seq") > F.col("first_seq"))
        history = ratings_log.entries_of(out_of_order, batch_id)
        return (
            latest.select(*rating_cols)
            .union(history.select(*rating_cols))
            .distinct()
            .checkpoint()
        )

    def publish_alerts(batch_spark: SparkSession, days: list[date]) -> None:
        """Reconcile the alerts for ``days`` with the latest comparison for each capture."""
        expected = (
            read_partitions(batch_spark, comparisons_path, COMPARISON_SCHEMA, days)
            .groupBy("seq", "url", "new_rating", "day")
            .agg(F.max_by("old_rating", "batch").alias("old_rating"))
            .filter(crosses_threshold)
            .withColumn("direction", F.when(is_high, "up").otherwise("down"))
        )
        published = read_partitions(batch_spark, alerts_path, ALERT_SCHEMA, days)
        expected = expected.select(*published.columns).checkpoint()
        stale_days = [
            row.day
            for row in published.subtract(expected).select("day").distinct().collect()
        ]

        needs_rewrite = F.col("day").isin(stale_days)
        missing = (
            expected.filter(~needs_rewrite).subtract(published).hint("rebalance", "day")
        )
        missing.write.parquet(alerts_path, mode="append", partitionBy="day")
        if stale_days:
            overwrite_partitions(
                expected.filter(needs_rewrite), alerts_path, "day", stale_days
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = (
            parse_profiles(
                repartition_if_few_splits(batch_df).select("seq", "url", day, "html")
            )
            .filter((F.col("verdict") == "valid") & F.col("rating").isNotNull())
            .select(*rating_cols)
            .distinct()
            .checkpoint()
        )
        history = (
            read_rating_history(incoming, batch_id)
            if batch_id > 0
            else incoming.limit(0)
        )
        new_ratings = (
            incoming.join(history.select("seq"), "seq", "left_anti")
            .select(*rating_cols)
            .checkpoint()
        )

        # Re-evaluate an existing capture if a new one now immediately precedes it.
        is_new = F.col("is_fresh")
        batch_id_col = F.lit(batch_id).cast("bigint")
        combined = history.withColumn("is_fresh", F.lit(False)).union(
            new_ratings.withColumn("is_fresh", F.lit(True))
        )
        comparisons = (
            with_neighbours(combined, "url", ["seq"], ["rating", "is_fresh"])
            .withColumns(
                {"old_rating": F.col("previous.rating"), "new_rating": F.col("rating")}
            )
            .filter(
                F.when(is_new, crosses_threshold).otherwise(F.col("previous.is_fresh"))
            )
            .select(
                "seq",
                "url",
                "old_rating",
                "new_rating",
                batch_id_col.alias("batch"),
                "day",
            )
            .checkpoint()
        )
        comparisons.hint("rebalance", "day").write.parquet(
            comparisons_path, "append", partitionBy="day"
        )
        days = [row.day for row in comparisons.select("day").distinct().collect()]
        publish_alerts(batch_df.sparkSession, days)

        ratings_log.append(new_ratings, batch_id)
        last_ratings_log.append(
            get_latest(new_ratings.withColumn("batch", batch_id_col)), batch_id
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    (
        pages.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output_dir}/alert_progress")
        .awaitTermination()
    )
    return read_partitions(spark, alerts_path, ALERT_SCHEMA).drop("day")


def fetch_burst_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap_minutes: int = 30,
    interval: str | None = None,
) -> DataFrame:
    """Maintain ``bursts``: sessions of two or more fetches of a URL, at most ``gap_minutes`` apart.

    A late capture can merge two bursts or turn a single fetch into one, so every session, including
    single-fetch ones, is tracked in the ``stretch_changes`` changelog. Each batch records the
    sessions it creates with sign 1 and those it replaces with sign -1. Sessions are partitioned by
    end date, so a batch only looks back to its earliest new capture minus the gap.
    """
    output_dir = output_dir or new_work_dir(spark, "burst-stream")
    ensure_checkpoint_dir(spark)
    seen_log_path = f"{output_dir}/seen_captures"
    changelog_path = f"{output_dir}/stretch_changes"
    bursts_path = f"{output_dir}/bursts"
    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    captures = reader.schema(CAPTURE_SCHEMA).parquet(
        f"{data_dir}/{{page_captures.parquet}}"
    )
    fetches = captures.drop("redirect_to", "html").withColumn(
        "day", F.to_date("fetched_at")
    )
    gap = F.lit(timedelta(minutes=gap_minutes))
    session_cols = ["url", "started_at", "ended_at", "n_captures", "n_failed"]

    def collapse_changelog(changes: DataFrame) -> DataFrame:
        net_changes = (
            changes.distinct().groupBy(*session_cols).agg(F.sum("sign").alias("sign"))
        )
        return net_changes.filter(F.col("sign") > 0).drop("sign")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_spark = batch_df.sparkSession
        is_prior_batch = F.col("batch") < batch_id
        batch_id_col = F.lit(batch_id).cast("bigint").alias("batch")
        incoming = batch_df.distinct().checkpoint()
        days = [day for (day,) in incoming.select("day").distinct().collect()]
        seen = read_partitions(
            batch_spark, seen_log_path, SEEN_LOG_SCHEMA, days
        ).filter(is_prior_batch)
        new_fetches = (
            incoming.join(seen, "seq", "left_anti")
            .hint("rebalance", "day")
            .checkpoint()
        )
        first_day = new_fetches.agg(F.to_date(F.min("fetched_at") - gap)).first()[0]
        if first_day is None:
            return
        new_fetches.select("seq", batch_id_col, "day").write.parquet(
            seen_log_path, "append", partitionBy="day"
        )

        # Fetches in the same gap-sized time bucket always share a session. Pre-aggregate them so
        # the windows below see one row per bucket, however often a URL is fetched.
        time_bucket = F.floor(
            (60 * F.hour("fetched_at") + F.minute("fetched_at")) / gap_minutes
        )
        partial_sessions = new_fetches.groupBy("url", "day", time_bucket).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("n_captures"),
            F.count_if(F.col("status").isNull() | (F.col("status") >= 400)).alias(
                "n_failed"
            ),
        )
        logged_days = map(
            date.fromisoformat, list_partition_folders(batch_spark, changelog_path)
        )
        days = [day for day in logged_days if day >= first_day]
        existing_sessions = collapse_changelog(
            read_partitions(
                batch_spark, changelog_path, FETCH_SESSION_LOG_SCHEMA, days
            ).filter(is_prior_batch)
        )

        url_window = Window.partitionBy("url").orderBy("started_at", "ended_at")
        prev_end = F.max("ended_at").over(
            url_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_sessions = (
            partial_sessions.select(*session_cols)
            .unionByName(existing_sessions)
            .withColumn("is_apart", F.col("started_at") > prev_end + gap)
            .withColumn("stretch_no", F.count_if("is_apart").over(url_window))
            .groupBy("url", "stretch_no")
            .agg(
                F.min("started_at").alias("started_at"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_captures").alias("n_captures"),
                F.sum("n_failed").alias("n_failed"),
            )
        )
        changes = (
            merged_sessions.select(*session_cols, F.lit(1).alias("sign"))
            .unionByName(existing_sessions.withColumn("sign", F.lit(-1)))
            .groupBy(*session_cols)
            .agg(
                F.sum("sign").alias("sign"),
                batch_id_col,
                F.to_date("ended_at").alias("day"),
            )
            .filter(F.col("sign") != 0)
            .hint("rebalance", "day")
            .checkpoint()
        )
        changes.write.parquet(changelog_path, mode="append", partitionBy="day")

        is_burst = F.col("n_captures") > 1
        days = [
            day
            for (day,) in changes.filter(is_burst).select("day").distinct().collect()
        ]
        bursts = collapse_changelog(
            read_partitions(
                batch_spark, changelog_path, FETCH_SESSION_LOG_SCHEMA, days
            ).filter(is_burst)
        )
        overwrite_partitions(
            bursts.withColumn("day", F.to_date("ended_at")), bursts_path, "day", days
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    (
        fetches.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output_dir}/burst_progress")
        .awaitTermination()
    )
    return read_partitions(spark, bursts_path, BURST_SCHEMA).drop("day")
