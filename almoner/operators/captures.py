"""Archive captured responses, track page changes and detect layout drift.

``page_captures`` has one row per delivered response. Rows with the same ``seq`` are duplicates and
count once, and URLs are matched exactly. A capture is *usable* if its status is below 400 and its
body is non-empty. Captures can be heavily skewed by URL, so no job sends all rows of a URL to a
single task.
"""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.skew import (
    split_by_bloom_filter,
    repartition_if_few_splits,
    with_neighbours,
)
from almoner.operators.extraction import parse_profiles, parse_scripts, with_payloads
from almoner.schemas import BASE_URL, KEY_HEADER, PAGE_PATH, PROFILE_FIELDS
from almoner.sources.files import CSV_OPTIONS
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

# Fields that would become null if the payload layout changed.
DRIFT_FIELDS = ("rating", "categories", "website", "address", "phone", "mission")

# Days of observation at which a page's own change rate has the same weight as the global rate.
PRIOR_DAYS = 30


def archive_pages(
    spark: SparkSession, data_dir: str, archive: str | None = None
) -> DataFrame:
    """Append every successful response, unchanged, to the Parquet dataset ``archive``.

    Redirects and empty bodies are included. Already archived captures are skipped, so reruns are
    idempotent. The archive has the same schema as the captures and can be used in their place.
    Returns the size and SHA-256 of every body, read back from the archive.
    """
    archive = archive or new_work_dir(spark, "archive")
    ensure_checkpoint_dir(spark)
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")

    captures.filter(F.lit(False)).write.parquet(archive, mode="ignore")
    archived = spark.read.schema(captures.schema).parquet(archive)

    # Identify new and duplicate captures by `seq` alone. Nearly all new captures are unique and go
    # straight from the scan to the archive without a shuffle.
    successes = captures.filter(F.col("status") < 400)
    new_seqs = (
        successes.groupBy("seq").count().join(archived, "seq", "left_anti").checkpoint()
    )
    candidates, _ = split_by_bloom_filter(successes, new_seqs, "seq")
    seqs_to_check = (
        candidates.select("seq")
        .distinct()
        .join(new_seqs.filter(F.col("count") == 1), "seq", "anti")
    )
    possible_duplicates, unique_captures = split_by_bloom_filter(
        candidates, seqs_to_check.checkpoint(), "seq"
    )
    (
        possible_duplicates.dropDuplicates(["seq"])
        .join(new_seqs, "seq", "left_semi")
        .unionByName(unique_captures)
        # Versions of the same page compress much better when stored next to each other.
        .sortWithinPartitions("url", "seq")
        .write.parquet(archive, mode="append", compression="zstd")
    )

    archived = spark.read.schema(captures.schema).parquet(archive)
    body = F.coalesce("html", F.lit(""))
    n_bytes = F.octet_length(body).cast("bigint")
    digest = F.sha2(body, 256)
    return archived.select(
        "seq", "url", n_bytes.alias("n_bytes"), digest.alias("sha256")
    )


def compact_page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``compacted_pages``, keeping one body per run of identical consecutive captures.

    The usable captures of each URL are ordered by ``fetched_at`` and ``seq``. Failed fetches do not
    end a run, and reverting to an earlier body starts a new one. Returns the runs without their
    bodies.
    """
    output_dir = output_dir or new_work_dir(spark, "archive")
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = captures.filter((F.col("status") < 400) & (F.col("html") != ""))
    order_cols = ["fetched_at", "seq"]

    # Detect runs by comparing digests, then keep only the first and last capture of each run.
    digests = pages.select(
        "url", *order_cols, F.sha2("html", 256).alias("sha256")
    ).distinct()
    run_boundaries = (
        with_neighbours(digests, "url", order_cols, ["sha256"])
        .select(
            *digests.columns,
            F.col("running_total").alias("position"),
            (~F.col("sha256").eqNullSafe(F.col("previous.sha256"))).alias("is_first"),
            (~F.col("sha256").eqNullSafe(F.col("following.sha256"))).alias("is_last"),
        )
        .filter(F.col("is_first") | F.col("is_last"))
    )
    run_end = F.when(F.col("is_last"), F.struct(*order_cols, "position")).otherwise(
        F.col("following")
    )
    runs = (
        with_neighbours(run_boundaries, "url", order_cols, ["position"])
        .filter(F.col("is_first"))
        .select(
            F.col("seq").alias("first_seq"),
            "url",
            F.col("fetched_at").alias("first_seen"),
            run_end["fetched_at"].alias("last_seen"),
            (run_end["position"] - F.col("position") + 1).alias("n_captures"),
            "sha256",
        )
    )

    bodies = pages.select(F.col("seq").alias("first_seq"), "html").dropDuplicates(
        ["first_seq"]
    )
    output_path = f"{output_dir}/compacted_pages"
    runs.join(bodies, "first_seq").write.parquet(
        output_path, "overwrite", compression="zstd"
    )
    return spark.read.parquet(output_path).drop("html")


def profile_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid captures whose profile differs from the page's previous valid capture."""
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).filter(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    profiles = (
        parse_profiles(pages.select("seq", "url", "fetched_at", "html"))
        .filter(F.col("verdict") == "valid")
        .drop("verdict")
        # Mission text can be very long, so compare digests instead.
        .withColumn("mission", F.unhex(F.sha2("mission", 256)))
        .distinct()
    )
    changed_fields = [
        F.when(~F.col(field).eqNullSafe(F.col("previous")[field]), field)
        for field in PROFILE_FIELDS
    ]
    return (
        with_neighbours(profiles, "url", ["fetched_at", "seq"], PROFILE_FIELDS)
        .filter(F.col("previous").isNotNull())
        .select(
            "seq",
            "url",
            F.col("previous.seq").alias("prev_seq"),
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
            F.col("previous.rating").alias("old_rating"),
            F.col("rating").alias("new_rating"),
        )
        .filter(F.col("changed_fields") != "")
    )


def refetch_queue(
    spark: SparkSession,
    data_dir: str,
    min_probability: float = 0.25,
    base_url: str = BASE_URL,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Estimate the probability that each stored key's page has changed since it was last seen.

    Changes are modeled as a Poisson process. A page's rate is the number of changes between
    consecutive valid captures over the days from its first to its last, smoothed toward the global
    rate. Elapsed time is measured up to the latest capture overall, and unseen pages get
    probability 1. Keys at or above ``min_probability`` are written to the key file ``refetch_keys``.
    """
    output_dir = output_dir or new_work_dir(spark, "refetch")
    ensure_checkpoint_dir(spark)
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )

    prefix = base_url + PAGE_PATH
    day = F.unix_date(F.to_date("fetched_at"))
    pages = (
        repartition_if_few_splits(captures)
        .filter(
            F.col("url").startswith(prefix)
            & (F.col("status") < 400)
            & (F.col("html") != "")
        )
        .select(
            F.substr("url", F.lit(len(prefix) + 1)).alias("ein"),
            "fetched_at",
            "seq",
            "html",
        )
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct(*PROFILE_FIELDS)), 256))
    versions = (
        parse_profiles(pages)
        .filter(F.col("verdict") == "valid")
        .select("ein", "fetched_at", "seq", digest.alias("version"))
        .distinct()
    )
    change_stats = (
        with_neighbours(versions, "ein", ["fetched_at", "seq"], ["version"])
        .groupBy("ein")
        .agg(
            F.count_if(F.col("version") != F.col("previous.version")).alias(
                "n_changes"
            ),
            (F.max(day) - F.min(day)).alias("days_watched"),
            F.max(day).alias("last_day"),
        )
        .checkpoint()
    )
    latest_day = captures.agg(F.max(day)).first()[0] or 0
    global_rate = change_stats.agg(
        F.try_divide(F.sum("n_changes"), F.sum("days_watched"))
    ).first()[0]

    prior_changes = PRIOR_DAYS * (global_rate or 0.0)
    rate = (F.col("n_changes") + prior_changes) / (F.col("days_watched") + PRIOR_DAYS)
    days_unseen = latest_day - F.col("last_day")
    queue = (
        charities.filter(F.col("ein") != "")
        .join(change_stats, "ein", "left")
        .select(
            "ein",
            "n_changes",
            days_unseen.alias("days_unseen"),
            F.coalesce(1 - F.exp(-rate * days_unseen), F.lit(1.0)).alias("probability"),
        )
        .checkpoint()
    )
    (
        queue.filter(F.col("probability") >= min_probability)
        .select(F.col("ein").alias(KEY_HEADER))
        .write.options(**CSV_OPTIONS)
        .csv(f"{output_dir}/refetch_keys", mode="overwrite")
    )
    return queue


def field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages whose latest usable capture lacks each field or a valid JSON-LD block."""
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).filter(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    is_missing = {field: F.col(field).isNull() for field in PROFILE_FIELDS}
    is_missing["jsonld"] = F.col("block") != "ok"
    return (
        parse_profiles(pages.select("seq", "url", "html"), keep=["block"])
        .groupBy("url")
        .agg(
            *[
                F.max_by(missing, "seq").alias(field)
                for field, missing in is_missing.items()
            ]
        )
        .agg(
            F.count("*").alias("n_pages"),
            *[F.count_if(name).alias(name) for name in is_missing],
        )
        .unpivot("n_pages", list(is_missing), "field", "n_missing")
        .select("field", "n_pages", "n_missing")
    )


def coverage_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's weekly null rate alongside the previous week's rate.

    Each page counts once per week, using its latest valid capture. A spike suggests a layout change.
    """
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).filter(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    week_start = F.trunc(F.to_date("fetched_at"), "week")
    null_rates = (
        parse_profiles(pages.select("seq", "url", week_start.alias("week"), "html"))
        .filter(F.col("verdict") == "valid")
        .groupBy("week", "url")
        .agg(
            *[
                F.max_by(F.isnull(field).cast("int"), "seq").alias(field)
                for field in DRIFT_FIELDS
            ]
        )
        .groupBy("week")
        .agg(
            F.count("*").alias("n_pages"),
            *[F.avg(field).alias(field) for field in DRIFT_FIELDS],
        )
        .unpivot(["week", "n_pages"], list(DRIFT_FIELDS), "field", "missing_share")
    )
    prev_week_window = (
        Window.partitionBy("field").orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    prev_share = F.max("missing_share").over(prev_week_window).alias("prev_share")
    return null_rates.select("week", "field", "n_pages", "missing_share", prev_share)


def payload_member_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payload key's frequency and first and last occurrence, to detect field renames."""
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).filter(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    payload_keys = F.array_distinct(
        F.regexp_extract_all("payload_text", F.lit(r'"(\w++)":'))
    )
    return (
        pages.withColumn("scripts", parse_scripts(F.col("html")))
        .transform(with_payloads)
        .select(
            "seq", "url", "fetched_at", F.array_join(payload_keys, ",").alias("members")
        )
        # Captures of a page usually have the same keys, so pre-aggregate before the explode.
        .groupBy("url", "members")
        .agg(
            F.count_distinct("seq").alias("n_captures"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
        .withColumn("member", F.explode(F.split("members", ",")))
        .filter(F.col("member") != "")
        .groupBy("member")
        .agg(
            F.sum("n_captures").alias("n_captures"),
            F.count_distinct("url").alias("n_urls"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def fetch_outages(
    spark: SparkSession, data_dir: str, outage_share: float = 0.7, min_odds: float = 1e5
) -> DataFrame:
    """Detect intervals when the site was down or throttling, and count their unrecovered URLs.

    A fetch counts as failed if it got no response, status 429 or a server error. An outage is a run
    of clock hours whose fetches are at least ``min_odds`` times as likely under a failure rate of
    ``outage_share`` as under the baseline rate. Splitting an outage takes equally strong evidence
    of recovery, so an hour with few or no fetches does not split it. ``n_urls_left`` counts the
    URLs whose latest capture is still a failure from that outage.
    """
    ensure_checkpoint_dir(spark)
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    status, failed = F.col("status"), F.col("failed")
    fetches = captures.select(
        "seq",
        "url",
        "fetched_at",
        (24 * F.unix_date(F.to_date("fetched_at")) + F.hour("fetched_at")).alias(
            "hour"
        ),
        (status.isNull() | (status == 429) | (status >= 500)).alias("failed"),
    )

    hourly_stats = (
        fetches.drop("url")
        .distinct()
        .groupBy("hour")
        .agg(
            F.min(F.when(failed, F.col("fetched_at"))).alias("first_failure"),
            F.max(F.when(failed, F.col("fetched_at"))).alias("last_failure"),
            F.count("*").alias("n_captures"),
            F.count_if(failed).alias("n_failed"),
        )
        .checkpoint()
    )
    unrecovered_counts = (
        fetches.groupBy("url")
        .agg(F.max_by(F.when(failed, F.col("hour")), "seq").alias("hour"))
        .groupBy("hour")
        .agg(F.count("*").alias("n_urls_left"))
    )

    # Safe to collect: at most one row per hour, regardless of capture volume. Clamp the baseline
    # rate to avoid the extremes produced by data with no failures or nothing but an outage.
    counts = sorted(hourly_stats.select("hour", "n_captures", "n_failed").collect())
    overall_rate = sum(row.n_failed for row in counts) / max(
        sum(row.n_captures for row in counts), 1
    )
    baseline_rate = min(max(overall_rate, outage_share / 50), outage_share / 5)
    failure_llr = math.log(outage_share / baseline_rate)
    success_llr = math.log((1 - outage_share) / (1 - baseline_rate))
    hourly_scores = [
        (hour, n_failed * failure_llr + (n - n_failed) * success_llr)
        for hour, n, n_failed in counts
    ]
    outages = spark.createDataFrame(
        list(find_cusum_intervals(hourly_scores, math.log(min_odds))),
        "outage int, last_hour int",
    )
    return (
        outages.select(
            "outage", F.explode(F.sequence("outage", "last_hour")).alias("hour")
        )
        .join(hourly_stats, "hour")
        .join(unrecovered_counts, "hour", "left")
        .groupBy("outage")
        .agg(
            F.min("first_failure").alias("started_at"),
            F.max("last_failure").alias("ended_at"),
            F.sum("n_captures").alias("n_captures"),
            F.sum("n_failed").alias("n_failed"),
            F.coalesce(F.sum("n_urls_left"), F.lit(0)).alias("n_urls_left"),
        )
        .drop("outage")
    )


def find_cusum_intervals(
    hourly_scores: list[tuple[int, float]], threshold: float
) -> Iterator[tuple[int, int]]:
    """Yield the first and last hour of each interval whose scores sum to at least ``threshold``.

    Uses Page's cumulative sum (CUSUM). An interval ends at its peak, once the sum has fallen
    ``threshold`` below that peak or has dropped to zero.
    """
    start_hour = None
    end_hour = None
    cusum = 0.0
    peak = 0.0
    for hour, score in [*hourly_scores, (None, -math.inf)]:
        if start_hour is None:
            start_hour = hour
        cusum += score
        if cusum > peak:
            end_hour, peak = hour, cusum
        elif cusum <= max(peak - threshold, 0):
            if peak >= threshold:
                yield start_hour, end_hour
            start_hour, cusum, peak = None, 0.0, 0.0


def approx_distinct_urls(
    spark: SparkSession, data_dir: str, lg_buckets: int = 14
) -> DataFrame:
    """Estimate the weekly and cumulative number of distinct URLs fetched.

    Only the weekly HyperLogLog sketches are shuffled, and they are merged for the cumulative count.
    With 2^14 buckets the standard error is 0.8%.
    """
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    weekly_sketches = captures.groupBy(
        F.trunc(F.to_date("fetched_at"), "week").alias("week")
    ).agg(
        # The sketch ignores empty strings, so prefix every URL.
        F.hll_sketch_agg(F.concat(F.lit("@"), "url"), lg_buckets).alias("urls")
    )
    # The unpartitioned window is safe: it has one row per week, regardless of capture volume.
    cumulative_sketch = F.hll_union_agg("urls").over(Window.orderBy("week"))
    return weekly_sketches.select(
        "week",
        F.hll_sketch_estimate("urls").alias("urls_in_week"),
        F.hll_sketch_estimate(cumulative_sketch).alias("urls_so_far"),
    )


def approx_hot_urls(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return the URLs that account for at least ``share`` of all fetches, with estimated counts.

    Uses a frequent-items sketch instead of grouping by URL. The sketch is sized to keep the count
    error below a fifth of ``share``. Every URL at or above ``share`` is reported, and none below
    half of it.
    """
    if not 0.0001 <= share <= 1:
        raise ValueError(f"The share must be from 0.0001 to 1, not {share}.")
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    n_reported = F.lit(round(2 / share))
    n_tracked = F.lit(round(20 / share))
    return (
        captures.select("seq", "url")
        .distinct()
        .agg(
            F.count("*").alias("n_total"),
            F.call_function("approx_top_k", F.col("url"), n_reported, n_tracked).alias(
                "top"
            ),
        )
        .select("n_total", F.inline("top").alias("url", "n_captures"))
        .filter(F.col("n_captures") >= 0.75 * share * F.col("n_total"))
        .drop("n_total")
    )
