"""Maintenance pipelines that chain individual jobs against the live profile table.

Each step reads the table by name and commits before the next one starts, so an interrupted run
leaves a readable table with no duplicate keys. If ``table`` is omitted, a job runs against a
scratch copy of the ``charities`` snapshot in ``data_dir``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.skew import N_SALTS, split_by_bloom_filter
from almoner.operators.database import (
    export_tables,
    fill_budget_geography,
    standardize_table,
)
from almoner.operators.extraction import parse_profiles
from almoner.operators.graphs import related_charity_groups, resolve_redirects
from almoner.operators.keyed_writes import (
    apply_journal,
    compute_journal_effects,
    remove_charities,
)
from almoner.operators.reconciliation import prune_delisted
from almoner.operators.registry import registry_state_keys
from almoner.plans.ingest import (
    FAILURES,
    resolve_key_outcomes,
    ingest,
    refresh_stored_profiles,
)
from almoner.schemas import (
    BASE_URL,
    HIGH_RATING_THRESHOLD,
    HOME_STATES,
    KEY_HEADER,
    PAGE_PATH,
    PROFILE_COLUMNS,
    PROFILE_FIELDS,
)
from almoner.sources.files import CSV_OPTIONS, glob_literal, read_key_file
from almoner.sources.tables import (
    append_rows,
    create_table_from,
    estimate_num_partitions,
    read_rows_on_disk,
    create_scratch_table,
    unique_key,
)
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

CYCLE_REPORT_SCHEMA = (
    "stage_no int, stage string, n_rows bigint, n_high_rated bigint, n_retry bigint, "
    "n_already_stored bigint, n_storable bigint, n_registered_stored bigint"
)
DIRECTORY_COLUMNS = "ein id name rating cause website phone budget geography".split()
WEEKLY_REPORT_SCHEMA = (
    "week date, n_calls bigint, n_added bigint, n_changed bigint, n_removed bigint, "
    "n_rows bigint, n_rows_on_disk bigint"
)


def run_collection_cycle(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest new keys, refresh stored profiles, apply the journal, then prune delisted charities.

    If ``table`` does not exist, it is created from the ``charities`` snapshot. Metrics are
    collected before the first stage and after each stage: total, highly rated and registered rows,
    and listed keys that are already stored, storable or failing. Keys that still fail at the end
    are written to the ``retry_keys`` key file. Returns the metrics from ``cycle_report``.

    The outcome of a key's captures does not depend on the table, so each listed or stored key is
    resolved once and the result is reused for the ingest, the refresh and all metrics.
    """
    table = _get_or_create_table(spark, data_dir, table)
    output_dir = output_dir or new_work_dir(spark, "cycle")
    ensure_checkpoint_dir(spark)
    writes = spark.read.parquet(f"{data_dir}/charity_writes.parquet")
    removals = spark.read.parquet(f"{data_dir}/charity_removals.parquet")
    registry = spark.read.parquet(f"{data_dir}/registry_master.parquet")

    spark.catalog.refreshTable(table)
    key_outcomes = ingest(
        spark,
        f"{data_dir}/key_lines.parquet",
        f"{data_dir}/page_captures.parquet",
        unlisted=spark.table(table),
    )
    key_outcomes = key_outcomes.checkpoint()
    listed_keys = key_outcomes.filter(F.col("n_lines") > 0)
    registered = (
        registry.select("ein", F.lit(True).alias("is_registered")).dropna().distinct()
    )
    key_status = (
        listed_keys.select("ein", "outcome")
        .join(registered, "ein", "full")
        .checkpoint()
    )
    outcome = F.col("outcome")
    is_stored = F.col("is_stored").isNotNull()

    def with_stored_flag(df: DataFrame) -> DataFrame:
        stored_keys = (
            spark.table(table).select("ein", F.lit(True).alias("is_stored")).dropna()
        )
        return df.join(stored_keys, "ein", "left")

    def collect_table_metrics() -> tuple[int, ...]:
        # Exclude NaN, which Spark treats as greater than any number.
        is_high_rated = (F.col("rating") > HIGH_RATING_THRESHOLD) & ~F.isnan("rating")
        live_rows = spark.table(table).select(
            "ein", "rating", F.lit(True).alias("is_stored")
        )
        # Unlike a join, groupBy partially aggregates null-key rows before they shuffle to one task.
        key_metrics = (
            live_rows.unionByName(key_status, allowMissingColumns=True)
            .groupBy("ein")
            .agg(
                F.count_if(is_stored).alias("n_rows"),
                F.count_if(is_high_rated).alias("n_high_rated"),
                F.bool_or(outcome.isin(*FAILURES)).alias("fails"),
                F.bool_or(outcome.isNotNull()).alias("is_listed"),
                F.bool_or(outcome == "stored").alias("is_storable"),
                F.bool_or("is_registered").alias("is_registered"),
            )
        )
        n_rows = F.col("n_rows")
        counts = key_metrics.agg(
            F.sum(n_rows),
            F.sum("n_high_rated"),
            F.count_if(F.col("fails") & (n_rows == 0)),
            F.sum(F.when(F.col("is_listed"), n_rows)),
            F.count_if(F.col("is_storable") & (n_rows == 0)),
            F.sum(F.when(F.col("is_registered"), n_rows)),
        )
        return tuple(count or 0 for count in counts.first())

    def insert_new_profiles() -> None:
        path = f"{output_dir}/key_outcomes"
        masked_cols = {
            name: F.when(~is_stored, F.col(name)) for name in ("seq", *PROFILE_FIELDS)
        }
        (
            with_stored_flag(listed_keys)
            .withColumns(masked_cols)
            .withColumn(
                "outcome", F.when(is_stored, "already_stored").otherwise(outcome)
            )
            .drop("is_stored")
            .write.parquet(path, mode="overwrite")
        )
        new_rows = spark.read.parquet(path).filter(outcome == "stored")
        append_rows(table, new_rows.select(*PROFILE_COLUMNS))

    stages = {
        "start": lambda: spark.catalog.refreshTable(table),
        "ingest": insert_new_profiles,
        "refresh": lambda: refresh_stored_profiles(
            spark, data_dir, table, decided=key_outcomes
        ),
        "journal": lambda: apply_journal(writes, removals, table, output_dir),
        "prune": lambda: prune_delisted(spark, data_dir, table),
    }
    report_rows = []
    for stage_no, (stage, run_stage) in enumerate(stages.items()):
        run_stage()
        report_rows.append((stage_no, stage, *collect_table_metrics()))
    (
        with_stored_flag(key_status.filter(outcome.isin(*FAILURES)))
        .filter(~is_stored)
        .select(F.col("ein").alias(KEY_HEADER))
        .write.options(**CSV_OPTIONS)
        .csv(f"{output_dir}/retry_keys", mode="overwrite")
    )

    report_path = f"{output_dir}/cycle_report"
    report = spark.createDataFrame(report_rows, CYCLE_REPORT_SCHEMA)
    report.coalesce(1).write.parquet(report_path, mode="overwrite")
    return spark.read.parquet(report_path)


def maintain_table_in_place(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply the writes and removals in ``data_dir`` to the table in place, in weekly batches.

    If ``table`` does not exist, it is created from the ``charities`` snapshot. Weeks start on
    Monday, and each week's calls form one `apply_journal` batch. Returns ``weekly_report``, with
    per-week counts of distinct calls, added, changed and removed keys, live rows, and rows on disk.
    The last two differ only if an interrupted write has left orphan files.
    """
    table = _get_or_create_table(spark, data_dir, table)
    output_dir = output_dir or new_work_dir(spark, "maintenance")
    writes = spark.read.parquet(f"{data_dir}/charity_writes.parquet")
    removals = spark.read.parquet(f"{data_dir}/charity_removals.parquet")

    # Partition the calls by week up front so that each batch scans only its own partition.
    calls_path = new_work_dir(spark, "calls")
    is_removal = F.col("is_removal")
    calls = (
        writes.withColumn("is_removal", F.lit(False))
        .unionByName(
            removals.withColumn("is_removal", F.lit(True)), allowMissingColumns=True
        )
        .withColumn(
            "week",
            F.date_sub(F.to_date("called_at"), F.weekday(F.to_date("called_at"))),
        )
    )
    calls.hint("rebalance", "week").write.parquet(calls_path, partitionBy="week")
    calls = spark.read.schema(calls.schema).parquet(calls_path)
    weekly_counts = calls.groupBy("week").agg(F.count_distinct("seq", is_removal))
    calls_per_week = dict(sorted(weekly_counts.collect()))

    # A call's effect follows from the previous call, even across weeks, so one pass computes all.
    effects_path = new_work_dir(spark, "effects")
    effects = compute_journal_effects(
        calls.filter(~is_removal),
        calls.filter(is_removal),
        table,
        batch_by=["week"],
        n_slices=estimate_num_partitions(sum(calls_per_week.values())),
    )
    effects = effects.filter(F.col("week").isNotNull() & (F.col("effect") != "none"))
    effects.hint("rebalance", "week").write.parquet(effects_path, partitionBy="week")
    effects = spark.read.schema(effects.schema).parquet(effects_path)
    # Removals are no-ops unless `ein` is the unique key, so other tables compute effects per batch.
    has_ein_key = unique_key(spark, table) == "ein"

    report_rows = []
    for week, n_calls in calls_per_week.items():
        batch = calls.filter(F.col("week") == week)
        changes = apply_journal(
            batch.filter(~is_removal).select(*writes.columns),
            batch.filter(is_removal).select(*removals.columns),
            table,
            f"{output_dir}/weeks/{week}",
            effects.filter(F.col("week") == week) if has_ein_key else None,
        )
        change_counts = changes.filter(F.col("key").isNotNull()).agg(
            *[
                F.count_if(F.col("change") == kind)
                for kind in ("added", "changed", "removed")
            ]
        )
        row_counts = _count_live_and_on_disk(spark, table)
        report_rows.append((week, n_calls, *change_counts.first(), *row_counts))

    report_path = f"{output_dir}/weekly_report"
    report = spark.createDataFrame(report_rows, WEEKLY_REPORT_SCHEMA)
    report.coalesce(1).write.parquet(report_path, mode="overwrite")
    return spark.read.parquet(report_path)


def publish_directory(
    spark: SparkSession,
    data_dir: str,
    registry_folder: str | None = None,
    table: str | None = None,
    output_dir: str | None = None,
    states: Sequence[str] = HOME_STATES,
) -> DataFrame:
    """Build and publish the directory of profiles and their groups from a registry release.

    If ``table`` does not exist, it is created from the ``charities`` snapshot. The job standardizes
    the table, ingests the release's keys for ``states``, deletes removed keys and populates the
    standard columns. It then overwrites ``json_export`` in ``output_dir`` with the profiles and
    their groups, and writes the row count of each to ``export_counts``.

    Returns the profiles as read back from the export, with their groups and an ``is_new`` flag.
    """
    table = _get_or_create_table(spark, data_dir, table)
    output_dir = output_dir or new_work_dir(spark, "directory")

    standardize_table(spark, table)
    registry_state_keys(
        spark, registry_folder or data_dir, "EIN", "STATE", states, output_dir
    )
    key_file = f"{output_dir}/combined_EIN_filtered_by_STATE"
    outcomes = ingest(
        spark, key_file, f"{data_dir}/page_captures.parquet", table, output_dir
    )
    remove_charities(spark, data_dir, table)
    # This re-standardizes the table in the same rewrite, populating id and cause for the new rows.
    fill_budget_geography(spark, data_dir, table)

    tables = {
        "charities": spark.table(table),
        "charity_groups": related_charity_groups(spark, data_dir, table),
    }
    exported = {
        entry.table_name: spark.read.schema(entry.schema).json(glob_literal(entry.path))
        for entry in export_tables(tables, output_dir, spark).collect()
    }
    profiles, groups = (exported[name] for name in tables)
    counts = [(name, df.count()) for name, df in exported.items()]
    counts = spark.createDataFrame(counts, "table_name string, n_rows bigint")
    counts.coalesce(1).write.json(f"{output_dir}/export_counts", mode="overwrite")

    added = outcomes.filter(F.col("outcome") == "stored").select(
        "ein", F.lit(True).alias("is_new")
    )
    has_null_key = F.col("ein").isNull()
    return (
        profiles.filter(~has_null_key)
        .join(added, "ein", "left")
        .join(groups, "ein", "left")
        .unionByName(profiles.filter(has_null_key), allowMissingColumns=True)
        .fillna({"is_new": False})
        .withColumn("budget", F.col("budget").try_cast("bigint"))
        .select(*DIRECTORY_COLUMNS, "is_new", "group_ein", "group_size")
    )


def recover_redirected_keys(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output_dir: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Recover listed keys that fail ingestion by loading profiles from their redirect targets.

    Each profile is parsed from the latest capture of the final URL, on any host, and stored under
    the listed key, even if several keys redirect to the same page. The outcome for each redirected
    key is written to ``redirect_outcomes``: ``stored``, or the reason the redirect chain or page
    failed. Returns the inserted rows with their ``final_url``, ``hops`` and capture ``seq``.
    """
    table = table or create_scratch_table(
        spark, f"{data_dir}/charities.parquet", for_append=True
    )
    outcomes_path = (
        f"{output_dir or new_work_dir(spark, 'redirects')}/redirect_outcomes"
    )
    ensure_checkpoint_dir(spark)
    spark.catalog.refreshTable(table)
    keys = read_key_file(spark, f"{data_dir}/key_lines.parquet")
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")

    redirects = (
        keys.select("ein", F.concat(F.lit(base_url + PAGE_PATH), "ein").alias("url"))
        .distinct()
        .join(resolve_redirects(spark, data_dir, base_url=base_url), "url")
        .select("ein", F.col("outcome").alias("chain"), "final_url", "hops")
        .checkpoint()
    )
    outcomes = resolve_key_outcomes(
        redirects.select("ein"), captures, spark.table(table), base_url
    )
    failed_keys = outcomes.filter(F.col("outcome").isin(*FAILURES))
    candidates = redirects.join(failed_keys, "ein", "left_semi").checkpoint()

    final_urls = candidates.filter(F.col("chain") == "page").select(
        F.col("final_url").alias("url")
    )
    latest_captures = (
        captures.groupBy("url")
        .agg(F.max("seq").alias("seq"))
        .join(final_urls.distinct(), "url")
        .select("seq", F.col("url").alias("final_url"))
        .checkpoint()
    )
    pages, _ = split_by_bloom_filter(
        captures.select("seq", "html"), latest_captures, "seq"
    )
    profiles = parse_profiles(pages).distinct().join(latest_captures, "seq")

    # Salt the join key to avoid skew, since many keys may redirect to the same page.
    salted_keys = candidates.withColumn("salt", F.pmod(F.hash("ein"), N_SALTS))
    salted_profiles = (
        salted_keys.select("final_url", "salt").distinct().join(profiles, "final_url")
    )
    outcome = F.coalesce(
        F.when(F.col("verdict") == "valid", "stored"), "verdict", "chain"
    )
    (
        salted_keys.join(salted_profiles, ["final_url", "salt"], "left")
        .select(*PROFILE_COLUMNS, "final_url", "hops", "seq", outcome.alias("outcome"))
        .write.parquet(outcomes_path, mode="overwrite")
    )

    new_rows = (
        spark.read.parquet(outcomes_path)
        .filter(F.col("outcome") == "stored")
        .drop("outcome")
    )
    append_rows(table, new_rows.select(*PROFILE_COLUMNS))
    return new_rows


def _count_live_and_on_disk(spark: SparkSession, table: str) -> tuple[int, int]:
    """Return the live and on-disk row counts of ``table`` after a completed write.

    Unless an interrupted write has left orphan files, both cover the same files and share a count.
    """
    live_rows = spark.table(table)
    on_disk_rows = read_rows_on_disk(spark, table)
    n_on_disk = on_disk_rows.count()
    has_same_files = set(live_rows.inputFiles()) == set(on_disk_rows.inputFiles())
    return n_on_disk if has_same_files else live_rows.count(), n_on_disk


def _get_or_create_table(spark: SparkSession, data_dir: str, table: str | None) -> str:
    """Return ``table``, creating it from ``charities`` if missing, or a scratch copy if None."""
    snapshot_path = f"{data_dir}/charities.parquet"
    if table is None:
        return create_scratch_table(spark, snapshot_path, for_append=True)
    if not spark.catalog.tableExists(table):
        create_table_from(
            spark.read.parquet(snapshot_path).select(*PROFILE_COLUMNS), table
        )
    return table
