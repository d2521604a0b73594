"""Ingest a profile for every listed key that is not yet in the profile table.

    key file -> drop stored keys -> find each key's captured pages -> extract -> append

Keys are matched exactly, and a profile's key always comes from the key list, never from the page.
A run only appends keys missing from the table, so it can be stopped and restarted at any point,
and every run retries the failed keys.

Jobs that take a ``data_dir`` read their inputs from it as Parquet tables. Jobs that modify the
profile table use a scratch copy of that directory's ``charities`` unless ``table`` is given.
Read-only jobs use that snapshot, or the live ``table`` if one is given.
"""

import codecs
from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

import pandas as pd
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.skew import (
    N_SALTS,
    fits_broadcast,
    split_by_bloom_filter,
    repartition_if_few_splits,
)
from almoner.operators.extraction import parse_profiles
from almoner.operators.keyed_writes import apply_changes, row_digest
from almoner.operators.registry import registry_state_keys
from almoner.schemas import (
    BASE_URL,
    HIGH_RATING_THRESHOLD,
    HOME_STATES,
    KEY_HEADER,
    PAGE_PATH,
    PROFILE_COLUMNS,
    PROFILE_FIELDS,
)
from almoner.sources.files import (
    CSV_OPTIONS,
    LEADING_BYTE_ORDER_MARK,
    PAGE_SUFFIX,
    read_key_file,
    read_saved_pages,
)
from almoner.sources.tables import (
    MIN_PARTITIONS,
    append_rows,
    create_table,
    estimate_num_partitions,
    create_scratch_table,
)
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

# Possible ingest outcomes for a key.
FAILURES = ("no_page", "parse_error", "no_name")
OUTCOMES = ("already_stored", *FAILURES, "stored")

# A second scan of the captures is worthwhile if it can skip parsing at least this many pages and
# this fraction of the rescanned pages. Parsing a page costs roughly as much as reading twenty.
MIN_SKIPPED_PAGES = 50_000
MIN_SKIPPED_SHARE = 0.05

# Charsets by byte-order mark (BOM), and fallbacks if neither the BOM nor the declared one works.
BOM_CHARSETS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16le",
    codecs.BOM_UTF16_BE: "utf-16be",
}
FALLBACK_CHARSETS = ("utf-8", "windows-1252")

# Python codecs that are not character sets.
NON_CHARSET_CODECS = (
    "charmap",
    "idna",
    "punycode",
    "raw-unicode-escape",
    "undefined",
    "unicode-escape",
)


def ingest(
    spark: SparkSession,
    key_file: str,
    captures_path: str,
    table: str | None = None,
    output_dir: str | None = None,
    *,
    base_url: str = BASE_URL,
    fetched_before: datetime | None = None,
    from_key: str | None = None,
    until_key: str | None = None,
    unlisted: DataFrame | None = None,
) -> DataFrame:
    """Append profiles for the keys in ``key_file`` to ``table``, creating the table if needed.

    Returns the result of `resolve_key_outcomes` and writes it to ``key_outcomes`` in
    ``output_dir``. Without a table, this is a dry run that writes neither profiles nor outcomes.
    A new table's partition count is estimated from the key file. ``fetched_before`` excludes later
    captures, so a run is reproducible while captures keep arriving. ``from_key`` (inclusive) and
    ``until_key`` (exclusive) limit the run to a key range. A dry run also resolves each ``ein`` in
    ``unlisted``.
    """
    keys = read_key_file(spark, key_file)
    captures = spark.read.parquet(captures_path)
    if table is not None and not spark.catalog.tableExists(table):
        create_table(
            spark, table, PROFILE_COLUMNS, estimate_num_partitions(keys.count())
        )
    if fetched_before is not None:
        cutoff = F.lit(fetched_before.isoformat()).cast("timestamp_ntz")
        captures = captures.where(F.col("fetched_at") < cutoff)
    if from_key is not None:
        keys = keys.where(F.col("ein") >= from_key)
        captures = captures.where(F.col("url") >= base_url + PAGE_PATH + from_key)
    if until_key is not None:
        keys = keys.where(F.col("ein") < until_key)
        captures = captures.where(F.col("url") < base_url + PAGE_PATH + until_key)
    if table is None:
        return resolve_key_outcomes(keys, captures, None, base_url, unlisted)

    spark.catalog.refreshTable(table)
    stored = spark.table(table)
    # The outcomes depend on the table, so materialize them before appending to it.
    outcomes_path = f"{output_dir or new_work_dir(spark, 'ingest')}/key_outcomes"
    resolved = resolve_key_outcomes(keys, captures, stored, base_url)
    resolved.write.parquet(outcomes_path, mode="overwrite")
    outcomes = spark.read.schema(resolved.schema).parquet(outcomes_path)

    new_rows = outcomes.where(F.col("outcome") == "stored").select(*PROFILE_COLUMNS)
    append_rows(table, new_rows)
    return outcomes


def ingest_in_batches(
    spark: SparkSession,
    key_file: str,
    captures_path: str,
    table: str,
    n_batches: int,
    output_dir: str | None = None,
    *,
    base_url: str = BASE_URL,
    fetched_before: datetime | None = None,
) -> Iterator[DataFrame]:
    """Run `ingest` over ``n_batches`` key ranges, yielding the outcomes after each commit.

    Batches run lazily as the caller iterates, and an interrupted run loses at most one batch of
    work. Every page is still parsed only once, and if the archive is sorted by URL, each batch
    also reads only its own range.
    """
    output_dir = output_dir or new_work_dir(spark, "ingest")
    boundaries = [f"{batch * 10**9 // n_batches:09d}" for batch in range(1, n_batches)]
    for batch, (from_key, until_key) in enumerate(pairwise([None, *boundaries, None])):
        yield ingest(
            spark,
            key_file,
            captures_path,
            table,
            f"{output_dir}/batch_{batch}",
            base_url=base_url,
            fetched_before=fetched_before,
            from_key=from_key,
            until_key=until_key,
        )


def resolve_key_outcomes(
    keys: DataFrame,
    captures: DataFrame,
    stored: DataFrame | None,
    base_url: str = BASE_URL,
    unlisted: DataFrame | None = None,
) -> DataFrame:
    """Return ``n_lines``, ``outcome``, source capture ``seq`` and profile per listed ``ein``.

    A key that is not ``already_stored`` is ``stored`` from its latest valid capture, even if later
    captures failed. If none is valid, its latest capture determines the failure outcome. Older
    captures are parsed only if the latest yields no profile, unless there are too few of them to
    justify a second scan.

    Each ``ein`` in ``unlisted`` is resolved in the same scans but does not add to ``n_lines``.
    """
    ensure_checkpoint_dir(keys.sparkSession)
    lines = keys.select("ein", F.lit(1).alias("n_lines"))
    if unlisted is not None:
        lines = lines.unionByName(unlisted.select("ein", F.lit(0).alias("n_lines")))

    prefix = base_url + PAGE_PATH
    success_seq = F.when(F.col("status") < 400, F.col("seq"))
    key_stats = (
        captures.where(F.col("url").startswith(prefix))
        .select(F.substr("url", F.lit(len(prefix) + 1)).alias("ein"), "seq", "status")
        .unionByName(lines.where(F.col("ein").isNotNull()), allowMissingColumns=True)
        .groupBy("ein")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.count("seq").alias("n_captures"),
            F.max("seq").alias("last_seq"),
            F.count(success_seq).alias("n_successes"),
            F.max(success_seq).alias("last_success"),
        )
    )
    if stored is None:
        key_stats = key_stats.withColumn("is_stored", F.lit(False))
    else:
        existing_keys = stored.select("ein", F.lit(True).alias("is_stored"))
        key_stats = key_stats.join(existing_keys, "ein", "left").fillna(
            {"is_stored": False}
        )

    is_listed = F.col("n_lines").isNotNull()
    metrics = Observation()
    needs_parsing = is_listed & ~F.col("is_stored") & F.col("last_success").isNotNull()
    key_stats = key_stats.observe(
        metrics,
        F.sum("n_captures").alias("n_captures"),
        F.sum(F.when(needs_parsing, F.col("n_successes") - 1)).alias("n_older"),
    )
    listed_keys = key_stats.where(is_listed).drop("n_captures").checkpoint()
    pending_keys = listed_keys.where(needs_parsing)

    ok_captures = captures.where(F.col("status") < 400)
    is_valid = F.col("verdict") == "valid"
    n_captures = metrics.get["n_captures"] or 0
    n_older = metrics.get["n_older"] or 0
    if n_older < max(MIN_SKIPPED_PAGES, MIN_SKIPPED_SHARE * n_captures):
        parsed = parse_selected_captures(
            pending_keys.select("ein"), ok_captures, base_url
        )
    else:
        latest_seqs = pending_keys.select(F.col("last_success").alias("seq"))
        parsed = parse_selected_captures(
            latest_seqs, ok_captures, base_url
        ).checkpoint()
        unresolved_keys = (
            pending_keys.where(F.col("n_successes") > 1)
            .join(parsed.where(~is_valid).select("ein").distinct(), "ein")
            .select("ein")
            .checkpoint()
        )
        parsed = parsed.unionByName(
            parse_selected_captures(unresolved_keys, ok_captures, base_url)
        )

    profile = F.when(is_valid, F.struct(*PROFILE_FIELDS)).alias("profile")
    best_captures = (
        parsed.groupBy("ein")
        .agg(
            F.max_by(
                F.struct("seq", "verdict", profile), F.struct(is_valid, "seq")
            ).alias("best")
        )
        .select("ein", "best.*")
    )
    is_pending = ~F.col("is_stored")
    outcome = (
        F.when(~is_pending, "already_stored")
        .when(is_valid, "stored")
        .when(F.col("seq") == F.col("last_seq"), F.col("verdict"))
        .otherwise("no_page")
    )
    seq = F.when(
        is_pending, F.when(is_valid, F.col("seq")).otherwise(F.col("last_seq"))
    )
    return (
        pending_keys.join(best_captures, "ein", "left")
        # The remaining keys avoid the shuffle and land in files that readers of new rows can skip.
        .unionByName(listed_keys.where(~needs_parsing), allowMissingColumns=True)
        .withColumns({"outcome": outcome, "seq": seq})
        .select("ein", "n_lines", "outcome", "seq", "profile.*")
    )


def parse_selected_captures(
    filter_keys: DataFrame, captures: DataFrame, base_url: str = BASE_URL
) -> DataFrame:
    """Parse the selected captures into ``ein``, ``seq``, profile fields and ``verdict``.

    ``filter_keys`` has a single column, ``ein`` or ``seq``. Unusable captures get the verdict
    ``no_page``. No join shuffles the HTML: if ``filter_keys`` is too large to broadcast, a Bloom
    filter is used instead. The caller must drop its false positives from the narrow result.
    """
    prefix, (join_key,) = base_url + PAGE_PATH, filter_keys.columns
    is_usable = F.coalesce(
        (F.col("status") < 400) & (F.col("html") != ""), F.lit(False)
    )
    pages = captures.where(F.col("url").startswith(prefix)).select(
        F.substr("url", F.lit(len(prefix) + 1)).alias("ein"),
        "seq",
        is_usable.alias("is_usable"),
        F.when(is_usable, F.col("html")).alias("html"),
    )
    if fits_broadcast(filter_keys):
        pages = pages.join(F.broadcast(filter_keys), join_key, "left_semi")
    else:
        pages, _ = split_by_bloom_filter(pages, filter_keys, join_key)
    verdict = F.when(F.col("is_usable"), F.col("verdict")).otherwise("no_page")
    profiles = parse_profiles(repartition_if_few_splits(pages, scan=captures))
    return profiles.withColumn("verdict", verdict).drop("is_usable")


def ingest_profiles(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run `ingest` on the key list and captures in ``data_dir`` and return the updated table."""
    table = table or create_scratch_table(
        spark, f"{data_dir}/charities.parquet", for_append=True
    )
    key_file = f"{data_dir}/key_lines.parquet"
    captures_path = f"{data_dir}/page_captures.parquet"
    ingest(spark, key_file, captures_path, table, output_dir)
    return spark.table(table)


def preview_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each listed key's profile and source capture without storing anything."""
    outcomes = ingest(
        spark, f"{data_dir}/key_lines.parquet", f"{data_dir}/page_captures.parquet"
    )
    return outcomes.where(F.col("outcome") == "stored").select(*PROFILE_COLUMNS, "seq")


def simulate_ingest_recovery(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2025, 4, 14)
) -> DataFrame:
    """Simulate a recovery on a scratch table and report which run stored each new key.

    Run 1 reads the captures fetched before ``first_run_at``. It is stopped after the first of two
    batches and restarted. Run 2 reads all captures: it retries failed keys and leaves stored keys
    unchanged, even if they have newer pages.
    """
    table = create_scratch_table(
        spark, f"{data_dir}/charities.parquet", for_append=True
    )
    inputs = (
        spark,
        f"{data_dir}/key_lines.parquet",
        f"{data_dir}/page_captures.parquet",
        table,
    )

    before_stop = next(
        ingest_in_batches(*inputs, n_batches=2, fetched_before=first_run_at)
    )
    after_restart = ingest(*inputs, fetched_before=first_run_at)
    first_run = before_stop.unionByName(after_restart).withColumn("run_no", F.lit(1))
    second_run = ingest(*inputs).withColumn("run_no", F.lit(2))

    inserted = first_run.unionByName(second_run).where(F.col("outcome") == "stored")
    return inserted.select("ein", "run_no", "seq").join(
        spark.table(table).select("ein", "name", "rating"), "ein"
    )


def ingest_top_rated_from_registry(
    spark: SparkSession,
    data_dir: str,
    registry_folder: str | None = None,
    table: str | None = None,
    states: Sequence[str] = HOME_STATES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest the organizations in ``states`` and return the new ones that are highly rated.

    Builds the key file from the registry release in ``registry_folder`` (default: ``data_dir``)
    and ingests all of its keys, regardless of rating.
    """
    table = table or create_scratch_table(
        spark, f"{data_dir}/charities.parquet", for_append=True
    )
    output_dir = output_dir or new_work_dir(spark, "ingest")

    registry_state_keys(
        spark, registry_folder or data_dir, "EIN", "STATE", states, output_dir
    )
    key_file = f"{output_dir}/combined_EIN_filtered_by_STATE"
    outcomes = ingest(
        spark, key_file, f"{data_dir}/page_captures.parquet", table, output_dir
    )

    return (
        spark.table(table)
        .where(F.col("rating") > HIGH_RATING_THRESHOLD)
        .join(outcomes.where(F.col("outcome") == "stored"), "ein", "left_semi")
        .select("ein", "name", "rating")
    )


def scan_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``<key>_html.txt`` files in ``folder`` as a DataFrame of keys and text.

    A leading BOM is stripped. Invalid UTF-8 bytes become replacement characters, and
    ``valid_utf8`` is false for files that contain any.
    """
    files = read_saved_pages(spark, folder)
    file_name = F.col("file_name")
    text = F.col("content").cast("string")
    return files.where(
        file_name.endswith(PAGE_SUFFIX) & (file_name != PAGE_SUFFIX)
    ).select(
        F.left(file_name, F.length(file_name) - len(PAGE_SUFFIX)).alias("ein"),
        F.octet_length("content").cast("bigint").alias("n_bytes"),
        F.is_valid_utf8(text).alias("valid_utf8"),
        F.regexp_replace(F.make_valid_utf8(text), LEADING_BYTE_ORDER_MARK, "").alias(
            "html"
        ),
    )


def transcode_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the pages in ``folder`` with `decode_saved_pages` and extract name and mission."""
    pages = decode_saved_pages(spark, folder).withColumn("text", F.col("html"))
    return parse_profiles(pages).select(
        "ein", "declared", "charset", F.col("text").alias("html"), "name", "mission"
    )


def decode_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ``<key>_html.txt`` files in ``folder``, detecting each file's ``charset``.

    Uses the first charset that decodes the whole file, in this order: the BOM's charset, the one
    ``declared`` in the first meta tag that specifies one, UTF-8, Windows-1252. The BOM is stripped.
    If all fail, ``charset`` is null and the text is decoded as in `scan_saved_pages`.
    """

    def decode_page(
        content: bytes, declared: str | None
    ) -> tuple[str | None, str | None]:
        bom = next((bom for bom in BOM_CHARSETS if content.startswith(bom)), b"")
        for charset in filter(
            None, [BOM_CHARSETS.get(bom), declared, *FALLBACK_CHARSETS]
        ):
            try:
                if codecs.lookup(charset).name not in NON_CHARSET_CODECS:
                    # Re-encode to reject the lone surrogates that some charsets can produce.
                    content.decode(charset).encode()
                    return charset, content.removeprefix(bom).decode(charset)
            except (LookupError, UnicodeError):
                continue
        return None, None

    # Spark's built-in decode supports only a few charsets and fails the query on an invalid byte.
    @F.pandas_udf("charset string, html string")
    def decode(contents: pd.Series, declared: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(decode_page, contents, declared), columns=["charset", "html"]
        )

    file_name = F.col("file_name")
    content = F.col("content")
    meta_tags = F.regexp_extract_all(
        F.decode(content, "ISO-8859-1"), F.lit(r"(?i)<meta[\s/][^>]*+"), 0
    )
    declared = F.regexp_extract(
        F.array_join(meta_tags, ">"), r"""(?i)charset=["']?([\w-]*)""", 1
    )
    utf8_text = F.make_valid_utf8(content.cast("string"))
    html = F.coalesce(
        "decoded.html", F.regexp_replace(utf8_text, LEADING_BYTE_ORDER_MARK, "")
    )
    return (
        read_saved_pages(spark, folder)
        .where(file_name.endswith(PAGE_SUFFIX) & (file_name != PAGE_SUFFIX))
        .withColumn("declared", F.nullif(F.lower(declared), F.lit("")))
        .withColumn("decoded", decode(content, "declared"))
        .select(
            F.left(file_name, F.length(file_name) - len(PAGE_SUFFIX)).alias("ein"),
            F.octet_length(content).cast("bigint").alias("n_bytes"),
            "declared",
            "decoded.charset",
            html.alias("html"),
        )
    )


def ingest_saved_pages(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    output_dir: str | None = None,
    transcode: bool = False,
) -> DataFrame:
    """Ingest saved page files offline, taking keys from file names, and return the new rows.

    Files are read as UTF-8, or with `decode_saved_pages` if ``transcode`` is set. Files whose key
    is already stored are skipped. The outcome of every other file, including those that yield no
    profile, is written to ``saved_page_outcomes``.
    """
    table = table or create_scratch_table(
        spark, f"{folder}/charities.parquet", for_append=True
    )
    outcomes_path = f"{output_dir or new_work_dir(spark, 'ingest')}/saved_page_outcomes"
    create_table(spark, table, PROFILE_COLUMNS, MIN_PARTITIONS)
    spark.catalog.refreshTable(table)
    stored = spark.table(table).select("ein")

    # Find pending keys from file names alone, so shuffle joins carry profiles but never the HTML.
    pages = (
        decode_saved_pages(spark, folder)
        if transcode
        else scan_saved_pages(spark, folder)
    )
    if fits_broadcast(stored):
        profiles = parse_profiles(pages.join(F.broadcast(stored), "ein", "left_anti"))
    else:
        ensure_checkpoint_dir(spark)
        pending_keys = (
            pages.select("ein").join(stored.dropna(), "ein", "left_anti").checkpoint()
        )
        candidate_pages, _ = split_by_bloom_filter(pages, pending_keys, "ein")
        profiles = parse_profiles(candidate_pages).join(pending_keys, "ein")
    outcome = (
        F.when(F.col("n_bytes") == 0, "no_page")
        .when(F.col("verdict") == "valid", "stored")
        .otherwise(F.col("verdict"))
    )
    profiles = profiles.withColumn("outcome", outcome).drop("verdict")
    profiles.write.parquet(outcomes_path, mode="overwrite")

    outcomes = spark.read.parquet(outcomes_path)
    new_rows = outcomes.where(F.col("outcome") == "stored").select(*PROFILE_COLUMNS)
    append_rows(table, new_rows)
    return new_rows


def refresh_stored_profiles(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    base_url: str = BASE_URL,
    decided: DataFrame | None = None,
) -> DataFrame:
    """Overwrite each stored profile from its latest valid capture, including null values.

    No key is added or removed, and only partitions with an updated row are rewritten. Returns every
    row with a non-null key, along with its source capture and an ``outcome``: ``updated``,
    ``unchanged``, or ``kept`` if the key has no valid capture.

    Pass ``decided`` to reuse the profiles from an `ingest` dry run instead of rereading the pages.
    That run must have covered every stored key and used the same captures.
    """
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    ensure_checkpoint_dir(spark)
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    spark.catalog.refreshTable(table)
    stored = spark.table(table)
    keyed_rows = stored.where(F.col("ein").isNotNull())

    profile = F.struct(*PROFILE_FIELDS)
    if decided is None:
        latest_profiles = (
            parse_selected_captures(
                keyed_rows.select("ein"),
                captures.where(F.col("status") < 400),
                base_url,
            )
            .where(F.col("verdict") == "valid")
            .groupBy("ein")
            .agg(F.max("seq").alias("seq"), F.max_by(profile, "seq").alias("fresh"))
        )
    else:
        valid_profiles = decided.where(F.col("outcome") == "stored")
        latest_profiles = valid_profiles.select("ein", "seq", profile.alias("fresh"))
    stored_profile = F.struct(*PROFILE_FIELDS)
    outcome = (
        F.when(F.col("fresh").isNull(), "kept")
        .when(F.col("fresh") == stored_profile, "unchanged")
        .otherwise("updated")
    )
    refreshed = (
        keyed_rows.withColumn("stored_digest", row_digest(F.struct(*stored.columns)))
        .join(latest_profiles, "ein", "left")
        .withColumns({"outcome": outcome, "fresh": F.coalesce("fresh", stored_profile)})
        .withColumns({field: F.col("fresh")[field] for field in PROFILE_FIELDS})
        .drop("fresh")
        .checkpoint()
    )

    row = F.struct(*stored.columns).alias("row")
    apply_changes(
        refreshed.select(F.col("ein").alias("key"), row, "stored_digest"), table
    )
    return refreshed.select(*PROFILE_COLUMNS, "seq", "outcome")


def scan_key_list(
    spark: SparkSession,
    data_dir: str,
    key_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read keys from ``key_file`` or the list in ``data_dir``, skipping header and blank lines.

    Duplicate keys are kept. Lines with malformed CSV quoting are written to ``broken_key_lines``.
    """
    output_dir = output_dir or new_work_dir(spark, "ingest")
    lines = read_key_file(
        spark, key_file or f"{data_dir}/key_lines.parquet", numbered=True
    )
    malformed_lines = lines.where(F.col("broken")).select("line_no", "line_text")
    malformed_lines.write.json(f"{output_dir}/broken_key_lines", mode="overwrite")
    return lines.where(F.col("ein").isNotNull()).select("line_no", "ein")


def stored_keys(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the table's keys to the key file ``stored_keys`` so that a fetcher can skip them."""
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    output_dir = output_dir or new_work_dir(spark, "ingest")
    keys = spark.table(table).where(F.col("ein") != "").select("ein")
    keys.toDF(KEY_HEADER).write.options(**CSV_OPTIONS).csv(
        f"{output_dir}/stored_keys", "overwrite"
    )
    return keys


def get_pending_keys(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Return the key list lines whose key is not yet stored, with the page URL to fetch.

    If ``table`` does not exist yet, every key is pending.
    """
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    keys = read_key_file(spark, f"{data_dir}/key_lines.parquet").where(
        F.col("ein").isNotNull()
    )
    if spark.catalog.tableExists(table):
        # Salt the join key to avoid skew, since one hot key may dominate the list.
        salted = keys.withColumn("salt", F.pmod(F.hash("line_no"), N_SALTS))
        existing_keys = (
            salted.select("ein", "salt")
            .distinct()
            .join(spark.table(table).select("ein"), "ein")
        )
        keys = salted.join(existing_keys, ["ein", "salt"], "left_anti")
    return keys.select(
        "line_no", "ein", F.concat(F.lit(base_url + PAGE_PATH), "ein").alias("url")
    )


def join_latest_captures(
    spark: SparkSession, data_dir: str, base_url: str = BASE_URL
) -> DataFrame:
    """Join each listed key, stored or not, to its latest usable capture. Follows no redirects."""
    keys = read_key_file(spark, f"{data_dir}/key_lines.parquet")
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")

    prefix = base_url + PAGE_PATH
    page = F.struct(
        "seq", "status", F.octet_length("html").cast("bigint").alias("n_bytes")
    )
    latest_captures = (
        captures.where(F.col("url").startswith(prefix))
        .where((F.col("status") < 400) & (F.col("html") != ""))
        .select(
            F.substr("url", F.lit(len(prefix) + 1)).alias("ein"), page.alias("page")
        )
        .groupBy("ein")
        .agg(F.max("page").alias("page"))
    )
    listed_keys = keys.where(F.col("ein").isNotNull()).select("ein").distinct()
    return listed_keys.join(latest_captures, "ein", "left").select(
        "ein", F.col("page").isNotNull().alias("has_page"), "page.*"
    )


def get_ingest_outcomes(
    spark: SparkSession,
    data_dir: str,
    base_url: str = BASE_URL,
    table: str | None = None,
) -> DataFrame:
    """Return the outcome a run would give each listed key and the capture that determines it."""
    keys = read_key_file(spark, f"{data_dir}/key_lines.parquet")
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    stored = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )
    return resolve_key_outcomes(keys, captures, stored, base_url).select(
        "ein", "outcome", "seq"
    )


def build_ingest_report(
    spark: SparkSession,
    data_dir: str,
    base_url: str = BASE_URL,
    table: str | None = None,
) -> DataFrame:
    """Count the keys and key lines that a run would assign to each of the five outcomes."""
    keys = read_key_file(spark, f"{data_dir}/key_lines.parquet")
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    stored = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )

    # Conditional aggregation reports zero for outcomes that a groupBy would omit.
    counts = [
        F.struct(
            F.lit(outcome).alias("outcome"),
            F.count_if(F.col("outcome") == outcome).alias("n_keys"),
            F.sum(F.when(F.col("outcome") == outcome, F.col("n_lines"))).alias(
                "n_lines"
            ),
        )
        for outcome in OUTCOMES
    ]
    return (
        resolve_key_outcomes(keys, captures, stored, base_url)
        .agg(F.array(*counts).alias("counts"))
        .select(F.inline("counts"))
        .fillna({"n_lines": 0})
    )


def write_retry_queue(
    spark: SparkSession,
    data_dir: str,
    base_url: str = BASE_URL,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Write the failed keys to the key file ``retry_keys`` and return their fetch history.

    ``streak`` counts the most recent consecutive attempts with the same status, which
    distinguishes a permanently missing page from a transient outage.
    """
    output_dir = output_dir or new_work_dir(spark, "ingest")
    keys = read_key_file(spark, f"{data_dir}/key_lines.parquet")
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    stored = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )

    failed_keys = (
        resolve_key_outcomes(keys, captures, stored, base_url)
        .where(F.col("outcome").isin(*FAILURES))
        .select("ein", "outcome")
        .checkpoint()
    )
    (
        failed_keys.select(F.col("ein").alias(KEY_HEADER))
        .write.options(**CSV_OPTIONS)
        .csv(f"{output_dir}/retry_keys", mode="overwrite")
    )

    prefix = base_url + PAGE_PATH
    attempts = captures.where(F.col("url").startswith(prefix)).select(
        F.substr("url", F.lit(len(prefix) + 1)).alias("ein"),
        F.pmod(F.hash("seq"), N_SALTS).alias("salt"),
        "seq",
        "status",
        "fetched_at",
    )
    # The streak starts after the latest attempt with a different status. Pre-aggregating limits
    # each window to one row per salt and status, however often a page was fetched.
    key_window = Window.partitionBy("ein")
    status_differs = ~F.col("status").eqNullSafe(F.col("last.status"))
    streak_starts = (
        attempts.groupBy("ein", "salt", "status")
        .agg(F.max(F.struct("seq", "status", "fetched_at")).alias("newest"))
        .withColumn("last", F.max("newest").over(key_window))
        .withColumn(
            "break_seq",
            F.max(F.when(status_differs, F.col("newest.seq"))).over(key_window),
        )
        .select("ein", "salt", "last", "break_seq")
        .distinct()
    )
    in_streak = F.col("break_seq").isNull() | (F.col("seq") > F.col("break_seq"))
    fetch_history = (
        attempts.select("ein", "salt", "seq")
        .distinct()
        .join(streak_starts, ["ein", "salt"])
        .groupBy("ein")
        .agg(
            F.count("*").alias("n_attempts"),
            F.max("last.status").alias("last_status"),
            F.max("last.fetched_at").alias("last_fetched_at"),
            F.count_if(in_streak).alias("streak"),
        )
    )
    return failed_keys.join(fetch_history, "ein", "left").fillna(
        0, ["n_attempts", "streak"]
    )
