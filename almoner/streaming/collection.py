"""Streaming collection jobs: enqueue new keys, ingest new profiles, and apply upserts and deletes.

Each job reads files as they arrive and checkpoints its progress in ``output_dir``. By default it
processes the available data and returns, so a scheduler can resume it with the same ``output_dir``
and ``table``. With an ``interval`` such as ``"5 minutes"`` it keeps running instead. Spark retries
interrupted batches, and every batch here is idempotent.

If ``table`` is omitted, a job uses a scratch copy of the input directory's ``charities``. Input
paths use brace globs, because a plain path would have to be a directory rather than a single file.
"""

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.functions.skew import split_by_bloom_filter
from almoner.operators.keyed_writes import (
    apply_changes,
    row_digest,
    build_row_struct,
    with_stored_digests,
    write_if_unchanged,
)
from almoner.operators.registry import skipped_files
from almoner.plans.ingest import parse_selected_captures
from almoner.schemas import (
    BASE_URL,
    CAPTURE_SCHEMA,
    HOME_STATES,
    KEY_HEADER,
    PAGE_PATH,
    PROFILE_COLUMNS,
    PROFILE_FIELDS,
    REMOVAL_SCHEMA,
    WRITE_SCHEMA,
)
from almoner.sources.files import (
    CSV_SUFFIX,
    HIDDEN_PATTERN,
    PACKED_REGISTRY,
    get_cell_by_header,
    list_files,
    read_key_file,
    read_lines,
    read_listed_lines,
    scan_csv_lines,
)
from almoner.sources.tables import (
    MIN_PARTITIONS,
    PARTITION,
    add_columns,
    append_rows,
    create_table,
    estimate_num_partitions,
    read_partitions,
    read_partitions_for_keys,
    create_scratch_table,
)
from almoner.streaming import FILES_PER_BATCH
from almoner.streaming.logs import (
    KeyedLog,
    key_partitions,
    latest_by,
    write_hash_partitioned,
)
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

QUEUE_SCHEMA = StructType().add("ein", "string").add("url", "string")
PACKED_LINES_SCHEMA = "file_name string, line_no bigint, line_text string"
STORED_CAPTURE_SCHEMA = "ein string, seq bigint, digest binary"
TOMBSTONE_SCHEMA = "ein string, source_seq bigint"


def registry_keys_stream(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    output_dir: str | None = None,
    states: Sequence[str] = HOME_STATES,
    base_url: str = BASE_URL,
    interval: str | None = None,
) -> DataFrame:
    """Append each new key in ``states`` to ``key_queue`` once, as complete registry files arrive.

    Keys already in the table are skipped. Files that are unreadable or lack a required column are
    reported in ``skipped_files``. Spark's file source ignores names that start with an underscore
    or a dot, so the job polls for those at startup and on every interval, and tracks the processed
    ones in ``hidden_progress``. Returns the queue, with each key's page URL.
    """
    table = table or create_scratch_table(spark, f"{folder}/charities.parquet")
    output_dir = output_dir or new_work_dir(spark, "key-stream")
    queue_path = f"{output_dir}/key_queue"
    spark.range(0).to(QUEUE_SCHEMA).write.parquet(queue_path, mode="ignore")

    # Each file type has its own query, so a lock serializes access to the queue.
    queue_lock = threading.Lock()
    hidden_progress = f"{output_dir}/hidden_progress"
    seen_versions = set()
    if list_files(spark, hidden_progress, pattern="part-*"):
        seen_versions = {
            version for (version,) in spark.read.text(hidden_progress).collect()
        }

    def enqueue_keys(lines: DataFrame, batch_label: str) -> None:
        session = lines.sparkSession
        files, records = scan_csv_lines(lines)
        skipped_files(files, [KEY_HEADER, "STATE"]).write.json(
            f"{output_dir}/skipped_files/batch={batch_label}", mode="overwrite"
        )
        with queue_lock:
            session.catalog.refreshTable(table)
            queued_keys = session.read.schema(QUEUE_SCHEMA).parquet(queue_path)
            (
                records.filter(
                    (F.col("status") == "read")
                    & get_cell_by_header("STATE").isin(*states)
                )
                .select(get_cell_by_header(KEY_HEADER).alias("ein"))
                .filter(F.col("ein") != KEY_HEADER)
                .distinct()
                .join(session.table(table), "ein", "left_anti")
                .join(queued_keys, "ein", "left_anti")
                .withColumn("url", F.concat(F.lit(base_url + PAGE_PATH), "ein"))
                .write.parquet(queue_path, mode="append")
            )

    def process_file_batch(batch: DataFrame, batch_id: int) -> None:
        # The stream supplies only file paths. The contents are read in splits like any other file.
        names = {row["path"].rsplit("/", 1)[-1] for row in batch.collect()}
        enqueue_keys(
            read_lines(batch.sparkSession, folder, names, numbered=False), str(batch_id)
        )

    def process_hidden_files(*_args: object) -> None:
        hidden_files = list_files(spark, folder, pattern=HIDDEN_PATTERN + CSV_SUFFIX)
        if new_files := [
            file for file in hidden_files if file.version not in seen_versions
        ]:
            enqueue_keys(
                read_listed_lines(spark, new_files, numbered=False),
                f"hidden-{len(seen_versions)}",
            )
            versions = spark.createDataFrame(
                [(file.version,) for file in new_files], "version string"
            )
            versions.coalesce(1).write.mode("append").text(hidden_progress)
            seen_versions.update(file.version for file in new_files)

    csv_files = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .load(f"{folder}/*{CSV_SUFFIX}", maxFilesPerTrigger=FILES_PER_BATCH)
        .select("path")
    )
    packed_lines = spark.readStream.schema(PACKED_LINES_SCHEMA).parquet(
        f"{folder}/{{{PACKED_REGISTRY}}}"
    )
    writers = {
        f"{output_dir}/queue_progress": csv_files.writeStream.foreachBatch(
            process_file_batch
        ),
        f"{output_dir}/packed_progress": packed_lines.writeStream.foreachBatch(
            lambda lines, batch_id: enqueue_keys(lines, f"packed-{batch_id}")
        ),
    }
    if interval:
        timer = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
        writers[new_work_dir(spark, "clock")] = timer.writeStream.foreachBatch(
            process_hidden_files
        )

    process_hidden_files()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    queries = [
        writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir)
        for checkpoint_dir, writer in writers.items()
    ]
    try:
        # Without an interval, wait for every query. With one, stop all as soon as any terminates.
        should_stop = any if interval else all
        while not should_stop([query.awaitTermination(timeout=1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()
    return spark.read.schema(QUEUE_SCHEMA).parquet(queue_path)


def ingest_profiles_stream(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output_dir: str | None = None,
    base_url: str = BASE_URL,
    interval: str | None = None,
) -> DataFrame:
    """Ingest a profile for each listed key from its earliest valid capture (lowest ``seq``).

    Existing keys are never refreshed and failed keys stay pending. The ``stored_captures`` log
    records each row's source capture and digest. If an earlier capture arrives out of order, it
    replaces the row, but only if the row is unchanged since this stream wrote it. File order
    therefore does not matter, and updates from other jobs are never lost.

    The table, the log and the key list (read once per run) are partitioned by key. A batch reads
    only the partitions for its keys, and reads the log only for captures with a ``seq`` below the
    high-water mark. Returns the inserted rows, each with its ``seq``.
    """
    if output_dir and not table:
        raise ValueError(
            "A stream that can be resumed needs a table that lasts, not a trial copy."
        )
    table = table or create_scratch_table(
        spark, f"{data_dir}/charities.parquet", for_append=True
    )
    output_dir = output_dir or new_work_dir(spark, "ingest-stream")
    ensure_checkpoint_dir(spark)

    keys = read_key_file(spark, f"{data_dir}/key_lines.parquet").select("ein").dropna()
    keys_path = new_work_dir(spark, "listed-keys")
    n_partitions = estimate_num_partitions(keys.count())
    write_hash_partitioned(
        keys.distinct(), keys_path, "ein", n_partitions, "errorifexists"
    )
    create_table(spark, table, PROFILE_COLUMNS, n_partitions)
    capture_log = KeyedLog.open(
        spark,
        f"{output_dir}/stored_captures",
        STORED_CAPTURE_SCHEMA,
        "ein",
        latest_by("ein", "batch"),
        n_partitions,
    )
    url_prefix = base_url + PAGE_PATH

    def get_high_water_mark_path(batch_id: int) -> str:
        # Alternate between two directories so a retry can still read the previous batch's mark.
        return f"{output_dir}/highest_seq/turn_{batch_id % 2}"

    def get_pending_keys(
        batch_keys: DataFrame, highest_seq: int | None, batch_id: int
    ) -> DataFrame:
        """Return the batch's listed keys that are new or were stored from a later capture."""
        session = batch_keys.sparkSession
        partition_ids = key_partitions(batch_keys, "ein", n_partitions)
        listed_keys = read_partitions(
            session, keys_path, f"ein string, {PARTITION} int", partition_ids
        )
        stored_keys = read_partitions_for_keys(table, batch_keys).select(
            "ein", F.lit(True).alias("is_stored")
        )
        key_flags = listed_keys.select("ein", F.lit(False).alias("is_stored")).union(
            stored_keys
        )
        key_flags, _ = split_by_bloom_filter(key_flags, batch_keys, "ein")

        late_keys = batch_keys.filter(F.col("first_seq") < F.lit(highest_seq))
        log_entries = capture_log.reduce(
            capture_log.entries_of(late_keys, batch_id)
        ).select(
            "ein",
            F.col("seq").alias("stored_seq"),
            F.col("digest").alias("expected_digest"),
        )
        return (
            key_flags.groupBy("ein")
            .agg(
                F.max("is_stored").alias("is_stored"),
                F.min("is_stored").alias("is_unlisted"),
            )
            .filter(~F.col("is_unlisted"))
            .join(batch_keys, "ein")
            .join(log_entries, "ein", "left")
            .filter(~F.col("is_stored") | (F.col("first_seq") < F.col("stored_seq")))
        )

    def ingest_batch(captures: DataFrame, batch_id: int) -> None:
        session = captures.sparkSession
        is_stored = F.col("is_stored")
        batch_keys = (
            captures.filter(F.col("url").startswith(url_prefix))
            .groupBy(F.substr("url", F.lit(len(url_prefix) + 1)).alias("ein"))
            .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
            .checkpoint()
        )
        highest_seq = None
        if batch_id > 0:
            (highest_seq,) = session.read.json(
                get_high_water_mark_path(batch_id - 1), "seq bigint"
            ).first()

        pending_keys = get_pending_keys(batch_keys, highest_seq, batch_id).checkpoint()
        earliest_captures = (
            parse_selected_captures(pending_keys.select("ein"), captures, base_url)
            .filter(F.col("verdict") == "valid")
            .groupBy("ein")
            .agg(F.min_by(F.struct("seq", *PROFILE_FIELDS), "seq").alias("first"))
            .join(pending_keys, "ein")
            .filter(~is_stored | (F.col("first.seq") < F.col("stored_seq")))
            .select("ein", "first.*", "is_stored", "expected_digest")
            .checkpoint()
        )

        new_rows = earliest_captures.filter(~is_stored).select(*PROFILE_COLUMNS, "seq")
        digest = row_digest(build_row_struct(new_rows.drop("seq"), table))
        entries = new_rows.select("ein", "seq", digest.alias("digest"))
        corrections = earliest_captures.filter(is_stored)
        if batch_id > 0 and not corrections.isEmpty():
            written = write_if_unchanged(corrections.drop("seq", "is_stored"), table)
            written = written.filter(F.col("holds")).withColumnRenamed("key", "ein")
            entries = entries.union(
                corrections.join(written, "ein").select(*entries.columns)
            )

        # Write the log before the new rows so that every inserted key has a log entry.
        capture_log.append(entries, batch_id)
        append_rows(table, new_rows.drop("seq"))
        high_water_mark = F.greatest(
            F.max("last_seq"), F.lit(highest_seq).cast("bigint")
        ).alias("seq")
        batch_keys.agg(high_water_mark).write.json(
            get_high_water_mark_path(batch_id), mode="overwrite"
        )

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    (
        spark.readStream.schema(CAPTURE_SCHEMA)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(f"{data_dir}/{{page_captures.parquet}}")
        .filter(F.col("status") < 400)
        .select("seq", "url", "status", "html")
        .writeStream.foreachBatch(ingest_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output_dir}/ingest_progress")
        .awaitTermination()
    )

    spark.catalog.refreshTable(table)
    inserted_keys = capture_log.all_entries(spark).select("ein", "seq")
    return spark.table(table).join(inserted_keys, "ein").select(*PROFILE_COLUMNS, "seq")


def upsert_stream(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output_dir: str | None = None,
    interval: str | None = None,
    n_partitions: int | None = None,
) -> DataFrame:
    """Apply upserts and deletes, which may arrive out of order, to the profile table.

    Each upsert replaces the whole row. The event with the highest ``seq`` wins for each key, and
    deletes win ties. An added ``source_seq`` column identifies the event that wrote each row.
    Deletes are recorded in ``tombstones``, so a late upsert never restores a deleted key. An upsert
    with a null key is stored once. A batch reads only the partitions for its keys and rewrites
    those in which an existing row changes. ``n_partitions`` applies only to a table or log that
    this job creates, and its default depends on the table size. Returns rows with a non-null key.
    """
    if output_dir and not table:
        raise ValueError(
            "A stream that can be resumed needs a table that lasts, not a trial copy."
        )
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    output_dir = output_dir or new_work_dir(spark, "upsert-stream")
    ensure_checkpoint_dir(spark)
    create_table(spark, table, PROFILE_COLUMNS, n_partitions or MIN_PARTITIONS)
    add_columns(spark, table, StructType().add("source_seq", "long"))
    tombstones = KeyedLog.open(
        spark,
        f"{output_dir}/tombstones",
        TOMBSTONE_SCHEMA,
        "ein",
        latest_by("ein", "source_seq"),
        n_partitions or estimate_num_partitions(spark.table(table).count()),
    )

    reader = spark.readStream.option("maxFilesPerTrigger", FILES_PER_BATCH)
    upserts = reader.schema(WRITE_SCHEMA).parquet(
        f"{data_dir}/{{charity_writes.parquet}}"
    )
    deletes = reader.schema(REMOVAL_SCHEMA).parquet(
        f"{data_dir}/{{charity_removals.parquet}}"
    )
    change_events = upserts.withColumn("is_removal", F.lit(False)).unionByName(
        deletes.filter(F.col("ein").isNotNull()).withColumn("is_removal", F.lit(True)),
        allowMissingColumns=True,
    )

    def get_latest_events(events: DataFrame) -> DataFrame:
        # Null-key upserts are deduplicated by source_seq. Original rows have no seq, so any event
        # supersedes them. Existing state wins a tie with an incoming event.
        precedence = F.struct("source_seq", "is_removal", "is_known")
        return (
            events.groupBy("ein", F.when(F.col("ein").isNull(), F.col("source_seq")))
            .agg(F.max_by(F.struct("*"), precedence).alias("winner"))
            .select("winner.*")
        )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        is_removal = F.col("is_removal")
        incoming = get_latest_events(
            batch.withColumn("is_known", F.lit(False))
        ).checkpoint()
        existing = read_partitions_for_keys(table, incoming).filter(
            F.col("source_seq").isNotNull()
        )
        prior_deletes = tombstones.entries_of(incoming.dropna(subset="ein"), batch_id)
        current_state = (
            existing.select("ein", "source_seq", F.lit(False).alias("is_removal"))
            .union(prior_deletes.select("ein", "source_seq", F.lit(True)))
            .withColumn("is_known", F.lit(True))
        )
        latest = get_latest_events(
            incoming.unionByName(current_state, allowMissingColumns=True)
        )

        row = build_row_struct(incoming, table, may_have=("is_removal", "is_known"))
        changes = latest.filter(~F.col("is_known")).select(
            F.col("ein").alias("key"),
            "source_seq",
            F.when(~is_removal, row).alias("row"),
        )
        changes = with_stored_digests(changes, table, keys=incoming).checkpoint()
        deletes = changes.filter(F.col("row").isNull()).select("key", "source_seq")
        tombstones.append(deletes.withColumnRenamed("key", "ein"), batch_id)
        apply_changes(changes, table)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    (
        change_events.select(
            *PROFILE_COLUMNS, F.col("seq").alias("source_seq"), "is_removal"
        )
        .writeStream.foreachBatch(merge_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output_dir}/upsert_progress")
        .awaitTermination()
    )

    spark.catalog.refreshTable(table)
    return (
        spark.table(table)
        .filter(F.col("ein").isNotNull())
        .select(*PROFILE_COLUMNS, "source_seq")
    )
