"""Test each stream in a single run over all input, and file by file with restarts and a replay."""

import os
import threading
import time
from contextlib import contextmanager
from datetime import timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from almoner.operators.keyed_writes import write_rows
from almoner.sources.tables import (
    overwrite_partitions,
    read_rows_on_disk,
    create_scratch_table,
)
from almoner.streaming import collection, logs, monitoring, sql
from tests import page_model
from tests.ingest_model import reference_added_rows
from tests.odd_tables import START, page
from tests.support import (
    PAGE_URL,
    assert_matches_sql,
    assert_rows,
    read_json_dataset,
    read_table,
    write_table,
)


@pytest.fixture
def arrivals(tmp_path):
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def crash_and_restart(spark, monkeypatch):
    """Fail a job after its micro-batch is written but before the commit, then restart it."""
    writer_class = type(spark.readStream.format("rate").load().writeStream)
    original_foreach_batch = writer_class.foreachBatch

    def crashing_foreach_batch(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("crash made up for the test")

        return original_foreach_batch(writer, process_and_crash)

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(writer_class, "foreachBatch", crashing_foreach_batch)
            with pytest.raises(Exception, match="crash made up for the test"):
                job()
        return job()

    return run


def build_capture_batches(data_dir):
    """Split captures into three batches by ``seq``; later batches duplicate some earlier rows."""
    captures = page_model.distinct_captures(data_dir)
    boundaries = [0, len(captures) // 8, len(captures) // 2, len(captures)]
    return [
        captures[:start:3] + captures[start:end] for start, end in pairwise(boundaries)
    ]


def first_profiles(data_dir):
    profiles = page_model.valid_profiles(data_dir)
    return [profiles[row["ein"]][0] for row in reference_added_rows(data_dir)]


def reference_alerts(data_dir):
    last_rating_by_url = {}
    for capture in page_model.parsed_captures(data_dir):
        new = capture["rating"]
        if capture["verdict"] == "valid" and new is not None:
            old = last_rating_by_url.get(capture["url"], new)
            last_rating_by_url[capture["url"]] = new
            if (old > 80) != (new > 80):
                direction = "up" if new > 80 else "down"
                yield {
                    **capture,
                    "old_rating": old,
                    "new_rating": new,
                    "direction": direction,
                }


@pytest.mark.parametrize(
    "job, statement",
    [
        (collection.registry_keys_stream, sql.QUEUED_KEYS),
        (collection.upsert_stream, sql.UPSERTED_PROFILES),
        (monitoring.capture_health_stream, sql.HOURLY_RESULTS),
        (monitoring.fetch_burst_stream, sql.FETCH_BURSTS),
    ],
)
def test_stream_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_ingest_stores_first_valid_capture_per_key(spark, data_dir):
    assert_rows(
        collection.ingest_profiles_stream(spark, data_dir), first_profiles(data_dir)
    )


def test_alerts_on_every_threshold_crossing(spark, data_dir):
    assert_rows(
        monitoring.rating_alert_stream(spark, data_dir), reference_alerts(data_dir)
    )


@pytest.mark.parametrize(
    "job, statement",
    [
        (monitoring.capture_health_stream, sql.HOURLY_RESULTS),
        (monitoring.fetch_burst_stream, sql.FETCH_BURSTS),
    ],
)
def test_counts_are_correct_with_late_captures_and_restarts(
    spark, odd_dir, arrivals, output_dir, crash_and_restart, job, statement
):
    def run():
        return job(spark, str(arrivals), output_dir)

    for part, rows in enumerate(build_capture_batches(odd_dir)):
        write_table(arrivals, "page_captures", rows, part)
        result_df = crash_and_restart(run) if part == 1 else run()
    assert_matches_sql(result_df, statement, odd_dir)


def test_late_capture_merges_bursts_at_exact_session_gap(spark, arrivals, output_dir):
    def run_batch(part, *minutes):
        rows = [
            {"seq": m, "url": "u", "fetched_at": START + timedelta(minutes=m)}
            for m in minutes
        ]
        write_table(arrivals, "page_captures", rows, part)
        bursts = monitoring.fetch_burst_stream(
            spark, str(arrivals), output_dir
        ).collect()
        return [row.n_captures for row in sorted(bursts)]

    assert run_batch(0, 60, 90, 150, 180, 211) == [2, 2]
    assert run_batch(1, 241) == [2, 2, 2]
    assert run_batch(2, 120) == [5, 2]


@pytest.mark.parametrize(
    "job, statement",
    [
        (monitoring.capture_health_stream, sql.HOURLY_RESULTS),
        (monitoring.fetch_burst_stream, sql.FETCH_BURSTS),
    ],
)
def test_old_day_partitions_are_not_read_or_rewritten(
    spark, arrivals, output_dir, job, statement
):
    def run_batch(part, *minutes):
        rows = [
            {"seq": m, "url": "u", "fetched_at": START + timedelta(minutes=m)}
            for m in minutes
        ]
        write_table(arrivals, "page_captures", rows, part)
        return job(spark, str(arrivals), output_dir)

    # The second burst ends just before midnight; the next file extends it into the following day.
    midnight = 5 * 24 * 60 - START.minute
    run_batch(0, 0, 10, midnight - 20, midnight - 10)
    old_files = Path(output_dir).glob(f"*/day={START.date()}/part-*")
    contents = {file: file.read_bytes() for file in old_files}
    for file in contents:
        file.write_bytes(b"spoilt for the test")

    run_batch(1, midnight - 10, midnight + 10)
    assert contents and all(
        file.read_bytes() == b"spoilt for the test" for file in contents
    )
    for file, content in contents.items():
        file.write_bytes(content)
    result_df = job(spark, str(arrivals), output_dir)
    assert_matches_sql(result_df, statement, arrivals)


def test_failed_partition_overwrite_preserves_existing_rows(spark, output_dir):
    df = spark.range(4).withColumn("day", F.col("id") % 2)
    overwrite_partitions(df, output_dir, "day", [0, 1])
    failing_df = df.withColumn(
        "id", F.when(F.col("id") == 3, F.raise_error("stop")).otherwise(9)
    )
    with pytest.raises(Exception, match="stop"):
        overwrite_partitions(failing_df, output_dir, "day", [0, 1])
    assert sorted(spark.read.parquet(output_dir).collect()) == df.collect()


@pytest.mark.parametrize("files_per_batch", [1, 2])
def test_out_of_order_files_produce_same_rows_at_any_batch_size(
    spark, arrivals, monkeypatch, files_per_batch
):
    monkeypatch.setattr(collection, "FILES_PER_BATCH", files_per_batch)
    monkeypatch.setattr(monitoring, "FILES_PER_BATCH", files_per_batch)
    scores = {1: 70, 2: 75, 3: 90, 4: 95, 6: 60, 8: 85}
    for part, seqs in enumerate([(2, 4, 8), (1, 3, 4, 6)]):
        pages = [
            {
                "seq": n,
                "fetched_at": START + timedelta(days=n // 2),
                "html": page(score=scores[n]),
            }
            for n in seqs
        ]
        captures = [{**row, "url": PAGE_URL + "1", "status": 200} for row in pages]
        write_table(arrivals, "page_captures", captures, part)
        os.utime(
            arrivals / "page_captures.parquet" / f"part-{part}.parquet", (part, part)
        )
    write_table(arrivals, "key_lines", [{"line_no": 1, "line_text": "1"}])
    write_table(arrivals, "charities", [])

    alerts = monitoring.rating_alert_stream(spark, str(arrivals)).drop("url")
    assert sorted(alerts.collect()) == [
        (3, 75, 90, "up"),
        (6, 95, 60, "down"),
        (8, 60, 85, "up"),
    ]
    added_df = collection.ingest_profiles_stream(spark, str(arrivals))
    assert added_df.select("ein", "seq", "rating").collect() == [("1", 1, 70)]


def test_alerts_are_correct_with_restarts_and_duplicate_captures(
    spark, odd_dir, arrivals, output_dir, crash_and_restart, monkeypatch
):
    monkeypatch.setattr(logs, "COMPACT_EVERY", 2)

    def run():
        return monitoring.rating_alert_stream(spark, str(arrivals), output_dir)

    for part, rows in enumerate(build_capture_batches(odd_dir)):
        write_table(arrivals, "page_captures", rows, part)
        alerts = crash_and_restart(run) if part == 1 else run()
    assert_rows(alerts, reference_alerts(odd_dir))


def test_ingest_stream_does_not_insert_duplicate_keys(
    spark, odd_dir, arrivals, output_dir, crash_and_restart, monkeypatch
):
    monkeypatch.setattr(logs, "COMPACT_EVERY", 2)
    table = create_scratch_table(spark, f"{odd_dir}/charities.parquet", for_append=True)
    write_table(arrivals, "key_lines", read_table(odd_dir, "key_lines"))

    def run():
        return collection.ingest_profiles_stream(
            spark, str(arrivals), table, output_dir
        )

    for part, rows in enumerate(build_capture_batches(odd_dir)):
        write_table(arrivals, "page_captures", rows, part)
        added_df = crash_and_restart(run) if part == 1 else run()
    assert_rows(added_df, first_profiles(odd_dir))
    assert_rows(
        spark.table(table), read_table(odd_dir, "charities") + first_profiles(odd_dir)
    )


def write_rating_captures(input_dir, part, *captures):
    """Write ``(seq, ein, score)`` tuples as page captures, with ten ``seq`` values per day."""
    rows = [
        {
            "seq": seq,
            "url": PAGE_URL + ein,
            "fetched_at": START + timedelta(days=seq // 10),
            "status": 200,
            "html": page(score=score),
        }
        for seq, ein, score in captures
    ]
    write_table(input_dir, "page_captures", rows, part)


@contextmanager
def spoilt(files):
    """Temporarily corrupt files so that any job that reads one of them fails."""
    contents = {file: file.read_bytes() for file in files}
    assert contents
    for file in contents:
        file.write_bytes(b"spoilt for the test")
    yield
    for file, content in contents.items():
        file.write_bytes(content)


def test_late_capture_updates_only_unmodified_rows(
    spark, database, arrivals, output_dir, crash_and_restart
):
    table = f"{database}.charities"
    write_table(
        arrivals, "key_lines", [{"line_no": n, "line_text": str(n)} for n in (1, 2)]
    )

    def run():
        return collection.ingest_profiles_stream(
            spark, str(arrivals), table, output_dir
        )

    write_rating_captures(arrivals, 0, (5, "1", 50), (6, "2", 60))
    run()
    write_rows(spark.createDataFrame([(1, "2", 99.0)], ["seq", "ein", "rating"]), table)
    write_rating_captures(arrivals, 1, (1, "1", 10), (2, "2", 20))
    added_df = crash_and_restart(run).select("ein", "rating", "seq")
    assert sorted(added_df.collect()) == [("1", 10, 1), ("2", 99, 6)]


def test_ingest_batch_prunes_log_and_table_partitions(
    spark, database, arrivals, output_dir, monkeypatch
):
    table = f"{database}.charities"
    keys = [str(number) for number in range(20)]
    write_table(
        arrivals, "key_lines", [{"line_no": int(key), "line_text": key} for key in keys]
    )

    def run():
        return collection.ingest_profiles_stream(
            spark, str(arrivals), table, output_dir
        )

    write_rating_captures(arrivals, 0, *[(100 + int(key), key, 50) for key in keys])
    run()
    (partition,) = logs.key_partitions(
        spark.createDataFrame([("7",)], ["ein"]), "ein", 16
    )
    log_files = list(Path(output_dir, "stored_captures").rglob("part-*"))
    table_files = [
        Path(uri.removeprefix("file:")) for uri in spark.table(table).inputFiles()
    ]
    other_files = [
        f for f in log_files + table_files if f"={partition}/part-" not in str(f)
    ]

    with spoilt(log_files):
        write_rating_captures(arrivals, 1, (200, "7", 60))
        run()
    with spoilt(other_files):
        write_rating_captures(arrivals, 2, (1, "7", 70))
        run()
    ratings = dict(run().select("ein", "rating").collect())
    assert ratings == dict.fromkeys(keys, 50) | {"7": 70}


def test_alerts_are_append_only_unless_retracted(spark, arrivals, output_dir):
    def run_batch(part, *captures):
        write_rating_captures(arrivals, part, *captures)
        alerts = monitoring.rating_alert_stream(spark, str(arrivals), output_dir)
        return sorted(row.seq for row in alerts.collect()), set(alerts.inputFiles())

    seqs, first_files = run_batch(
        0, (1, "1", 70), (2, "1", 90), (11, "2", 70), (14, "2", 90)
    )
    assert seqs == [2, 14]
    with spoilt(Path(output_dir, "ratings").rglob("part-*")):
        seqs, files = run_batch(1, (14, "2", 90), (15, "2", 60))
    assert seqs == [2, 14, 15] and first_files < files

    seqs, last_files = run_batch(2, (12, "2", 85))
    assert seqs == [2, 12, 15] and len(last_files & files) == 1


def test_upsert_handles_out_of_order_rows(
    spark, odd_dir, arrivals, output_dir, crash_and_restart
):
    table = create_scratch_table(spark, f"{odd_dir}/charities.parquet", n_partitions=3)

    def run():
        return collection.upsert_stream(spark, str(arrivals), table, output_dir)

    for part in range(3):
        for name in ("charity_writes", "charity_removals"):
            write_table(arrivals, name, read_table(odd_dir, name)[part::3], part)
        upserted_df = crash_and_restart(run) if part == 1 else run()
    assert_matches_sql(upserted_df, sql.UPSERTED_PROFILES, odd_dir)

    writes_by_seq = {row["seq"]: row for row in read_table(odd_dir, "charity_writes")}
    rows = [*read_table(odd_dir, "charities"), *writes_by_seq.values()]
    null_key_rows = [
        {**row, "source_seq": row.get("seq")} for row in rows if row["ein"] is None
    ]
    stored_df = spark.table(table)
    assert_rows(stored_df.filter(stored_df["ein"].isNull()), null_key_rows)


def test_backlog_is_merged_in_batches_without_stale_rows_on_disk(
    spark, odd_dir, arrivals, monkeypatch
):
    write_table(arrivals, "charities", read_table(odd_dir, "charities"))
    for part in range(4):
        for name in ("charity_writes", "charity_removals"):
            write_table(arrivals, name, read_table(odd_dir, name)[part::4], part)
    monkeypatch.setattr(collection, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(logs, "COMPACT_EVERY", 2)

    table = create_scratch_table(spark, f"{arrivals}/charities.parquet")
    upserted_df = collection.upsert_stream(spark, str(arrivals), table)
    assert_matches_sql(upserted_df, sql.UPSERTED_PROFILES, arrivals)
    assert read_rows_on_disk(spark, table).count() == spark.table(table).count()


def test_incoming_csv_files_queue_each_key_once(
    spark, odd_dir, arrivals, output_dir, crash_and_restart, monkeypatch
):
    table = create_scratch_table(spark, f"{odd_dir}/charities.parquet")
    stored_key = read_table(odd_dir, "charities")[0]["ein"]

    def run():
        return collection.registry_keys_stream(spark, str(arrivals), table, output_dir)

    assert run().count() == 0
    (arrivals / "a b%.csv").write_text(
        f"EIN,STATE\n1,MI\n1,GA\n2,NY\n{stored_key},MI\n,MI\n"
    )
    (arrivals / "cut.csv").write_text('EIN,STATE\n3,MI\n"4,MI\n')
    assert [row.ein for row in crash_and_restart(run).collect()] == ["1"]

    (arrivals / "b.csv").write_text("STATE,EIN\nGA,1\nGA,5\nMI,EIN\n")
    (arrivals / "_c.csv").write_text("STATE,EIN\nGA,5\nMI,6\n")
    assert sorted(row.ein for row in run().collect()) == ["1", "5", "6"]
    skipped_files = read_json_dataset(f"{output_dir}/skipped_files")
    assert [row["file_name"] for row in skipped_files] == ["cut.csv"]

    with monkeypatch.context() as patch:
        patch.delattr(collection, "read_listed_lines")
        assert run().count() == 3


def test_running_key_stream_discovers_hidden_files(
    spark, odd_dir, arrivals, output_dir
):
    table = create_scratch_table(spark, f"{odd_dir}/charities.parquet")
    args = (spark, str(arrivals), table, output_dir)
    thread = threading.Thread(
        target=collection.registry_keys_stream,
        args=args,
        kwargs={"interval": "1 second"},
    )
    thread.start()
    while thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)
    try:
        (arrivals.parent / "late.csv").write_text("EIN,STATE\n7,MI\n")
        (arrivals / "_late.csv").hardlink_to(arrivals.parent / "late.csv")
        deadline, queued_rows = time.monotonic() + 120, []
        while not queued_rows and thread.is_alive() and time.monotonic() < deadline:
            queued_rows = spark.read.parquet(f"{output_dir}/key_queue").collect()
    finally:
        for query in spark.streams.active:
            query.stop()
        thread.join()
    assert queued_rows == [("7", PAGE_URL + "7")]


def test_stream_keeps_running_with_trigger_interval(spark, arrivals, output_dir):
    write_table(
        arrivals, "page_captures", [{"seq": 1, "url": "u", "fetched_at": START}], 0
    )
    results = []
    thread = threading.Thread(
        target=lambda: results.append(
            monitoring.capture_health_stream(
                spark, str(arrivals), output_dir, "1 second"
            )
        )
    )
    thread.start()
    while thread.is_alive() and not spark.streams.active:
        time.sleep(0.1)
    (query,) = spark.streams.active
    try:
        query.processAllAvailable()
        write_table(
            arrivals.parent,
            "page_captures",
            [{"seq": 2, "url": "u", "fetched_at": START}],
        )
        new_file = arrivals / "page_captures.parquet" / "part-1.parquet"
        new_file.hardlink_to(arrivals.parent / "page_captures.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
        thread.join()
    assert results[0].collect() == [(START.replace(minute=0), "no_response", 2)]


@pytest.mark.parametrize(
    "job",
    [
        monitoring.capture_health_stream,
        monitoring.rating_alert_stream,
        monitoring.fetch_burst_stream,
    ],
)
def test_stream_starts_with_empty_input_dir(spark, arrivals, job):
    assert job(spark, str(arrivals)).collect() == []


@pytest.mark.parametrize(
    "job", [collection.ingest_profiles_stream, collection.upsert_stream]
)
def test_rejects_persistent_checkpoint_for_scratch_table(
    spark, odd_dir, output_dir, job
):
    with pytest.raises(ValueError, match="table that lasts"):
        job(spark, odd_dir, output_dir=output_dir)
