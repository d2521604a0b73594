from datetime import date, timedelta
from unittest.mock import Mock

import pytest

from almoner.operators import keyed_writes
from almoner.plans import ingest, upkeep
from almoner.schemas import PROFILE_COLUMNS
from almoner.sources.tables import open_table, create_scratch_table
from tests.odd_tables import START, page
from tests.support import (
    PAGE_URL,
    assert_rows,
    read_csv_dataset,
    read_json_dataset,
    read_table,
    write_table,
)


def write_tables(data_dir, **tables):
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def make_line_rows(*lines):
    return [
        {"file_name": "a.csv", "line_no": n, "line_text": line}
        for n, line in enumerate(lines)
    ]


def make_captures(*responses):
    return [
        {
            "seq": seq,
            "url": url if "://" in url else PAGE_URL + url,
            "fetched_at": START,
            "status": status,
            "redirect_to" if status == 301 else "html": content,
        }
        for seq, (url, status, content) in enumerate(responses)
    ]


def test_collection_cycle_reports_live_table_counts_per_stage(
    spark, database, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        charities=[
            {"ein": "1", "rating": 50.0},
            {"ein": "2", "rating": 90.0},
            {"ein": None},
        ],
        key_lines=make_line_rows("1", "3", "3", "4", "5"),
        page_captures=make_captures(
            ("1", 200, page(score=85)), ("3", 200, page()), ("4", 404, "")
        ),
        charity_writes=[{"seq": 1, "ein": "4", "rating": 10.0}],
        charity_removals=[{"seq": 2, "ein": "3"}],
        registry_master=[{"row_id": n, "ein": str(n)} for n in (1, 2, 3)],
        registry_lines=make_line_rows("EIN", "1", "3"),
    )
    table = f"{database}.charities"
    report = upkeep.run_collection_cycle(spark, data_dir, table, f"{data_dir}/out")

    metrics = "n_rows n_high_rated n_retry n_already_stored n_storable n_registered_stored".split()
    assert report.columns == ["stage_no", "stage", *metrics]
    assert [dtype for _, dtype in report.dtypes] == ["int", "string"] + ["bigint"] * 6
    assert sorted(report.collect()) == [
        (0, "start", 3, 1, 2, 1, 1, 2),
        (1, "ingest", 4, 2, 2, 2, 0, 3),
        (2, "refresh", 4, 3, 2, 2, 0, 3),
        (3, "journal", 4, 2, 1, 2, 1, 2),
        (4, "prune", 3, 1, 1, 2, 1, 1),
    ]
    assert spark.table(table).columns == list(PROFILE_COLUMNS)
    assert open_table(spark, table).n_partitions > 1
    ratings = dict(spark.table(table).select("ein", "rating").collect())
    assert ratings == {"1": 85, "4": 10, None: None}
    assert read_csv_dataset(f"{data_dir}/out/retry_keys") == [{"EIN": "5"}]


def test_collection_cycle_parses_pages_once_for_ingest_and_refresh(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        charities=[
            {"ein": ein, "rating": 1.0} for ein in ("listed", "unlisted", "pageless")
        ],
        key_lines=make_line_rows("listed", "new"),
        page_captures=make_captures(
            ("listed", 200, page(score=10)),
            ("new", 200, page(score=20)),
            ("unlisted", 200, page(score=30)),
            ("unlisted", 200, "no profile"),
        ),
        charity_writes=[],
        charity_removals=[],
        registry_master=[],
        registry_lines=[],
    )
    parsed_seqs = []
    original_parse_profiles = ingest.parse_profiles

    def parse_profiles_spy(pages_df):
        parsed_seqs.extend(row.seq for row in pages_df.collect())
        return original_parse_profiles(pages_df)

    monkeypatch.setattr(ingest, "parse_profiles", parse_profiles_spy)
    table = create_scratch_table(
        spark, f"{data_dir}/charities.parquet", for_append=True
    )
    upkeep.run_collection_cycle(spark, data_dir, table, f"{data_dir}/out")

    ratings = dict(spark.table(table).select("ein", "rating").collect())
    assert ratings == {"listed": 10, "new": 20, "unlisted": 30, "pageless": 1}
    outcomes = spark.read.parquet(f"{data_dir}/out/key_outcomes").select(
        "ein", "n_lines", "outcome"
    )
    assert sorted(outcomes.collect()) == [
        ("listed", 1, "already_stored"),
        ("new", 1, "stored"),
    ]
    assert sorted(parsed_seqs) == [0, 1, 2, 3]


@pytest.mark.usefixtures("as_if_large")
def test_collection_cycle_counts_every_row_with_null_or_duplicate_key(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        charities=[{"ein": "1", "rating": 50.0}, {"ein": None, "rating": 90.0}] * 2
        + [{"ein": "", "rating": float("nan")}],
        key_lines=make_line_rows("1", "2", None),
        page_captures=make_captures(
            ("1", 200, page(score=85)), ("", 200, page(score=95))
        )
        * 2,
        charity_writes=[],
        charity_removals=[{"seq": 1, "ein": "1"}],
        registry_master=[
            {"row_id": n, "ein": ein} for n, ein in enumerate(["1", "1", None])
        ],
        registry_lines=[],
    )
    assert sorted(upkeep.run_collection_cycle(spark, data_dir).collect()) == [
        (0, "start", 5, 2, 1, 2, 0, 2),
        (1, "ingest", 5, 2, 1, 2, 0, 2),
        (2, "refresh", 5, 5, 1, 2, 0, 2),
        (3, "journal", 3, 3, 1, 0, 1, 0),
        (4, "prune", 3, 3, 1, 0, 1, 0),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_redirected_keys_are_ingested_from_final_url(spark, tmp_path):
    external_url = "http://other.test/about"
    captures = make_captures(
        (external_url, 200, page(name="Old")),
        (external_url, 200, page(name="Moved")),
        ("stored", 301, external_url),
        ("direct", 301, external_url),
        ("chained", 301, "/ein/direct"),
        ("unlisted", 301, external_url),
        ("storable", 200, page()),
        ("storable", 301, external_url),
        ("looping", 301, "/ein/looping"),
        ("lost", 301, "/ein/nowhere"),
        ("target", 200, page()),
        ("target", 200, "no profile"),
        ("nameless", 301, "/ein/target"),
    )
    keys = make_line_rows(
        "stored",
        "direct",
        "direct",
        "chained",
        "storable",
        "looping",
        "lost",
        "nameless",
    )
    data_dir = write_tables(
        tmp_path,
        charities=[{"ein": "stored"}],
        key_lines=keys,
        page_captures=captures * 2,
    )
    table = create_scratch_table(
        spark, f"{data_dir}/charities.parquet", for_append=True
    )

    added_df = upkeep.recover_redirected_keys(spark, data_dir, table, f"{data_dir}/out")
    assert added_df.columns == [*PROFILE_COLUMNS, "final_url", "hops", "seq"]
    assert [dtype for _, dtype in added_df.dtypes[-2:]] == ["int", "bigint"]
    assert sorted(
        added_df.select("ein", "name", "final_url", "hops", "seq").collect()
    ) == [
        ("chained", "Moved", external_url, 2, 1),
        ("direct", "Moved", external_url, 1, 1),
    ]

    assert (
        upkeep.recover_redirected_keys(
            spark, data_dir, table, f"{data_dir}/out"
        ).count()
        == 0
    )
    outcomes = spark.read.parquet(f"{data_dir}/out/redirect_outcomes").select(
        "ein", "outcome"
    )
    expected_failures = {
        "looping": "too_many",
        "lost": "uncaptured",
        "nameless": "no_name",
    }
    assert dict(outcomes.collect()) == expected_failures
    stored_keys = sorted(row.ein for row in spark.table(table).collect())
    assert stored_keys == ["chained", "direct", "stored"]


def reference_weekly_reports(data_dir):
    """Yield the expected weekly reports by replaying the journal against an in-memory dict."""
    stored = read_table(data_dir, "charities")
    rows = {row["ein"]: repr([row[name] for name in PROFILE_COLUMNS]) for row in stored}
    rows.pop(None, None)
    n_null_keys = len(stored) - len(rows)
    weeks = {}
    policies = (b"REPLACE", b"IGNORE", b"ABORT")
    for is_delete, name in enumerate(["charity_writes", "charity_removals"]):
        for entry in read_table(data_dir, name):
            day = entry["called_at"].date()
            weeks.setdefault(day - timedelta(day.weekday()), {})[
                entry["seq"], is_delete
            ] = entry

    for week, entries in sorted(weeks.items()):
        old_rows = dict(rows)
        for (_, is_delete), entry in sorted(entries.items()):
            policy = entry.get("on_conflict")
            policy = b"REPLACE" if policy is None else policy.encode().upper()
            if is_delete:
                rows.pop(entry["ein"], None)
            elif policy in policies and entry["ein"] is None:
                n_null_keys += 1
            elif policy == b"REPLACE" or (
                policy in policies and entry["ein"] not in rows
            ):
                rows[entry["ein"]] = repr([entry[name] for name in PROFILE_COLUMNS])
        yield {
            "week": week,
            "n_calls": len(entries),
            "n_added": len(rows.keys() - old_rows.keys()),
            "n_changed": sum(
                rows[ein] != old_rows[ein] for ein in rows.keys() & old_rows.keys()
            ),
            "n_removed": len(old_rows.keys() - rows.keys()),
            "n_rows": len(rows) + n_null_keys,
            "n_rows_on_disk": len(rows) + n_null_keys,
        }


def test_weekly_batches_match_reference_and_leave_no_stale_rows_on_disk(
    spark, data_dir
):
    assert_rows(
        upkeep.maintain_table_in_place(spark, data_dir),
        reference_weekly_reports(data_dir),
    )


def test_weekly_batch_ends_on_sunday_and_reports_net_changes(spark, database, tmp_path):
    def make_entries(*rows):
        return [
            {"seq": n, "ein": ein, "called_at": START + timedelta(day)}
            for n, ein, day in rows
        ]

    monday = 7 - START.weekday()
    data_dir = write_tables(
        tmp_path,
        charities=[{"ein": "1", "rating": 5.0}, {"ein": "2"}],
        charity_writes=make_entries(
            (1, "1", monday - 1), (3, "2", monday), (4, "3", monday)
        ),
        charity_removals=make_entries(
            (2, "2", monday), (5, "3", monday + 6), (5, "3", monday + 6)
        ),
    )
    table = f"{database}.charities"
    report = sorted(upkeep.maintain_table_in_place(spark, data_dir, table).collect())
    assert [row[1:] for row in report] == [(1, 0, 1, 0, 2, 2), (4, 0, 0, 0, 2, 2)]
    assert all(date.weekday(row.week) == 0 for row in report)


def make_journal_entry(seq, ein, week, **fields):
    return {
        "seq": seq,
        "ein": ein,
        "called_at": START + timedelta(weeks=week),
        **fields,
    }


def test_journal_entries_are_sorted_once_for_all_weeks(spark, tmp_path, monkeypatch):
    # Week order is the reverse of seq order: key 1 is deleted, written, then rejected on conflict.
    data_dir = write_tables(
        tmp_path,
        charities=[{"ein": "1", "name": "Stored"}],
        charity_writes=[
            make_journal_entry(1, "1", 2, on_conflict="ABORT", name="Refused"),
            make_journal_entry(2, "1", 1, on_conflict="IGNORE", name="Written"),
        ],
        charity_removals=[make_journal_entry(3, "1", 0)],
    )
    with_neighbours_spy = Mock(wraps=keyed_writes.with_neighbours)
    monkeypatch.setattr(keyed_writes, "with_neighbours", with_neighbours_spy)
    table = create_scratch_table(
        spark, f"{data_dir}/charities.parquet", for_append=True
    )
    report = sorted(
        upkeep.maintain_table_in_place(
            spark, data_dir, table, f"{data_dir}/out"
        ).collect()
    )

    assert [row[2:] for row in report] == [
        (0, 0, 1, 0, 0),
        (1, 0, 0, 1, 1),
        (0, 0, 0, 1, 1),
    ]
    assert spark.table(table).select("ein", "name").collect() == [("1", "Written")]
    errors = [read_json_dataset(f"{data_dir}/out/weeks/{row.week}") for row in report]
    assert errors == [
        [],
        [],
        [{"seq": 1, "ein": "1", "on_conflict": "ABORT", "error": "refused"}],
    ]
    assert with_neighbours_spy.call_count == 1


@pytest.mark.usefixtures("as_if_large")
def test_weekly_batches_handle_null_and_duplicate_keys(spark, tmp_path):
    writes = [
        make_journal_entry(1, "1", 0, name="New"),
        make_journal_entry(2, None, 0),
        make_journal_entry(3, "", 0, on_conflict="MERGE"),
    ]
    data_dir = write_tables(
        tmp_path,
        charities=[{"ein": "1"}, {"ein": None}] * 2,
        charity_writes=[*writes, make_journal_entry(4, "", 1, on_conflict="ignore")]
        * 2,
        charity_removals=[make_journal_entry(5, "1", 1), make_journal_entry(6, None, 1)]
        * 2,
    )
    report = sorted(upkeep.maintain_table_in_place(spark, data_dir).collect())
    assert [row[1:] for row in report] == [(3, 0, 2, 0, 5, 5), (3, 1, 0, 2, 4, 4)]


def test_table_without_unique_key_still_conflicts_after_delete(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        charities=[{"ein": "1"}],
        charity_writes=[make_journal_entry(2, "1", 1, on_conflict="IGNORE")],
        charity_removals=[make_journal_entry(1, "1", 0)],
    )
    table = create_scratch_table(
        spark, f"{data_dir}/charities.parquet", key="", for_append=True
    )
    report = upkeep.maintain_table_in_place(spark, data_dir, table).collect()
    assert [row[1:] for row in report] == [(1, 0, 0, 0, 1, 1)] * 2


def test_orphan_files_from_interrupted_write_only_affect_on_disk_count(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        charities=[{"ein": "1"}],
        charity_writes=[],
        charity_removals=[make_journal_entry(1, "2", 0)],
    )
    table = create_scratch_table(
        spark, f"{data_dir}/charities.parquet", for_append=True
    )
    files_before = spark.table(table).inputFiles()
    spark.table(table).write.parquet(
        f"{open_table(spark, table).folder}/_temporary/0/task_0"
    )

    (weekly_report,) = upkeep.maintain_table_in_place(spark, data_dir, table).collect()
    assert (weekly_report.n_rows, weekly_report.n_rows_on_disk) == (1, 2)
    assert spark.table(table).inputFiles() == files_before


def test_publishes_directory_from_live_table(spark, database, tmp_path):
    shared_phone = {"phone": "313-555-0100"}
    details = '{"phone":"(313) 555 0100","causes":[]}'
    data_dir = write_tables(
        tmp_path,
        charities=[
            {"ein": "1", "categories": "Arts", **shared_phone},
            {"ein": "2", "website": "b.example", **shared_phone},
            {"ein": "4", "website": "http://b.example/"},
            {"ein": None, "name": "Keyless"},
            {"ein": None, "name": "Keyless"},
        ],
        registry_lines=make_line_rows("EIN,STATE", "3,MI", "5,NY", "1,GA"),
        page_captures=make_captures(
            *[(ein, 200, page(details=details)) for ein in "135"]
        ),
        charity_removals=[{"seq": 1, "ein": "2"}],
        registry_master=[{"row_id": 1, "ein": "3", "city": "FLINT", "income_amt": 7}],
    )
    table = f"{database}.charities"
    args = (spark, data_dir, None, f"{database}.charities")

    def publish():
        published_df = upkeep.publish_directory(*args, f"{data_dir}/out")
        columns = "ein id budget geography is_new group_ein group_size".split()
        return sorted(
            published_df.select(*columns).collect(), key=lambda row: row.ein or ""
        )

    null_key_row = (None, None, None, None, False, None, None)
    assert publish() == [
        null_key_row,
        null_key_row,
        ("1", "1", None, None, False, "1", 2),
        ("3", "3", 7, "FLINT", True, "1", 2),
        ("4", "4", None, None, False, "4", 1),
    ]
    first_export = read_json_dataset(f"{data_dir}/out/json_export/charities")
    assert (
        {len(profile) for profile in first_export}
        == {len(spark.table(table).columns)}
        == {21}
    )
    assert read_json_dataset(f"{data_dir}/out/export_counts") == [
        {"table_name": "charities", "n_rows": 5},
        {"table_name": "charity_groups", "n_rows": 3},
    ]
    assert not any(row.is_new for row in publish())
    second_export = read_json_dataset(f"{data_dir}/out/json_export/charities")
    assert sorted(map(str, second_export)) == sorted(map(str, first_export))
