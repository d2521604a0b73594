import math
import os
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from almoner.operators import captures, sql
from almoner.schemas import PROFILE_FIELDS
from tests import page_model
from tests.odd_tables import START
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_csv_dataset,
    read_table,
    get_shuffled_columns,
    write_table,
)


def get_week_start(capture):
    day = capture["fetched_at"].date()
    return day - timedelta(days=day.weekday())


def valid_captures(data_dir):
    return [
        row for row in page_model.parsed_captures(data_dir) if row["verdict"] == "valid"
    ]


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write captures with far more URLs than a sketch holds, some near the hot-URL thresholds."""
    urls = [f"rare/{n}" for n in range(120_000)]
    urls += ["hot"] * 76_990 + ["just hot"] * 2001 + ["not hot"] * 999 + [""] * 10
    rows = [
        {"seq": seq, "url": url, "fetched_at": START + timedelta(weeks=seq % 3)}
        for seq, url in enumerate(urls)
    ]
    input_dir = tmp_path_factory.mktemp("crowded")
    write_table(input_dir, "page_captures", rows + rows[:1] * 5000)
    return str(input_dir)


@pytest.mark.parametrize(
    "job, statement",
    [
        (captures.archive_pages, sql.ARCHIVE_PAGES),
        (captures.compact_page_archive, sql.COMPACT_PAGE_ARCHIVE),
    ],
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_archive_appends_only_new_captures_unmodified(spark, odd_dir, tmp_path):
    all_captures = page_model.distinct_captures(odd_dir)
    archive_dir = str(tmp_path / "archive")
    for batch in (all_captures[:100], all_captures[50:], all_captures):
        write_table(tmp_path, "page_captures", batch)
        captures.archive_pages(spark, str(tmp_path), archive_dir)
    successful = [
        row for row in all_captures if row["status"] is not None and row["status"] < 400
    ]
    assert_rows(spark.read.parquet(archive_dir), successful)


def test_compaction_keeps_first_body_of_each_version(spark, odd_dir, tmp_path):
    versions_df = captures.compact_page_archive(spark, odd_dir, str(tmp_path))
    written_df = spark.read.parquet(str(tmp_path / "compacted_pages"))
    assert (
        written_df.filter(F.sha2("html", 256) == F.col("sha256")).count()
        == versions_df.count()
    )


def test_profile_changes(spark, data_dir):
    sorted_rows = sorted(
        valid_captures(data_dir), key=lambda row: (row["url"], row["fetched_at"])
    )
    expected = []
    for old, new in pairwise(sorted_rows):
        changed = ",".join(
            field for field in PROFILE_FIELDS if old[field] != new[field]
        )
        if old["url"] == new["url"] and changed:
            ratings = {"old_rating": old["rating"], "new_rating": new["rating"]}
            expected.append(
                {**new, **ratings, "prev_seq": old["seq"], "changed_fields": changed}
            )
    assert_rows(captures.profile_changes(spark, data_dir), expected)


def test_refetch_queue_estimates_change_probability_from_history(
    spark, data_dir, tmp_path
):
    today = max(
        row["fetched_at"] for row in page_model.distinct_captures(data_dir)
    ).date()
    histories = {}
    for ein, profiles in page_model.valid_profiles(data_dir).items():
        sorted_profiles = sorted(profiles, key=lambda profile: profile["fetched_at"])
        versions = [
            version
            for version, _ in groupby(sorted_profiles, itemgetter(*PROFILE_FIELDS))
        ]
        days = sorted(profile["fetched_at"].date() for profile in profiles)
        histories[ein] = (
            len(versions) - 1,
            (days[-1] - days[0]).days,
            (today - days[-1]).days,
        )
    total_changes, total_days, _ = map(sum, zip(*histories.values()))

    expected = []
    for ein in {row["ein"] for row in read_table(data_dir, "charities")} - {None, ""}:
        row = {"ein": ein, "n_changes": None, "days_unseen": None, "probability": 1.0}
        if ein in histories:
            n_changes, days_observed, days_unseen = histories[ein]
            rate = (n_changes + 30 * total_changes / total_days) / (days_observed + 30)
            probability = 1 - math.exp(-rate * days_unseen)
            row.update(
                n_changes=n_changes, days_unseen=days_unseen, probability=probability
            )
        expected.append(row)

    assert_rows(
        captures.refetch_queue(spark, data_dir, 0.5, output_dir=str(tmp_path)), expected
    )
    due_eins = sorted(row["ein"] for row in expected if row["probability"] >= 0.5)
    assert (
        sorted(row["EIN"] for row in read_csv_dataset(tmp_path / "refetch_keys"))
        == due_eins
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_all_day_outage_is_one_interval_at_each_scale(spark, scale):
    input_dir = Path(os.environ["TEST_DATA_DIR"]) / scale
    (outage,) = captures.fetch_outages(spark, str(input_dir)).collect()
    duration = outage.ended_at - outage.started_at
    assert (outage.started_at + duration / 2).date() == date(2025, 4, 9)
    assert timedelta(hours=20) < duration < timedelta(hours=28)


def test_field_coverage(spark, data_dir):
    latest = {row["url"]: row for row in page_model.parsed_captures(data_dir)}.values()
    missing = {
        field: sum(row[field] is None for row in latest) for field in PROFILE_FIELDS
    }
    missing["jsonld"] = sum(row["block"] != "ok" for row in latest)
    expected = [
        {"field": f, "n_pages": len(latest), "n_missing": n} for f, n in missing.items()
    ]
    assert_rows(captures.field_coverage(spark, data_dir), expected)


def test_coverage_drift(spark, data_dir):
    pages_by_week = defaultdict(dict)
    for row in valid_captures(data_dir):
        pages_by_week[get_week_start(row)][row["url"]] = row
    null_rates = {
        (week, field): sum(row[field] is None for row in pages.values()) / len(pages)
        for week, pages in pages_by_week.items()
        for field in ("rating", "categories", "website", "address", "phone", "mission")
    }
    expected = [
        {
            "week": week,
            "field": field,
            "n_pages": len(pages_by_week[week]),
            "missing_share": null_rate,
            "prev_share": null_rates.get((week - timedelta(weeks=1), field)),
        }
        for (week, field), null_rate in null_rates.items()
    ]
    assert_rows(captures.coverage_drift(spark, data_dir), expected)


def test_payload_member_census(spark, data_dir):
    captures_by_member = defaultdict(list)
    for capture in page_model.parsed_captures(data_dir):
        texts = [
            payload["payload"]
            for payload in page_model.extract_payloads(capture["html"])
        ]
        for member in {
            name for text in texts for name in re.findall('"([A-Za-z0-9_]+)":', text)
        }:
            captures_by_member[member].append(capture)
    expected = [
        {
            "member": member,
            "n_captures": len(rows),
            "n_urls": len({row["url"] for row in rows}),
            "first_seen": min(row["fetched_at"] for row in rows),
            "last_seen": max(row["fetched_at"] for row in rows),
        }
        for member, rows in captures_by_member.items()
    ]
    assert_rows(captures.payload_member_census(spark, data_dir), expected)


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir", "crowded_dir"])
def test_distinct_urls_are_estimated_within_five_percent(spark, request, source):
    input_dir = request.getfixturevalue(source)
    urls_by_week = defaultdict(set)
    for capture in page_model.distinct_captures(input_dir):
        urls_by_week[get_week_start(capture)].add(capture["url"])

    estimates = sorted(captures.approx_distinct_urls(spark, input_dir).collect())
    assert [row.week for row in estimates] == sorted(urls_by_week)
    cumulative_urls = set()
    for row in estimates:
        cumulative_urls |= urls_by_week[row.week]
        assert row.urls_in_week == pytest.approx(
            len(urls_by_week[row.week]), rel=0.05, abs=2
        )
        assert row.urls_so_far == pytest.approx(len(cumulative_urls), rel=0.05, abs=2)


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir", "crowded_dir"])
def test_approx_hot_urls_finds_all_heavy_hitters_and_excludes_rare_urls(
    spark, request, source
):
    input_dir = request.getfixturevalue(source)
    counts = Counter(
        capture["url"] for capture in page_model.distinct_captures(input_dir)
    )
    total = counts.total()

    estimates = dict(captures.approx_hot_urls(spark, input_dir).collect())
    assert {url for url, n in counts.items() if n >= 0.01 * total} <= set(estimates)
    for url, estimate in estimates.items():
        assert counts[url] >= 0.005 * total
        assert estimate == pytest.approx(counts[url], abs=max(1, 0.0025 * total))


@pytest.mark.parametrize(
    "job",
    [captures.field_coverage, captures.coverage_drift, captures.payload_member_census],
)
def test_html_is_not_shuffled_for_large_inputs(spark, sample_dir, as_if_large, job):
    shuffled_columns = get_shuffled_columns(job(spark, sample_dir))
    assert "url" in shuffled_columns and "html" not in shuffled_columns
