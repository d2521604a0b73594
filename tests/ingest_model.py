"""Reference implementation of an ingest run that computes the expected outcome for each key."""

from collections import Counter

from almoner.plans import sql
from tests import page_model
from tests.support import PAGE_URL, read_table, run_sql


def listed_keys(data_dir):
    return Counter(row["ein"] for row in run_sql(sql.KEY_LIST_SCAN, data_dir)[1])


def stored_keys(data_dir):
    return {row["ein"] for row in read_table(data_dir, "charities")}


def reference_ingest_outcomes(data_dir, existing_keys):
    profiles = page_model.valid_profiles(data_dir)
    attempts_by_url = {}
    for capture in page_model.distinct_captures(data_dir):
        attempts_by_url.setdefault(capture["url"], []).append(capture)

    for ein, n_lines in listed_keys(data_dir).items():
        attempts = attempts_by_url.get(PAGE_URL + ein, [])
        row = {
            "ein": ein,
            "n_lines": n_lines,
            "attempts": attempts,
            "outcome": "no_page",
            "seq": None,
        }
        if ein in existing_keys:
            row["outcome"] = "already_stored"
        elif ein in profiles:
            row.update(profiles[ein][-1], outcome="stored")
        elif attempts:
            row["seq"] = attempts[-1]["seq"]
            if page_model.is_usable(attempts[-1]):
                row["outcome"] = page_model.fields(attempts[-1]["html"])["verdict"]
        yield row


def reference_added_rows(data_dir):
    outcomes = reference_ingest_outcomes(data_dir, stored_keys(data_dir))
    return [row for row in outcomes if row["outcome"] == "stored"]
