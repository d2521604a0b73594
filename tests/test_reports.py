import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from string import ascii_uppercase

import pytest

from almoner.operators import reports, sql
from tests.support import assert_matches_sql, get_executed_plan, read_table, write_table


@pytest.fixture(scope="module")
def long_tail_dir(tmp_path_factory):
    rng = random.Random(1)
    rows = [
        {"row_id": n, "ein": str(n), "ntee_cd": "B", "income_amt": int(income)}
        for n, income in enumerate(rng.lognormvariate(12, 3) for _ in range(100_000))
    ]
    input_dir = tmp_path_factory.mktemp("long_tail")
    write_table(input_dir, "registry_master", rows)
    return str(input_dir)


@pytest.mark.parametrize(
    "job, statement",
    [
        (reports.state_coverage, sql.STATE_COVERAGE),
        (reports.registry_group_summary, sql.REGISTRY_GROUP_SUMMARY),
        (reports.cause_rating_summary, sql.CAUSE_RATING_SUMMARY),
        (reports.top_rated_by_state_cause, sql.TOP_RATED_BY_STATE_CAUSE),
        (reports.peer_rating_percentiles, sql.PEER_RATING_PERCENTILES),
        (reports.profile_quality_report, sql.PROFILE_QUALITY_REPORT),
        (reports.mission_search, sql.MISSION_SEARCH),
    ],
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(reports.top_rated_by_state_cause(spark, sample_dir))
    assert "row_number(), 5, Partial" in plan


def test_search_query_is_tokenized_like_missions(spark, tmp_path):
    missions = {"1": "Feed cats", "2": "feed-DOGS, dogs", "3": "Read"}
    write_table(
        tmp_path, "charities", [{"ein": k, "mission": m} for k, m in missions.items()]
    )
    hits_df = reports.mission_search(
        spark, str(tmp_path), "Dogs, dogs & FEED!"
    ).orderBy("score")
    assert hits_df.select("ein", "n_terms").collect() == [("1", 1), ("2", 2)]
    with pytest.raises(ValueError, match="no word"):
        reports.mission_search(spark, str(tmp_path), "501")


@pytest.mark.parametrize("source", ["sample_dir", "odd_dir", "long_tail_dir"])
def test_income_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, source
):
    input_dir = request.getfixturevalue(source)
    master = sorted(
        read_table(input_dir, "registry_master"), key=lambda row: row["row_id"]
    )
    sector_incomes = defaultdict(list)
    for ein, row in {row["ein"]: row for row in master}.items():
        if ein is not None and row["income_amt"] is not None:
            letter = (row["ntee_cd"] or "?")[0]
            sector_incomes[letter if letter in ascii_uppercase else "unknown"].append(
                row["income_amt"]
            )

    estimates = reports.approx_income_quantiles(spark, input_dir).collect()
    assert {row.sector: row.n_orgs for row in estimates} == {
        s: len(v) for s, v in sector_incomes.items()
    }
    for row in estimates:
        incomes = sorted(sector_incomes[row.sector])
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(incomes, estimate) + 1, bisect_right(incomes, estimate) + 1
            )
            assert (
                min(abs(rank - quantile * row.n_orgs) for rank in ranks)
                <= 0.005 * row.n_orgs + 1
            )
