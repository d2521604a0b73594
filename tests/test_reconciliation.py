import random

import pytest

from almoner.operators import reconciliation, sql
from almoner.sources.tables import create_scratch_table
from tests.support import assert_matches_sql, assert_rows, read_table, write_table


@pytest.mark.parametrize(
    "job, statement",
    [
        (reconciliation.repair_keys, sql.REPAIR_KEYS),
        (reconciliation.prune_delisted, sql.PRUNE_DELISTED),
        (reconciliation.registry_profile_mismatches, sql.REGISTRY_PROFILE_MISMATCHES),
        (reconciliation.link_keyless_rows, sql.LINK_KEYLESS_ROWS),
    ],
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_pruning_deletes_only_returned_rows_and_is_idempotent(spark, odd_dir):
    table = create_scratch_table(spark, f"{odd_dir}/charities.parquet")
    deleted_eins = {
        row.ein
        for row in reconciliation.prune_delisted(spark, odd_dir, table).collect()
    }
    assert deleted_eins
    assert reconciliation.prune_delisted(spark, odd_dir, table).count() == 0
    expected = [
        row
        for row in read_table(odd_dir, "charities")
        if row["ein"] not in deleted_eins
    ]
    assert_rows(spark.table(table), expected)


@pytest.mark.parametrize("max_block_pairs", [reconciliation.MAX_BLOCK_PAIRS, 1])
def test_linkage_finds_all_matches_in_skewed_zip_block(
    spark, tmp_path, monkeypatch, max_block_pairs
):
    rng = random.Random(5)

    def make_name():
        letters = "".join(rng.choices("ABC", k=rng.randint(0, 7)))
        return (
            rng.choice(["", "", "THE"])
            + letters
            + rng.choice(["", "FUND", "FUND", "FND"])
        )

    master = [
        {
            "row_id": n,
            "ein": f"{rng.randrange(400):09d}",
            "name": make_name(),
            "zip": "48502-0001",
        }
        for n in range(500)
    ]
    legacy = [
        {"row_id": n, "name": make_name(), "address": "Flint MI 48502"}
        for n in range(300)
    ]
    write_table(tmp_path, "registry_master", master)
    write_table(tmp_path, "legacy_charities", legacy)

    monkeypatch.setattr(reconciliation, "MAX_BLOCK_PAIRS", max_block_pairs)
    linked_df = reconciliation.link_keyless_rows(spark, str(tmp_path))
    assert_matches_sql(linked_df, sql.LINK_KEYLESS_ROWS, tmp_path)
