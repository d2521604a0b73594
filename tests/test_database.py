import json

import pytest
from pyspark.sql import functions as F

from almoner.operators import database as jobs
from almoner.operators import sql
from almoner.schemas import PROFILE_COLUMNS
from almoner.sources.tables import create_table, overwrite_table, create_scratch_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_executed_plan,
    read_json_dataset,
    read_table,
    collect_rows,
)


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.high_rated_charities, sql.HIGH_RATED_CHARITIES),
        (jobs.query_with_clause, sql.AID_BY_STATUS_AND_REVIEW),
        (jobs.standardize_charities, sql.STANDARDIZE_CHARITIES),
        (jobs.standardize_legacy, sql.STANDARDIZE_LEGACY),
        (jobs.fill_budget_geography, sql.FILL_BUDGET_GEOGRAPHY),
        (jobs.merge_legacy_rows, sql.MERGE_LEGACY_ROWS),
        (jobs.clean_stored_profiles, sql.CLEAN_STORED_PROFILES),
    ],
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_query_table_returns_full_table_by_default(spark, odd_dir):
    table = create_scratch_table(spark, f"{odd_dir}/charities.parquet")
    assert_rows(jobs.query_table(spark, table), read_table(odd_dir, "charities"))


def test_query_clause_is_pushed_down_and_allows_special_characters(spark, sample_dir):
    table = create_scratch_table(spark, f"{sample_dir}/charities.parquet")
    plan = get_executed_plan(
        jobs.query_table(spark, table, ["ein"], "WHERE rating > 80 AND ein <> '{x} :y'")
    )
    assert "GreaterThan(rating,80.0)" in plan
    assert "ReadSchema: struct<ein:string,rating:double>" in plan


def test_count_tables_includes_all_tables_and_excludes_views(spark, database):
    assert jobs.count_tables(spark, database).collect() == []
    spark.createDataFrame([(None,)] * 3, "a string").write.saveAsTable(
        f"{database}.nulls"
    )
    create_table(spark, f"{database}.nothing", PROFILE_COLUMNS)
    spark.sql(f"CREATE VIEW {database}.shown AS SELECT 1 AS a")
    spark.range(1).createOrReplaceTempView("passing")
    assert dict(jobs.count_tables(spark, database).collect()) == {
        "nulls": 3,
        "nothing": 0,
    }


def test_export_preserves_nulls_unicode_and_empty_tables(spark, database, tmp_path):
    rows = [{"name": 'Café "😀"\n', "a b": 1.5}, {"name": "", "a b": None}] * 2
    spark.createDataFrame(rows, "name string, `a b` double").write.saveAsTable(
        f"{database}.things"
    )
    create_table(spark, f"{database}.nothing", PROFILE_COLUMNS)
    create_table(spark, f"{database}.dropped", PROFILE_COLUMNS)
    jobs.export_database(spark, database, str(tmp_path))
    spark.sql(f"DROP TABLE {database}.dropped")
    manifest_df = jobs.export_database(spark, database, str(tmp_path))

    export_dir = tmp_path / "json_export"
    assert sorted(path.name for path in export_dir.iterdir() if path.is_dir()) == [
        "nothing",
        "things",
    ]
    assert sorted(row.table_name for row in manifest_df.collect()) == [
        "nothing",
        "things",
    ]
    exported_rows = read_json_dataset(export_dir / "things")
    assert sorted(exported_rows, key=json.dumps) == sorted(rows, key=json.dumps)
    text = "".join(part.read_text("utf-8") for part in export_dir.rglob("part-*.json"))
    assert "Café" in text and "😀" in text


def test_standardize_table_is_idempotent(spark, odd_dir):
    table = create_scratch_table(spark, f"{odd_dir}/legacy_charities.parquet", "row_id")
    jobs.standardize_table(spark, table)
    first_run_rows = collect_rows(spark.table(table))
    jobs.standardize_table(spark, table)
    assert spark.table(table).columns == list(first_run_rows[0])
    assert "fundable projects" in first_run_rows[0]
    assert_rows(spark.table(table), first_run_rows)


def test_standardize_skips_copy_when_source_column_is_missing(spark):
    df = spark.createDataFrame([("1", "kept")], "EIN string, Cause string")
    standardized_df = jobs.standardize(df)
    assert standardized_df.select("id", "cause", "name").collect() == [
        ("1", "kept", None)
    ]
    assert len(standardized_df.columns) == 1 + len(jobs.STANDARD_COLUMNS)


def test_backfill_preserves_keyless_rows_and_manually_entered_values(spark, odd_dir):
    table = create_scratch_table(spark, f"{odd_dir}/charities.parquet")
    overwrite_table(table, spark.table(table).withColumn("budget", F.lit("about 5k")))
    jobs.fill_budget_geography(spark, odd_dir, table)
    stored_rows = collect_rows(spark.table(table))
    assert len(stored_rows) == len(read_table(odd_dir, "charities"))
    assert {row["budget"] for row in stored_rows} == {"about 5k"}
    assert "FLINT, MI" in {row["geography"] for row in stored_rows}


def test_merge_preserves_keyless_rows_and_is_idempotent(spark, odd_dir, tmp_path):
    table = create_scratch_table(spark, f"{odd_dir}/charities.parquet")
    merged_rows = collect_rows(
        jobs.merge_legacy_rows(spark, odd_dir, table, str(tmp_path))
    )
    jobs.merge_legacy_rows(spark, odd_dir, table, str(tmp_path))

    keyless_rows = [row for row in read_table(odd_dir, "charities") if not row["ein"]]
    assert_rows(spark.table(table), merged_rows + keyless_rows)
    quarantined_df = spark.read.parquet(str(tmp_path / "keyless_legacy_rows"))
    legacy_rows = read_table(odd_dir, "legacy_charities")
    assert_rows(quarantined_df, [row for row in legacy_rows if not row["ein"]])


def test_cleaning_preserves_all_rows_and_is_idempotent(spark, odd_dir):
    table = create_scratch_table(spark, f"{odd_dir}/charities.parquet")
    jobs.clean_stored_profiles(spark, odd_dir, table)
    assert jobs.clean_stored_profiles(spark, odd_dir, table).count() == 0
    assert_rows(
        spark.table(table).select("ein", "name", "phone"),
        read_table(odd_dir, "charities"),
    )
    assert "2 Elm , Rome GA 30161" in {
        row.address for row in spark.table(table).collect()
    }
