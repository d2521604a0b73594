from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from almoner import workspace
from almoner.operators.keyed_writes import delete_keys, write_rows
from almoner.sources import tables
from almoner.sources.tables import (
    append_rows,
    create_table,
    overwrite_table,
    create_scratch_table,
    unique_key,
)


def test_create_table_is_noop_if_table_exists(spark, database):
    table = f"{database}.things"
    create_table(
        spark, table, {"id": "text  unique", "unit price": "REAL", "n": "INTEGER"}
    )
    spark.createDataFrame([("a", 1.5, 2)]).write.insertInto(table)
    create_table(spark, table, {"other": "TEXT"})

    expected_dtypes = [("id", "string"), ("unit price", "double"), ("n", "bigint")]
    assert spark.table(table).dtypes == expected_dtypes
    assert spark.table(table).collect() == [("a", 1.5, 2)]
    assert unique_key(spark, table) == "id"


@pytest.mark.parametrize(
    "columns",
    [{"a": "MONEY"}, {"a": "TEXT NOT NULL"}, {"a": "TEXT UNIQUE", "b": "REAL UNIQUE"}],
)
def test_create_table_rejects_unsupported_column_definitions(spark, database, columns):
    with pytest.raises(ValueError):
        create_table(spark, f"{database}.things", columns)


def test_externally_created_table_must_declare_unique_key(spark, database):
    spark.range(1).write.saveAsTable(f"{database}.things")
    with pytest.raises(ValueError, match="unique_key"):
        unique_key(spark, f"{database}.things")


def test_failed_overwrite_preserves_existing_rows(spark, database):
    table = f"{database}.things"
    spark.range(100).write.saveAsTable(table)
    failing_id = F.when(F.col("id") == 99, F.raise_error("stopped")).otherwise(
        F.col("id")
    )
    with pytest.raises(Exception, match="stopped"):
        overwrite_table(
            table, spark.table(table).withColumns({"id": failing_id, "extra": F.lit(1)})
        )
    assert sorted(spark.table(table).collect()) == [(n,) for n in range(100)]


def test_reader_opened_before_overwrite_sees_previous_snapshot(spark, database):
    table = f"{database}.things"
    spark.range(3).write.saveAsTable(table)
    old_df = spark.table(table)
    overwrite_table(
        table, old_df.filter(F.col("id") == 1).select(F.lit("x").alias("extra"), "id")
    )
    assert old_df.count() == 3
    assert spark.table(table).collect() == [(1, "x")]


def test_overwrite_rejects_externally_partitioned_table(spark, database):
    table = f"{database}.things"
    spark.range(3).withColumn("part", F.lit(1)).write.partitionBy("part").saveAsTable(
        table
    )
    with pytest.raises(ValueError, match="unpartitioned"):
        overwrite_table(table, spark.table(table))


def test_scratch_table_does_not_modify_source_snapshot(spark, tmp_path):
    snapshot = str(tmp_path / "things.parquet")
    spark.range(3).write.parquet(snapshot)
    files_before = sorted(Path(snapshot).iterdir())

    spark.range(5).write.insertInto(
        create_scratch_table(spark, snapshot, "id", for_append=True)
    )
    overwrite_table(create_scratch_table(spark, snapshot, "id"), spark.range(1))
    scratch_table = create_scratch_table(spark, snapshot, "id")
    append_rows(scratch_table, spark.range(3, 5))
    overwrite_table(scratch_table, spark.table(scratch_table).filter(F.col("id") > 0))
    assert sorted(spark.table(scratch_table).collect()) == [(1,), (2,), (3,), (4,)]
    assert sorted(Path(snapshot).iterdir()) == files_before


@pytest.fixture(params=[0, 4], ids=["unpartitioned", "partitioned"])
def things(request, spark, database):
    table = f"{database}.things"
    create_table(spark, table, {"ein": "TEXT UNIQUE", "name": "TEXT"}, request.param)
    append_rows(table, create_names_df(spark, range(40), "old").drop("seq"))
    return table


def create_names_df(spark, keys, name):
    rows = [(key, str(key), name) for key in keys]
    return spark.createDataFrame(rows, "seq long, ein string, name string")


def list_data_files(spark, table):
    """List all Parquet files in the table's database, including those the table does not read."""
    database_dir = Path(urlparse(tables.open_table(spark, table).folder).path).parent
    return sorted(database_dir.rglob("*.parquet"))


def test_repeated_writes_leave_no_stale_rows_on_disk(spark, things):
    for i in range(2):
        write_rows(create_names_df(spark, range(i, 45, 3), f"new {i}"), things)
        delete_keys(spark, things, [str(i), "20"])
    disk_df = spark.read.parquet(*map(str, list_data_files(spark, things))).select(
        "ein", "name"
    )
    assert sorted(disk_df.collect()) == sorted(spark.table(things).collect())
    assert tables.read_rows_on_disk(spark, things).count() == disk_df.count() == 40


def test_noop_batch_does_not_rewrite_files(spark, things):
    files_before = list_data_files(spark, things)
    delete_keys(spark, things, [f"unknown {number}" for number in range(100)])
    write_rows(create_names_df(spark, range(40), "old"), things)
    write_rows(create_names_df(spark, range(40), "new"), things, "IGNORE")
    assert list_data_files(spark, things) == files_before


@pytest.mark.parametrize("n_switches, name", [(0, "old"), (1, "new")])
def test_interrupted_rewrite_is_atomic_and_next_rewrite_removes_orphan_files(
    spark, things, monkeypatch, n_switches, name
):
    original_point_name = tables._point_name
    calls = []

    def failing_point_name(*args):
        if len(calls) == n_switches:
            raise RuntimeError("stop made up for the test")
        calls.append(original_point_name(*args))

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(tables, "_point_name", failing_point_name)
        write_rows(create_names_df(spark, range(40), "new"), things)
    assert sorted(spark.table(things).collect()) == sorted(
        (str(n), name) for n in range(40)
    )
    assert tables.read_rows_on_disk(spark, things).count() == 80

    # Simulate a new process, which did not create any of these directories.
    monkeypatch.setattr(tables, "_own_spares", set())
    append_rows(things, create_names_df(spark, [40], name).drop("seq"))
    delete_keys(spark, things, "0")
    assert sorted(spark.table(things).collect()) == sorted(
        (str(n), name) for n in range(1, 41)
    )
    assert tables.read_rows_on_disk(spark, things).count() == 40


def test_compaction_merges_files_and_scales_partitions_to_row_count(
    spark, things, monkeypatch
):
    write_rows(create_names_df(spark, range(40, 60), "old"), things)
    monkeypatch.setattr(tables, "MIN_PARTITIONS", 1)
    monkeypatch.setattr(tables, "ROWS_PER_PARTITION", 20)
    tables.compact_table(spark, things)
    assert (
        len(list_data_files(spark, things))
        == (tables.open_table(spark, things).n_partitions or 1)
        <= 3
    )

    delete_keys(spark, things, [str(number) for number in range(1, 60)])
    assert tables.read_rows_on_disk(spark, things).collect() == [("0", "old")]


def test_partitioned_table_hides_internal_tables_and_columns(spark, database, things):
    overwrite_table(things, spark.table(things).withColumn("a `b`", F.lit(1)))
    assert spark.table(things).columns == ["ein", "name", "a `b`"]
    assert tables.list_tables(spark, database) == ["things"]


def test_work_dir_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(workspace.CHECKPOINT_SETTING, str(tmp_path))
    assert str(tmp_path) in workspace.new_work_dir(session, "job")
    assert spark.conf.get(workspace.CHECKPOINT_SETTING) in workspace.new_work_dir(
        spark, "job"
    )


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
