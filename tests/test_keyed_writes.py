import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from almoner.operators import keyed_writes, sql
from almoner.sources import tables
from almoner.sources.tables import (
    create_table,
    create_scratch_database,
    create_scratch_table,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_json_dataset,
    read_table,
    collect_rows,
)


@pytest.fixture
def table(spark, database):
    name = f"{database}.charities"
    create_table(spark, name, {"ein": "TEXT UNIQUE", "name": "TEXT", "rating": "REAL"})
    rows = [("01", "A", 90.0), ("02", "B", 70.0), (None, "N", 50.0)]
    spark.createDataFrame(rows).write.insertInto(name)
    return name


@pytest.fixture
def calls(spark):
    rows = [
        (1, "01", "A2"),
        (2, "03", "C1"),
        (3, "03", "C2"),
        (4, None, "M1"),
        (5, None, "M2"),
    ]
    return spark.createDataFrame(rows + rows, "seq long, ein string, name string")


def names_and_ratings(spark, table):
    return sorted((row.name, row.rating) for row in spark.table(table).collect())


def replay_journal(data_dir):
    """Replay the journal sequentially and return the final rows, version history and errors."""
    writes = {row["seq"]: row for row in read_table(data_dir, "charity_writes")}
    deletes = {row["seq"]: row for row in read_table(data_dir, "charity_removals")}
    journal = sorted(
        [(seq, False) for seq in writes] + [(seq, True) for seq in deletes]
    )
    events = [(None, False, row) for row in read_table(data_dir, "charities")]
    events += [
        (seq, is_delete, (deletes if is_delete else writes)[seq])
        for seq, is_delete in journal
    ]

    current = {}
    null_key_rows = []
    versions = {}
    errors = []
    for seq, is_delete, row in events:
        ein = row["ein"]
        raw_policy = row.get("on_conflict")
        policy = (
            "REPLACE" if raw_policy is None else raw_policy.encode().upper().decode()
        )
        if policy not in ("REPLACE", "IGNORE", "ABORT"):
            errors.append((seq, "unknown_policy"))
        elif ein in current and policy != "REPLACE":
            errors.extend([(seq, "refused")] if policy == "ABORT" else [])
        else:
            if ein in current:
                current.pop(ein).update(
                    to_seq=seq, ended_by="removed" if is_delete else "replaced"
                )
            version = {
                **row,
                "source_seq": seq,
                "from_seq": seq,
                "to_seq": None,
                "ended_by": None,
            }
            if not is_delete and ein is None:
                null_key_rows.append(version)
            elif not is_delete:
                versions.setdefault(ein, []).append(version)
                version["version"] = len(versions[ein])
                current[ein] = version
    history = [
        version for key_versions in versions.values() for version in key_versions
    ]
    return [*current.values(), *null_key_rows], history, errors


@pytest.mark.parametrize(
    "job, statement",
    [
        (keyed_writes.upsert_replace, sql.UPSERT_REPLACE),
        (keyed_writes.insert_ignore, sql.INSERT_IGNORE),
        (keyed_writes.insert_abort, sql.INSERT_ABORT),
        (keyed_writes.remove_charities, sql.REMOVE_CHARITIES),
        (keyed_writes.charity_table_lifecycle, sql.CHARITY_TABLE_LIFECYCLE),
    ],
)
def test_job_matches_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), statement, data_dir)


def test_write_journal_matches_sequential_replay(spark, data_dir, tmp_path):
    final_rows, _, errors = replay_journal(data_dir)
    table = create_scratch_table(spark, f"{data_dir}/charities.parquet")
    assert_rows(
        keyed_writes.replay_write_journal(spark, data_dir, table, str(tmp_path)),
        final_rows,
    )
    assert_rows(spark.table(table), final_rows)
    reported_errors = read_json_dataset(tmp_path / "journal_errors")
    assert sorted((row["seq"], row["error"]) for row in reported_errors) == errors


def test_history_matches_sequential_replay(spark, data_dir):
    assert_rows(
        keyed_writes.charity_history(spark, data_dir), replay_journal(data_dir)[1]
    )


def test_replace_is_default_and_nulls_omitted_columns(spark, table, calls):
    keyed_writes.write_rows(calls, table)
    assert names_and_ratings(spark, table) == [
        ("A2", None),
        ("B", 70.0),
        ("C2", None),
        ("M1", None),
        ("M2", None),
        ("N", 50.0),
    ]


def test_abort_inserts_new_rows_and_reports_conflicts(spark, table, calls, caplog):
    outcomes_df = keyed_writes.write_rows(calls, table, on_conflict="abort")
    rejected = (
        outcomes_df.filter(F.col("outcome") != "inserted").orderBy("seq").collect()
    )
    assert rejected == [
        (1, "01", "aborted", False, None),
        (3, "03", "aborted", False, 2),
    ]
    names = [name for name, _ in names_and_ratings(spark, table)]
    assert names == ["A", "B", "C1", "M1", "M2", "N"]
    assert "refused 2 calls" in caplog.text


def test_per_row_conflict_policy_on_keyed_and_unkeyed_tables(spark, data_dir, tmp_path):
    existing_rows = read_table(data_dir, "charities")
    writes = sorted(
        {row["seq"]: row for row in read_table(data_dir, "charity_writes")}.items()
    )
    expected, rows_by_table = [], {}
    for name in ("keyed", "unkeyed"):
        rows = {}
        for seq, row in [
            *enumerate(existing_rows, -len(existing_rows) - 10**12),
            *writes,
        ]:
            row_key = row["ein"] if name == "keyed" and row["ein"] is not None else seq
            policy = row.get("on_conflict")
            on_conflict = {
                b"REPLACE": "replaced",
                b"IGNORE": "ignored",
                b"ABORT": "aborted",
            }.get(b"REPLACE" if policy is None else policy.encode().upper())
            outcome = on_conflict if row_key in rows else "inserted"
            outcome = outcome if on_conflict else "bad_policy"
            write = {**row, "table_name": name, "outcome": outcome, "standing": False}
            if outcome in ("inserted", "replaced"):
                rows.get(row_key, {})["standing"], write["standing"], rows[row_key] = (
                    False,
                    True,
                    write,
                )
            expected += [write] if "seq" in row else []
        rows_by_table[name] = rows.values()

    snapshot = f"{data_dir}/charities.parquet"
    targets = [
        create_scratch_table(spark, snapshot, key, for_append=True)
        for key in ("ein", "")
    ]
    outcomes_df = keyed_writes.insert_with_policy(
        spark, data_dir, *targets, str(tmp_path)
    )
    assert outcomes_df.columns == ["table_name", "seq", "ein", "outcome", "standing"]
    assert_rows(outcomes_df, expected)
    for table, rows in zip(targets, rows_by_table.values()):
        assert_rows(spark.table(table), rows)
    error_seqs = [
        row["seq"] for row in expected if row["outcome"] in ("aborted", "bad_policy")
    ]
    assert sorted(row["seq"] for row in read_json_dataset(tmp_path)) == sorted(
        error_seqs
    )


@pytest.mark.parametrize("policy", ["REPLACE", "ABORT"])
def test_unkeyed_table_appends_each_write_once(spark, database, calls, policy):
    create_table(spark, f"{database}.log", {"name": "TEXT", "ein": "TEXT"})
    keyed_writes.write_rows(calls, f"{database}.log", policy)
    assert_rows(spark.table(f"{database}.log"), collect_rows(calls.distinct()))


def test_unknown_column_or_policy_raises_without_writing(spark, table, calls):
    with pytest.raises(ValueError, match="no column named phone_number"):
        keyed_writes.write_rows(calls.withColumn("phone_number", F.lit("1")), table)
    with pytest.raises(ValueError, match="policy"):
        keyed_writes.write_rows(calls, table, on_conflict="UPSERT")
    assert spark.table(table).count() == 3


@pytest.mark.parametrize(
    "keys, left",
    [("01", ["B", "N"]), (["01", "02", "99", None], ["N"]), ([], ["A", "B", "N"])],
)
def test_delete_accepts_single_key_or_list(spark, table, keys, left):
    keyed_writes.delete_keys(spark, table, keys)
    assert [name for name, _ in names_and_ratings(spark, table)] == left


def test_rewrites_preserve_rows_inserted_by_another_session(spark, table, calls):
    other_session = spark.newSession()
    other_session.createDataFrame([("08", "X", 1.0)]).write.insertInto(table)
    keyed_writes.delete_keys(spark, table, "02")
    assert ("X", 1.0) in names_and_ratings(spark, table)

    other_session.catalog.refreshTable(table)
    other_session.createDataFrame([("09", "Y", 2.0)]).write.insertInto(table)
    keyed_writes.write_rows(calls, table)
    assert ("Y", 2.0) in names_and_ratings(spark, table)


def test_lifecycle_retains_only_non_deleted_rows(spark, odd_dir, database):
    lifecycle_df = keyed_writes.charity_table_lifecycle(
        spark, odd_dir, f"{database}.charities"
    )
    remaining_df = spark.table(f"{database}.charities").select("seq", "ein", "name")
    assert_rows(
        remaining_df, [row for row in collect_rows(lifecycle_df) if not row["removed"]]
    )


@pytest.fixture
def partitioned(spark, tmp_path):
    df = (
        spark.range(40)
        .select(F.col("id").cast("string"), F.lit("old"))
        .toDF("ein", "name")
    )
    df.write.parquet(f"{tmp_path}/things")
    return create_scratch_table(spark, f"{tmp_path}/things", n_partitions=4)


def test_single_key_write_rewrites_only_its_partition(spark, partitioned):
    def get_file_map():
        return dict(
            spark.table(partitioned).select("ein", F.input_file_name()).collect()
        )

    before = get_file_map()
    colocated_keys = {ein for ein, file in before.items() if file == before["7"]}
    update_df = spark.createDataFrame([(1, 7, "new")], "seq long, ein int, name string")
    keyed_writes.write_rows(update_df, partitioned)
    assert {
        ein for ein, file in get_file_map().items() if file != before[ein]
    } == colocated_keys
    assert dict(spark.table(partitioned).groupBy("name").count().collect()) == {
        "old": 39,
        "new": 1,
    }

    keyed_writes.delete_keys(spark, partitioned, sorted(colocated_keys))
    assert get_file_map() == {
        ein: file for ein, file in before.items() if ein not in colocated_keys
    }
    keyed_writes.write_rows(update_df, partitioned, on_conflict="IGNORE")
    assert (
        get_file_map().keys() == before.keys() - colocated_keys | {"7"}
        and len(colocated_keys) < 20
    )


def test_delete_rewrites_only_partitions_with_matching_keys(spark, partitioned):
    before = set(spark.table(partitioned).inputFiles())
    keyed_writes.delete_keys(
        spark, partitioned, ["7", *[f"unknown {n}" for n in range(100)]]
    )
    assert (
        len(before - set(spark.table(partitioned).inputFiles())) == 1
        and len(before) == 4
    )

    keyed_writes.delete_keys(spark, partitioned, "old", column="name")
    assert spark.table(partitioned).isEmpty()


def test_interrupted_overwrite_loses_no_rows(spark, partitioned, monkeypatch):
    def truncate_partition_and_fail(session, layout):
        session.sql(f"TRUNCATE TABLE {layout.store} PARTITION ({tables.PARTITION} = 2)")
        raise RuntimeError("stop made up for the test")

    updates_df = spark.table(partitioned).select(F.hash("ein").alias("seq"), "ein")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(tables, "_return_from_spare", truncate_partition_and_fail)
        keyed_writes.write_rows(
            updates_df.withColumn("name", F.lit("new")), partitioned
        )
    expected = sorted((str(ein), "new") for ein in range(40))
    assert sorted(spark.table(partitioned).collect()) == expected
    tables.open_table(spark, partitioned)
    assert sorted(tables.read_rows_on_disk(spark, partitioned).collect()) == expected


def test_conditional_write_skips_rows_modified_since_read(spark, table, calls):
    digest = keyed_writes.row_digest(F.struct("*")).alias("expected_digest")
    snapshot_df = spark.table(table).dropna().select("ein", digest).checkpoint()
    keyed_writes.write_rows(calls.filter(F.col("ein") == "01"), table)

    new_key_df = spark.createDataFrame([("03", None)], snapshot_df.schema)
    updates_df = snapshot_df.union(new_key_df).withColumn("name", F.lit("mine"))
    for _ in range(2):
        applied = dict(
            keyed_writes.write_if_unchanged(updates_df, table).drop("digest").collect()
        )
        assert applied == {"01": False, "02": True, "03": True}
    names = dict(spark.table(table).drop("rating").collect())
    assert names == {"01": "A2", "02": "mine", "03": "mine", None: "N"}


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    batches=st.lists(
        st.tuples(
            st.sampled_from(["REPLACE", "IGNORE", "ABORT", "DELETE"]),
            st.lists(st.sampled_from([None, "", "a", "A", "b"]), max_size=6),
        ),
        min_size=2,
        max_size=4,
    ),
    n_partitions=st.sampled_from([0, 3]),
)
def test_any_batch_sequence_matches_dict_model(spark, batches, n_partitions):
    table = f"{create_scratch_database(spark)}.things"
    create_table(spark, table, {"ein": "TEXT UNIQUE", "name": "TEXT"}, n_partitions)
    model = {}
    for batch_id, (action, keys) in enumerate(batches):
        rows = [
            {"seq": seq, "ein": key, "name": f"{batch_id}.{seq}"}
            for seq, key in enumerate(keys)
        ]
        if action == "DELETE":
            keyed_writes.delete_keys(spark, table, keys)
        else:
            batch_df = spark.createDataFrame(rows, "seq long, ein string, name string")
            keyed_writes.write_rows(batch_df, table, action)
        for row in rows:
            row_key = (row["name"],) if row["ein"] is None else row["ein"]
            if action == "DELETE":
                model.pop(row_key, None)
            elif action == "REPLACE" or row_key not in model:
                model[row_key] = row
    assert_rows(spark.table(table), model.values())
