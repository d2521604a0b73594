import itertools
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from almoner.sources import files
from almoner.workspace import get_shared_dir
from tests.support import assert_rows, collect_rows


def reference_split_cells(line):
    cells, start = [], 0
    while start <= len(line):
        if line.startswith('"', start):
            end = start + 1
            while end < len(line) and (line[end] != '"' or line.startswith('""', end)):
                end += 2 if line[end] == '"' else 1
            if line[end : end + 2] not in ('"', '",'):
                return None
            cells.append(line[start + 1 : end].replace('""', '"'))
            start = end + 2
        else:
            cells.append(line[start:].partition(",")[0])
            start += len(cells[-1]) + 1
    return cells


def test_split_cells_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars)
        for n in range(8)
        for chars in itertools.product('",a\\', repeat=n)
    ]
    split_df = spark.createDataFrame(
        [(line,) for line in lines], "line string"
    ).withColumn("cells", files.split_cells(F.col("line")))
    assert dict(split_df.collect()) == {
        line: reference_split_cells(line) for line in lines
    }


def test_lines_are_numbered_across_partitions_and_line_endings(spark, tmp_path):
    texts = [
        "" if number % 7 == 0 else f"é{number}" * (number % 40)
        for number in range(1, 300)
    ]
    endings = {
        "a b+%20[1].csv": "\n",
        "dos.csv": "\r\n",
        "_hid den%.csv": "\n",
        ".dos.csv": "\r\n",
    }
    for name, ending in endings.items():
        (tmp_path / name).write_bytes(ending.join(texts).encode())
    (tmp_path / "empty.csv").touch()
    (tmp_path / "notes.txt").write_text("not read")
    (tmp_path / "old.csv").mkdir()
    (tmp_path / "old.csv" / "inner.csv").write_text("not read")

    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = files.read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    expected = [
        (name, n, text) for name in endings for n, text in enumerate(texts, start=1)
    ]
    expected += [(name, 1, None) for name in ("empty.csv", "notes.txt", "old.csv/")]
    assert_rows(lines_df, [dict(zip(lines_df.columns, line)) for line in expected])


def test_hidden_file_is_split_across_partitions(spark, tmp_path):
    texts = [f"line {number}" for number in range(1000)]
    (tmp_path / "_large.csv").write_bytes("\r".join(texts).encode())

    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines_df = files.read_lines(spark, str(tmp_path), numbered=False)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")

    rows = (
        lines_df.withColumn("task", F.spark_partition_id()).orderBy("line_no").collect()
    )
    assert [row.line_text for row in rows] == texts
    assert {row.file_name for row in rows} == {"_large.csv"}
    assert len({row.task for row in rows}) > 1
    assert [file.name for file in tmp_path.iterdir()] == ["_large.csv"]


def test_hidden_file_header_with_bom_is_not_parsed_as_key(spark, tmp_path):
    key_file = tmp_path / "_keys.txt"
    # The EIN is synthetic test data.
    key_file.write_text("EIN\n010000001\n", encoding="utf-8-sig")
    lines = (
        files.read_key_file(spark, str(key_file), numbered=True)
        .orderBy("line_no")
        .collect()
    )
    assert [line.ein for line in lines] == [None, "010000001"]


def test_hidden_file_is_copied_once_per_version(spark, tmp_path):
    def read_lines_and_list_copies():
        texts = [
            row.line_text for row in files.read_lines(spark, str(tmp_path)).collect()
        ]
        copies = Path(urlparse(get_shared_dir(spark)).path).glob(
            "visible-copies/*/v_versions.csv"
        )
        return texts, {(copy, copy.stat().st_ino) for copy in copies}

    (tmp_path / "_versions.csv").write_text("first")
    texts, copies = read_lines_and_list_copies()
    assert (
        texts == ["first"]
        and len(copies) == 1
        and read_lines_and_list_copies() == (texts, copies)
    )
    (tmp_path / "_versions.csv").write_text("the second")
    assert read_lines_and_list_copies()[0] == ["the second"]


def test_jvm_call_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    send_command, calls = client.send_command, []

    def send_command_spy(command, *args, **kwargs):
        # Ignore Py4J "m" commands: they only release objects and depend on Python's GC timing.
        calls.extend([] if command.startswith("m") else [command])
        return send_command(command, *args, **kwargs)

    def count_jvm_calls(n_files):
        for number in range(n_files):
            (tmp_path / f"{number}.csv").write_text("EIN\n1\n")
            (tmp_path / f"{number}.txt").write_text("")
        calls.clear()
        with monkeypatch.context() as patch:
            patch.setattr(client, "send_command", send_command_spy)
            lines_df = files.read_lines(spark, str(tmp_path), numbered=False)
        assert lines_df.count() == 3 * n_files
        return len(calls)

    assert count_jvm_calls(2) >= count_jvm_calls(200)


def test_only_requested_files_are_listed_and_read(spark, tmp_path):
    for name in ("old.csv", "new [1] %20.csv", "_new.csv"):
        (tmp_path / name).write_text(name)
    names = {"new [1] %20.csv", "_new.csv"}

    listed_files = files.list_files(spark, str(tmp_path), only=names | {"gone.csv"})
    assert {file.name for file in listed_files} == names
    lines_df = files.read_lines(spark, str(tmp_path), only=names)
    assert set(map(tuple, lines_df.collect())) == {(name, 1, name) for name in names}


def test_invalid_utf8_bytes_are_replaced(spark, tmp_path):
    for name in ("a.csv", "_a.csv"):
        (tmp_path / name).write_bytes(b"Caf\xe9")
    lines = files.read_lines(spark, str(tmp_path)).collect()
    assert [line.line_text for line in lines] == ["Caf\N{REPLACEMENT CHARACTER}"] * 2


def test_key_file_is_parsed_as_csv_with_any_column_count(spark, tmp_path):
    key_file = tmp_path / "keys.txt"
    key_file.write_text(
        'EIN\n010000001\n\n"0,2",x,\n"open\n"EIN"\n ein', encoding="utf-8-sig"
    )
    lines = collect_rows(
        files.read_key_file(spark, str(key_file), numbered=True).orderBy("line_no")
    )
    expected_keys = [None, "010000001", None, "0,2, x, ", None, None, " ein"]
    assert [line["ein"] for line in lines] == expected_keys
    assert [line["line_no"] for line in lines if line["broken"]] == [5]
    assert_rows(files.read_key_file(spark, str(key_file)), lines)


def test_missing_path_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        files.read_key_file(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(FileNotFoundError):
        files.read_key_file(spark, str(tmp_path / "absent.csv"), numbered=True)
    with pytest.raises(FileNotFoundError):
        files.read_registry(spark, str(tmp_path / "absent"))
