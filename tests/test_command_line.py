from datetime import datetime

import pytest

from almoner.__main__ import build_parser, main
from almoner.operators import registry
from tests.support import assert_rows, read_table


def parse(command_line):
    return build_parser().parse_args(command_line.split())


def test_job_parameters_map_to_typed_cli_arguments():
    args = parse("registry_state_keys release --filter-values NY CA")
    assert args.job is registry.registry_state_keys
    assert (args.folder, args.column) == ("release", "EIN")
    assert args.filter_values == ["NY", "CA"]

    assert parse("ingest k c --fetched-before 2025-04-01").fetched_before == datetime(
        2025, 4, 1
    )
    assert parse("sample_key_list data --fraction 0.5").fraction == 0.5
    assert parse("predict_causes data --no-train").train is False
    assert parse("delete_keys charities 01 02").keys == ["01", "02"]
    assert parse("registry_keys_stream release --states NY").states == ["NY"]
    assert parse("extract_payload_flags data --members a=b").members == {"a": "b"}


def test_optional_dataframe_parameters_are_not_cli_options():
    assert "unlisted" not in parse("ingest k c")
    assert "decided" not in parse("refresh_stored_profiles data")


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        parse("--help")
    assert "count_tables" in capsys.readouterr().out


def test_main_runs_job_and_saves_output(spark, odd_dir, tmp_path):
    main(
        [
            "high_rated_charities",
            odd_dir,
            "--above",
            "99",
            "--save",
            str(tmp_path / "best"),
        ]
    )
    expected = [
        row for row in read_table(odd_dir, "charities") if (row["rating"] or 0) > 99
    ]
    assert_rows(spark.read.parquet(str(tmp_path / "best")), expected)
