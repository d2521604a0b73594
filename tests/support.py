"""Test helpers for reading, writing and comparing small tables without Spark."""

import csv
import json
import math
import re
from collections import Counter
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from almoner.schemas import CAPTURE_SCHEMA, REMOVAL_SCHEMA, WRITE_SCHEMA

PAGE_URL = "https://ratings.example.org/ein/"

PROFILE_SCHEMA = WRITE_SCHEMA[WRITE_SCHEMA.index("ein string") :]
SCHEMAS = {
    "page_captures": CAPTURE_SCHEMA,
    "charities": PROFILE_SCHEMA,
    "charity_writes": WRITE_SCHEMA,
    "charity_removals": REMOVAL_SCHEMA,
    "legacy_charities": (
        f"row_id bigint, {PROFILE_SCHEMA.replace('phone', 'phone_number')}, "
        "id string, cause string, budget string"
    ),
    "registry_lines": "file_name string, line_no bigint, line_text string",
    "registry_master": (
        "row_id bigint, ein string, name string, street string, city string, state string, "
        "zip string, group_no string, subsection string, ruling string, ntee_cd string, "
        "asset_amt bigint, income_amt bigint"
    ),
    "key_lines": "line_no bigint, line_text string",
    "filter_lists": "list_name string, filter_column string, filter_value string",
    "saved_pages": "file_name string, content binary",
    "pages": "page_id bigint, url string, html string",
}
ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(folder, name, rows, part=None):
    """Write dicts to Parquet table ``name`` or to one ``part`` file. Missing columns are null."""
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    schema = pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns])
    path = Path(folder) / f"{name}.parquet"
    if part is not None:
        path.mkdir(exist_ok=True)
        path /= f"part-{part}.parquet"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


@cache
def read_table(folder, name):
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def read_json_dataset(path):
    part_files = Path(path).rglob("part-*.json")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def read_csv_dataset(path):
    rows = []
    for part_file in Path(path).glob("part-*.csv"):
        with part_file.open(newline="", encoding="utf-8") as stream:
            rows.extend(csv.DictReader(stream))
    return rows


def collect_rows(df):
    return [row.asDict() for row in df.collect()]


def assert_rows(df, expected):
    """Assert that ``df`` matches the ``expected`` dicts, ignoring row order and extra dict keys."""

    def normalize_value(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.11g}")
        return value

    columns = df.columns
    actual_counts = Counter(tuple(map(normalize_value, row)) for row in df.collect())
    expected_counts = Counter(
        tuple(normalize_value(row[column]) for column in columns) for row in expected
    )
    missing = list(expected_counts - actual_counts)[:3]
    unexpected = list(actual_counts - expected_counts)[:3]
    assert (
        not missing and not unexpected
    ), f"{columns}\nmissing {missing}\nunexpected {unexpected}"


def run_sql(query, folder):
    """Run ``query`` in DuckDB on the tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            if path.stem in query:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'"
                )
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        return columns, [dict(zip(columns, row)) for row in result.fetchall()]


def assert_matches_sql(df, query, folder):
    columns, expected = run_sql(query, folder)
    assert df.columns == columns
    assert_rows(df, expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df):
    """Return the names of the columns shuffled in the physical plan of ``df``."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))
