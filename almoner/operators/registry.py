"""Jobs that combine, audit, load and extract key files from a downloaded registry release.

A release is a folder of CSV files that each have their own header; see
`sources.files.scan_csv_lines` for the parsing rules. Cells are read as raw strings, so keys keep
their leading zeros, and ``NA`` is only treated as null if it is listed in a job's ``null_tokens``.

Jobs write their datasets under fixed names in ``output_dir`` and overwrite them on a rerun. Each
dataset is a subfolder, so it is never read back as input, even if ``output_dir`` is the release
folder itself.
"""

import functools
import operator
from collections.abc import Sequence
from decimal import Decimal
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.skew import (
    N_SALTS,
    fits_broadcast,
    split_by_bloom_filter,
    with_neighbours,
)
from almoner.schemas import HOME_STATES, KEY_HEADER, KEY_PATTERN
from almoner.sources.files import CSV_OPTIONS, get_cell_by_header, read_registry
from almoner.sources.tables import append_rows, create_scratch_table
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

# Maps each registry column to its header in the source CSV files.
REGISTRY_HEADERS = {
    "ein": "EIN",
    "name": "NAME",
    "street": "STREET",
    "city": "CITY",
    "state": "STATE",
    "zip": "ZIP",
    "group_no": "GROUP",
    "subsection": "SUBSECTION",
    "ruling": "RULING",
    "tax_period": "TAX_PERIOD",
    "asset_amt": "ASSET_AMT",
    "income_amt": "INCOME_AMT",
    "ntee_cd": "NTEE_CD",
    "sort_name": "SORT_NAME",
    "notes": "NOTES",
    "tax_id": "TAX_ID",
}
AMOUNT_COLUMNS = ("asset_amt", "income_amt")
AMOUNT_PATTERN = r"\A-?[0-9]{1,18}\z"
COMPARED_COLUMNS = ("name", "street", "city", "state", "zip")

CASE_SENSITIVE_CONF = "spark.sql.caseSensitive"


def registry_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the parse status, key, name and state of every data line.

    ``verdict`` is ``malformed``, ``skipped`` (well-formed, but in a file with a malformed line) or
    ``read``.
    """
    records = read_registry(spark, folder, numbered=True).records
    line_status = (
        F.when(F.col("cells").isNull(), "malformed")
        .when(F.col("status") == "read", "read")
        .otherwise("skipped")
    )
    return records.select(
        "file_name",
        "line_no",
        line_status.alias("verdict"),
        get_cell_by_header("EIN").alias("ein"),
        get_cell_by_header("NAME").alias("name"),
        get_cell_by_header("STATE").alias("state"),
    )


def registry_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each file's read status and counts, and whether it has the key and state columns."""
    files = read_registry(spark, folder).files
    return files.select(
        "file_name",
        "status",
        "n_rows",
        "n_malformed",
        F.array_size("header").alias("n_columns"),
        F.array_contains("header", "EIN").alias("has_ein"),
        F.array_contains("header", "STATE").alias("has_state"),
    )


def registry_combine(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    null_tokens: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Combine a release with `combine_csv_files` and return it mapped to the registry schema."""
    combined = combine_csv_files(spark, folder, output_dir, null_tokens, multiline)
    # Select columns by position, since Spark resolves `NAME` and `name` case-insensitively.
    by_header = {header: F.col(f"_{n}") for n, header in enumerate(combined.columns)}
    null_col = F.lit(None).cast("string")
    return combined.toDF(*[f"_{n}" for n in range(len(by_header))]).select(
        *[
            by_header.get(header, null_col).alias(name)
            for name, header in REGISTRY_HEADERS.items()
        ]
    )


def combine_csv_files(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    null_tokens: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Union the readable files by header name into the CSV dataset ``combined_output``.

    The dataset has every column of those files, in order of first appearance, and keeps duplicate
    records. Unreadable files are listed in ``combined_output_skipped``. With ``multiline``, quoted
    cells may contain line breaks, at the cost of a shuffle. Returns the written rows.
    """
    output_dir = output_dir or new_work_dir(spark, "registry")
    files, records = read_registry(spark, folder, multiline=multiline)
    skipped_files(files).write.json(
        f"{output_dir}/combined_output_skipped", mode="overwrite"
    )

    ordered_headers = (
        files.filter(F.col("status") == "read")
        .select("file_name", F.posexplode("header").alias("position", "name"))
        .filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.min(F.struct("file_name", "position")).alias("place"))
        .orderBy("place")
    )
    # CSV does not support an empty schema, so an empty release falls back to the key column.
    names = [row["name"] for row in ordered_headers.collect()] or [KEY_HEADER]
    cells = [get_cell_by_header(name, null_tokens).alias(name) for name in names]
    combined = records.filter(F.col("status") == "read").select(*cells)

    # Spark needs case sensitivity enabled to write or read headers that differ only in case.
    path = f"{output_dir}/combined_output"
    original_conf = spark.conf.get(CASE_SENSITIVE_CONF)
    spark.conf.set(CASE_SENSITIVE_CONF, "true")
    try:
        combined.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    finally:
        spark.conf.set(CASE_SENSITIVE_CONF, original_conf)
    if len({name.lower() for name in names}) < len(names):
        combined = combined.toDF(*[f"_{n}" for n in range(len(names))])

    reader = spark.read.schema(combined.schema).options(
        **CSV_OPTIONS, maxColumns=len(names) + 1
    )
    return reader.csv(path).toDF(*names)


def registry_extract_keys(
    spark: SparkSession,
    folder: str,
    column: str = KEY_HEADER,
    output_dir: str | None = None,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Extract one column from every readable file that has it into ``combined_<column>``.

    Duplicates and nulls are kept. Files that are unreadable or lack the column add no rows and are
    listed in ``combined_<column>_skipped``. Returns the written rows.
    """
    output_dir = output_dir or new_work_dir(spark, "registry")
    path = f"{output_dir}/combined_{quote(column, safe=' ')}"
    files, records = read_registry(spark, folder)
    skipped_files(files, [column]).write.json(f"{path}_skipped", mode="overwrite")

    values = records.filter(
        (F.col("status") == "read") & F.array_contains("header", column)
    ).select(get_cell_by_header(column, null_tokens).alias(column))
    values.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    return (
        spark.read.schema(values.schema)
        .options(**CSV_OPTIONS)
        .csv(path)
        .toDF(column.lower())
    )


def registry_state_keys(
    spark: SparkSession,
    folder: str,
    column: str = KEY_HEADER,
    filter_column: str = "STATE",
    filter_values: Sequence[str] = HOME_STATES,
    output_dir: str | None = None,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Write the key file for an ingest run: ``combined_<column>_filtered_by_<filter_column>``.

    It contains ``column`` from the lines whose ``filter_column`` exactly matches one of
    ``filter_values``, including duplicates and nulls. Files that are unreadable or lack either
    column are listed in a sibling dataset with the suffix ``_skipped``. Returns the written rows.
    """
    output_dir = output_dir or new_work_dir(spark, "registry")
    path = f"{output_dir}/" + quote(
        f"combined_{column}_filtered_by_{filter_column}", safe=" "
    )
    files, records = read_registry(spark, folder)
    skipped_files(files, [column, filter_column]).write.json(
        f"{path}_skipped", mode="overwrite"
    )

    values = (
        records.filter((F.col("status") == "read") & F.array_contains("header", column))
        .filter(get_cell_by_header(filter_column).isin(list(filter_values)))
        .select(get_cell_by_header(column, null_tokens).alias(column))
    )
    values.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    return (
        spark.read.schema(values.schema)
        .options(**CSV_OPTIONS)
        .csv(path)
        .toDF(column.lower())
    )


def filter_list_keys(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the key files for all saved filters in ``filter_lists`` in one pass over the release.

    A line matches a list if any of the list's ``(filter_column, filter_value)`` entries equals one
    of its cells exactly. Each list with a match is written to the CSV partition
    ``key_lists/list_name=<name>``. Names that are not path-safe are sanitized and given a hash
    suffix to avoid collisions. Returns each list's keys with their counts of matching lines.
    """
    output_dir = output_dir or new_work_dir(spark, "registry")
    ensure_checkpoint_dir(spark)
    records = read_registry(spark, folder).records
    filters = (
        spark.read.parquet(f"{folder}/filter_lists.parquet")
        .filter((F.col("filter_column") != "") & (F.col("filter_value") != ""))
        .select("list_name", F.array("filter_column", "filter_value").alias("cell"))
        .distinct()
        .checkpoint()
    )

    cells = (
        records.filter(F.col("status") == "read")
        .withColumn("ein", get_cell_by_header(KEY_HEADER))
        .filter(F.col("ein").isNotNull())
        .withColumn(
            "cell", F.explode(F.zip_with("header", "cells", lambda a, b: F.array(a, b)))
        )
        .select("file_name", "line_no", "ein", "cell")
    )
    if fits_broadcast(filters):
        matches = cells.join(F.broadcast(filters), "cell")
    else:
        candidates, _ = split_by_bloom_filter(cells, filters, "cell")
        salted = candidates.withColumn(
            "salt", F.pmod(F.hash("file_name", "line_no"), N_SALTS)
        )
        salted_filters = salted.select("cell", "salt").distinct().join(filters, "cell")
        matches = salted.join(salted_filters, ["cell", "salt"])

    keys = (
        matches.groupBy("list_name", "ein")
        .agg(F.count_distinct("file_name", "line_no").alias("n_rows"))
        .checkpoint()
    )

    name = F.col("list_name")
    sanitized_name = F.regexp_replace(F.substring(name, 1, 100), r"[^\w-]", "_")
    partition_value = F.concat_ws(
        ".", sanitized_name, F.when(sanitized_name != name, F.md5(name))
    )
    (
        keys.select(partition_value.alias("list_name"), F.col("ein").alias(KEY_HEADER))
        .write.partitionBy("list_name")
        .options(**CSV_OPTIONS, partitionOverwriteMode="static")
        .csv(f"{output_dir}/key_lists", mode="overwrite")
    )
    return keys


def registry_validated_load(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Load the release into the typed table ``registry_loaded``, deduplicated by key.

    Well-formed lines in corrupt files are loaded too. The most complete valid line is kept for each
    key, with ties broken by file name and line number; ``given_headers`` lists the cells it had,
    including empty ones. All other lines go to ``registry_quarantine`` with their raw text and
    outcome: ``malformed``, ``bad_key``, ``bad_amount`` or ``duplicate``. Returns the outcome of
    every line, with amounts for the loaded ones.
    """
    output_dir = output_dir or new_work_dir(spark, "registry")
    records = read_registry(spark, folder, numbered=True).records

    has_bad_amount = F.exists(
        F.array(*AMOUNT_COLUMNS), lambda text: ~text.rlike(AMOUNT_PATTERN)
    )
    validation_error = (
        F.when(F.col("cells").isNull(), "malformed")
        .when(F.col("ein").isNull() | ~F.col("ein").rlike(KEY_PATTERN), "bad_key")
        .when(has_bad_amount, "bad_amount")
    )
    validated = records.withColumns(
        {
            column: get_cell_by_header(header)
            for column, header in REGISTRY_HEADERS.items()
        }
    ).withColumn("fault", validation_error)

    given_headers = F.slice("header", 1, F.array_size("cells")).alias("given_headers")
    line = F.struct(*REGISTRY_HEADERS, "file_name", "line_no", given_headers)
    (
        validated.filter(F.col("fault").isNull())
        .groupBy("ein")
        .agg(F.min_by(line, _order_by_completeness()).alias("line"))
        .select("line.*")
        .withColumns(
            {column: F.col(column).cast("bigint") for column in AMOUNT_COLUMNS}
        )
        .write.parquet(f"{output_dir}/registry_loaded", mode="overwrite")
    )
    loaded = spark.read.parquet(f"{output_dir}/registry_loaded")

    # Join on file and line number instead of the key to spread a hot key's duplicates across tasks.
    outcome = F.coalesce("fault", F.lit("duplicate"))
    (
        validated.select(
            "file_name", "line_no", "ein", outcome.alias("outcome"), "line_text"
        )
        .join(loaded, ["file_name", "line_no"], "left_anti")
        .write.parquet(f"{output_dir}/registry_quarantine", mode="overwrite")
    )
    quarantined = spark.read.parquet(f"{output_dir}/registry_quarantine")

    return loaded.select(
        "file_name", "line_no", "ein", F.lit("loaded").alias("outcome"), *AMOUNT_COLUMNS
    ).unionByName(quarantined.drop("line_text"), allowMissingColumns=True)


def extend_registry_master(
    spark: SparkSession,
    folder: str,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Append a row to the master table for each new or changed key in the release.

    The release is loaded by `registry_validated_load`. Its files have different schemas, so a value
    with no cell in the line is carried forward from the key's latest row. An empty cell clears the
    value. Differences in case or surrounding spaces alone do not count as changes, and states are
    always stored trimmed and in uppercase.

    New rows are assigned the next ``row_id`` values in key order. Uses a scratch copy of
    ``registry_master`` unless ``table`` is given. Returns the appended rows; a rerun on the same
    table appends none.
    """
    snapshot_path = f"{folder}/registry_master.parquet"
    table = table or create_scratch_table(
        spark, snapshot_path, key="row_id", for_append=True
    )
    output_dir = output_dir or new_work_dir(spark, "registry")
    registry_validated_load(spark, folder, output_dir)
    loaded = spark.read.parquet(f"{output_dir}/registry_loaded")
    spark.catalog.refreshTable(table)
    master = spark.table(table)

    def merge_column(column: str) -> Column:
        incoming = F.col(column)
        current = F.col("last")[column]
        is_present = F.array_contains("given_headers", REGISTRY_HEADERS[column])
        is_unchanged = F.upper(F.trim(incoming)).eqNullSafe(F.upper(F.trim(current)))
        return F.when(is_present & ~is_unchanged, incoming).otherwise(current)

    value_cols = [
        column for column in master.columns if column not in ("row_id", "ein")
    ]
    latest_rows = master.groupBy("ein").agg(
        F.max_by(F.struct(*value_cols), "row_id").alias("last")
    )
    changed = (
        loaded.withColumn("state", F.upper(F.trim("state")))
        .join(latest_rows, "ein", "left")
        .withColumns({column: merge_column(column) for column in value_cols})
        .filter(~F.struct(*value_cols).eqNullSafe(F.col("last")))
        .select("ein", *value_cols)
    )

    max_row_id = master.agg(F.max("row_id")).first()[0] or 0
    new_rows = (
        with_neighbours(
            changed.withColumn("after", F.lit(max_row_id)), "after", ["ein"]
        )
        .withColumn("row_id", F.col("after") + F.col("running_total"))
        .select(*master.columns)
    )
    append_rows(table, new_rows)
    return spark.table(table).filter(F.col("row_id") > max_row_id)


def registry_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the readable files' columns: presence, completeness, cardinality and max length."""
    files, records = read_registry(spark, folder)
    presence_stats = (
        files.filter((F.col("status") == "read") & (F.col("n_rows") > 0))
        .select(F.explode("header").alias("column_name"), "n_rows")
        .filter(F.col("column_name") != "")
        .groupBy("column_name")
        .agg(F.count("*").alias("n_files"), F.sum("n_rows").alias("n_rows"))
    )
    stats = (
        records.filter(F.col("status") == "read")
        .select(F.inline(F.arrays_zip("header", "cells")).alias("column_name", "value"))
        .filter(F.col("value") != "")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_filled"),
            F.count_distinct("value").alias("n_distinct"),
            F.max(F.length("value")).alias("max_length"),
        )
    )
    return presence_stats.join(stats, "column_name", "left").fillna(
        0, ["n_filled", "n_distinct"]
    )


def registry_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the release and flag those with conflicting values.

    Includes well-formed lines in corrupt files. ``conflict`` means more than one name or state.
    """
    records = read_registry(spark, folder).records
    registry_rows = records.select(
        "file_name",
        get_cell_by_header("EIN").alias("ein"),
        get_cell_by_header("NAME").alias("name"),
        get_cell_by_header("STATE").alias("state"),
    )
    return (
        registry_rows.filter(F.col("ein") != KEY_HEADER)
        .groupBy("ein")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("file_name").alias("n_files"),
            F.count_distinct("name").alias("n_names"),
            F.sort_array(F.collect_set("state")).alias("states"),
        )
        .filter(F.col("n_rows") > 1)
        .withColumn("conflict", (F.col("n_names") > 1) | (F.array_size("states") > 1))
        .withColumn("states", F.array_join("states", ","))
    )


def registry_release_diff(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the release with ``registry_master`` and write the change set ``registry_changes``.

    For each well-formed key, the most complete line in the release is compared with the latest row
    in the master. Returns the keys that were ``added`` or ``removed``, and those whose name or
    address ``changed``.
    """
    output_dir = output_dir or new_work_dir(spark, "registry")
    records = read_registry(spark, folder).records
    master = spark.read.parquet(f"{folder}/registry_master.parquet")

    cells = [
        get_cell_by_header(REGISTRY_HEADERS[column]).alias(column)
        for column in COMPARED_COLUMNS
    ]
    new_records = (
        records.withColumn("ein", get_cell_by_header(KEY_HEADER))
        .filter(F.col("ein").rlike(KEY_PATTERN))
        .groupBy("ein")
        .agg(F.min_by(F.struct(*cells), _order_by_completeness()).alias("new"))
    )
    old_records = (
        master.filter(F.col("ein").rlike(KEY_PATTERN))
        .groupBy("ein")
        .agg(F.max_by(F.struct(*COMPARED_COLUMNS), "row_id").alias("old"))
    )

    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    changed_fields = [
        F.when(~F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}")), column)
        for column in COMPARED_COLUMNS
    ]
    changes = (
        old_records.join(new_records, "ein", "full")
        .filter(~F.col("old").eqNullSafe(F.col("new")))
        .select(
            "ein",
            change.alias("change"),
            F.when(change == "changed", F.concat_ws(",", *changed_fields)).alias(
                "changed_fields"
            ),
            F.col("old.state").alias("old_state"),
            F.col("new.state").alias("new_state"),
        )
    )
    changes.write.parquet(f"{output_dir}/registry_changes", mode="overwrite")
    return spark.read.parquet(f"{output_dir}/registry_changes")


def sample_key_list(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.05,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Sample ``registry_master`` into the key file ``combined_EIN_sample`` for a trial ingest.

    The sample is stratified by state: each contributes exactly ``fraction`` of its well-formed
    keys, rounded up so that even the smallest is represented. Keys are selected in seeded hash
    order, which makes the sample independent of row order and partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}.")
    output_dir = output_dir or new_work_dir(spark, "registry")
    ensure_checkpoint_dir(spark)
    master = spark.read.parquet(f"{data_dir}/registry_master.parquet")

    population = (
        master.filter(F.col("ein").rlike(KEY_PATTERN))
        .groupBy("ein")
        .agg(F.coalesce(F.max_by("state", "row_id"), F.lit("unknown")).alias("state"))
        .withColumn("lot", F.xxhash64(F.lit(seed).cast("bigint"), "ein"))
    )
    # Use decimal arithmetic, since 100 * 0.07 is slightly more than 7 in floating point.
    sample_size = F.ceil(F.col("key_total") * F.lit(Decimal(str(fraction))))
    sample = (
        with_neighbours(population, "state", ["lot", "ein"])
        .filter(F.col("running_total") <= sample_size)
        .select("ein", "state", F.col("key_total").alias("n_in_state"))
        .checkpoint()
    )
    (
        sample.select(F.col("ein").alias(KEY_HEADER))
        .write.options(**CSV_OPTIONS)
        .csv(f"{output_dir}/combined_{KEY_HEADER}_sample", mode="overwrite")
    )
    return sample


def skipped_files(files: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Return the CSV files that are unreadable or lack a ``required`` header, with the reason."""
    has_required = functools.reduce(
        operator.and_,
        [F.array_contains("header", name) for name in required],
        F.lit(True),
    )
    status = F.col("status")
    reason = F.when(status != "read", status).when(~has_required, "missing_column")
    return files.filter((status != "ignored") & reason.isNotNull()).select(
        "file_name", reason.alias("reason"), "n_rows", "n_malformed"
    )


def _order_by_completeness() -> Column:
    """Build the deduplication sort key: most non-empty cells, then file name and line number."""
    n_filled = F.array_size(F.array_remove("cells", ""))
    return F.struct(-n_filled, "file_name", "line_no")
