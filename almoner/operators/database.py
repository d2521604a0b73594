"""Query, count and export database tables, and migrate legacy tables to the standard schema.

A database is a namespace in the Spark catalog. Jobs that take a ``data_dir`` run on a scratch copy
of the Parquet table in that directory unless a ``table`` is given.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.schemas import HIGH_RATING_THRESHOLD, PROFILE_COLUMNS, PROFILE_FIELDS
from almoner.sources.tables import (
    compact_table,
    list_tables,
    overwrite_table,
    create_scratch_table,
)
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

# Columns required by the standard schema. Missing columns are appended in this order.
STANDARD_COLUMNS = (
    "id",
    "name",
    "website",
    "budget",
    "cause",
    "geography",
    "mission",
    "vision",
    "programs_summary",
    "outcomes",
    "impact",
    "funding_needs",
    "match_rating",
    "fundable projects",
)

# Standard columns that are filled from a profile column.
COPIED_COLUMNS = {"id": "ein", "cause": "categories"}

# Unicode escapes from the site's payloads that lost their backslash, mapped to their characters.
BROKEN_UNICODE_ESCAPES = {"u0026": "&", "u0027": "'", "u003c": "<", "u003e": ">"}
PAYLOAD_FIELDS = ("categories", "website", "address", "phone", "mission")

# Match the literal None that older collectors wrote for missing parts of "street street2, city
# state zip". A None that starts a longer street name, as in "None Such Road", is not matched.
NONE_LITERAL_PATTERNS = (
    r"\ANone(?= )(?! [^,]+ (None)?,)",
    r"(?<= )None(?=, )",
    r"(?<=, )None(?= \S* \S*\z)",
    r"(?<= )None(?=( \S*)?\z)",
)


def query_table(
    spark: SparkSession, table: str, selection: Sequence[str] = (), clause: str = ""
) -> DataFrame:
    """Run ``SELECT <selection> FROM <table> <clause>``, defaulting to all columns and rows.

    All three are interpolated as raw Spark SQL, so they must come from a trusted source.
    """
    return spark.sql(
        f"SELECT {', '.join(selection or ['*'])} FROM {table} {clause or ''}"
    )


def query_with_clause(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Count aid organizations and average their ratings by status and stars using `query_table`."""
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    selection = [
        "coalesce(nonprofit_status, 'unknown') AS nonprofit_status",
        "coalesce(review, 'unknown') AS review",
        "count(*) AS n_charities",
        "avg(rating) FILTER (WHERE rating BETWEEN 0 AND 100) AS avg_rating",
    ]
    return query_table(
        spark, table, selection, "WHERE categories RLIKE '(?i)aid' GROUP BY ALL"
    )


def high_rated_charities(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    above: float = HIGH_RATING_THRESHOLD,
) -> DataFrame:
    """Return the stored profiles whose rating is strictly greater than ``above``."""
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    # Spark orders NaN above every number.
    return spark.table(table).filter((F.col("rating") > above) & ~F.isnan("rating"))


def count_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return the exact row count of every table in ``database``, including empty tables."""
    counts = [
        spark.table(f"{database}.{name}").agg(
            F.lit(name).alias("table_name"), F.count("*").alias("n_rows")
        )
        for name in list_tables(spark, database)
    ]
    if not counts:
        return spark.createDataFrame([], "table_name string, n_rows bigint")
    return reduce(DataFrame.unionByName, counts)


def export_database(spark: SparkSession, database: str, output_dir: str) -> DataFrame:
    """Export every table of ``database`` as JSON Lines to ``json_export/<name>`` in ``output_dir``.

    Each row is one UTF-8 JSON object containing every column, including nulls. An empty table
    produces an empty dataset. Returns the manifest written to the ``json_export`` root, with the
    ``table_name``, ``path`` and ``schema`` of each dataset.
    """
    tables = {
        name: spark.table(f"{database}.{name}") for name in list_tables(spark, database)
    }
    return export_tables(tables, output_dir, spark)


def export_tables(
    tables: Mapping[str, DataFrame], output_dir: str, spark: SparkSession
) -> DataFrame:
    """Export a mapping of table names to DataFrames in the same format as `export_database`."""
    export_dir = f"{output_dir}/json_export"
    entries = [
        {
            "table_name": name,
            "path": f"{export_dir}/{name}",
            "schema": df.schema.toDDL(),
        }
        for name, df in tables.items()
    ]
    manifest_schema = pa.schema(
        [(column, pa.string()) for column in ("table_name", "path", "schema")]
    )
    manifest = spark.createDataFrame(pa.Table.from_pylist(entries, manifest_schema))

    # Writing the manifest overwrites the entire previous export, which clears out dropped tables.
    manifest.write.json(export_dir, mode="overwrite")
    for name, df in tables.items():
        df.write.json(f"{export_dir}/{name}", encoding="UTF-8", ignoreNullFields=False)
    return manifest


def compact_database(spark: SparkSession, database: str) -> None:
    """Compact the small files of every table in ``database``, repartitioning by table size."""
    for name in list_tables(spark, database):
        compact_table(spark, f"{database}.{name}")


def standardize_table(spark: SparkSession, table: str = "charities") -> None:
    """Migrate ``table`` to the standard schema in place. The migration is idempotent."""
    spark.catalog.refreshTable(table)
    overwrite_table(table, standardize(spark.table(table)))


def standardize(df: DataFrame) -> DataFrame:
    """Append missing standard columns as null strings, and populate ``id`` and ``cause``.

    A non-null source value overwrites the standard column's existing value. The copy is skipped if
    the source column does not exist.
    """
    existing_cols = {column.lower() for column in df.columns}
    missing_cols = {
        column: F.lit(None).cast("string")
        for column in STANDARD_COLUMNS
        if column not in existing_cols
    }
    copied_cols = {
        target: F.coalesce(source, target)
        for target, source in COPIED_COLUMNS.items()
        if source in existing_cols
    }
    return df.withColumns(missing_cols).withColumns(copied_cols)


def standardize_charities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize a scratch copy of ``charities`` and return the stored result."""
    table = create_scratch_table(spark, f"{data_dir}/charities.parquet")
    standardize_table(spark, table)
    return spark.table(table).withColumnRenamed(
        "fundable projects", "fundable_projects"
    )


def standardize_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize a scratch copy of ``legacy_charities``, whose ``id`` and ``cause`` may be stale."""
    table = create_scratch_table(
        spark, f"{data_dir}/legacy_charities.parquet", key="row_id"
    )
    standardize_table(spark, table)
    return spark.table(table).withColumnRenamed(
        "fundable projects", "fundable_projects"
    )


def fill_budget_geography(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Standardize the table and backfill null ``budget`` and ``geography`` from the registry.

    Uses the income and ``city, state`` of each key's most recently loaded ``registry_master`` row.
    Manually entered values are preserved. Returns the rows with a non-null key, each with an
    ``in_registry`` flag.
    """
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    ensure_checkpoint_dir(spark)
    spark.catalog.refreshTable(table)
    standardized = standardize(spark.table(table))
    registry = spark.read.parquet(f"{data_dir}/registry_master.parquet")

    latest_entries = registry.groupBy("ein").agg(
        F.max_by(F.struct("income_amt", "city", "state"), "row_id").alias("entry")
    )
    location = F.concat_ws(
        ", ", F.nullif("entry.city", F.lit("")), F.nullif("entry.state", F.lit(""))
    )
    backfilled = (
        standardized.filter(F.col("ein").isNotNull())
        .join(latest_entries, "ein", "left")
        .withColumns(
            {
                "budget": F.coalesce(
                    "budget", F.col("entry.income_amt").cast("string")
                ),
                "geography": F.coalesce("geography", F.nullif(location, F.lit(""))),
                "in_registry": F.col("entry").isNotNull(),
            }
        )
        .drop("entry")
        .checkpoint()
    )

    null_key_rows = standardized.filter(F.col("ein").isNull())
    overwrite_table(table, null_key_rows.unionByName(backfilled.drop("in_registry")))
    return backfilled.select(
        "id",
        "name",
        "cause",
        F.col("budget").try_cast("bigint"),
        "geography",
        "in_registry",
    )


def merge_legacy_rows(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge ``legacy_charities`` into the profile table without overwriting non-null values.

    Each null field takes the latest non-null legacy value. Legacy rows with a null or empty key
    cannot be merged and are quarantined in ``keyless_legacy_rows``; stored rows with such keys are
    preserved. Returns the keyed rows with a ``source`` of stored, legacy or both.
    """
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    output_dir = output_dir or new_work_dir(spark, "merge")
    ensure_checkpoint_dir(spark)
    spark.catalog.refreshTable(table)
    stored = spark.table(table)
    legacy = spark.read.parquet(f"{data_dir}/legacy_charities.parquet")

    is_key_missing = F.col("ein").isNull() | (F.col("ein") == "")
    legacy.filter(is_key_missing).write.parquet(
        f"{output_dir}/keyless_legacy_rows", mode="overwrite"
    )

    latest_values = [
        F.max_by(field, F.when(F.col(field).isNotNull(), F.col("row_id"))).alias(field)
        for field in PROFILE_FIELDS
    ]
    legacy_by_ein = (
        legacy.filter(~is_key_missing)
        .withColumnRenamed("phone_number", "phone")
        .groupBy("ein")
        .agg(F.struct(*latest_values).alias("legacy"))
    )
    source = (
        F.when(F.col("legacy").isNull(), "stored")
        .when(F.col("is_stored"), "both")
        .otherwise("legacy")
    )
    merged = (
        stored.filter(~is_key_missing)
        .withColumn("is_stored", F.lit(True))
        .join(legacy_by_ein, "ein", "full")
        .withColumns(
            {field: F.coalesce(field, f"legacy.{field}") for field in PROFILE_FIELDS}
        )
        .select(*stored.columns, source.alias("source"))
        .checkpoint()
    )
    overwrite_table(
        table, merged.drop("source").unionByName(stored.filter(is_key_missing))
    )
    return merged.select(*PROFILE_COLUMNS, "source")


def clean_stored_profiles(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Repair profile values corrupted by older collectors or manual edits, without source pages.

    Applies the repairs from `build_profile_repairs`. Returns the repaired rows, with the modified
    field names in ``changed_fields``.
    """
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    ensure_checkpoint_dir(spark)
    spark.catalog.refreshTable(table)

    fields = ["rating", *PAYLOAD_FIELDS]
    cleaned = spark.table(table).withColumn("before", F.struct(*fields))
    for repair in build_profile_repairs().values():
        cleaned = cleaned.withColumns(repair)
    changed_fields = [
        F.when(~F.col(field).eqNullSafe(F.col("before")[field]), field)
        for field in fields
    ]
    repaired = (
        cleaned.select(
            "ein", *fields, F.concat_ws(",", *changed_fields).alias("changed_fields")
        )
        .filter(F.col("changed_fields") != "")
        .checkpoint()
    )
    overwrite_table(table, cleaned.drop("before"))
    return repaired


def build_profile_repairs() -> dict[str, dict[str, Column]]:
    """Map each data quality issue fixable without the source page to its repair expressions.

    The repairs decode broken Unicode escapes, remove literal ``None`` placeholders from addresses,
    deduplicate causes, and set ratings outside 0 to 100 to null.
    """
    unescaped = {field: F.col(field) for field in PAYLOAD_FIELDS}
    for broken_escape, character in BROKEN_UNICODE_ESCAPES.items():
        for field, text in unescaped.items():
            unescaped[field] = F.replace(text, F.lit(broken_escape), F.lit(character))
    rating = F.col("rating")
    causes = F.split("categories", ", ")
    return {
        "lost_escape": unescaped,
        "printed_none": {
            "address": F.regexp_replace("address", "|".join(NONE_LITERAL_PATTERNS), "")
        },
        "repeated_cause": {"categories": F.array_join(F.array_distinct(causes), ", ")},
        "rating_out_of_range": {"rating": F.when(rating.between(0, 100), rating)},
    }
