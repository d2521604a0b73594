"""Parquet tables in the Spark catalog that have a unique key and are updated in place.

Parquet supports neither constraints nor updates. The key is a table property that writers enforce,
and an update rewrites whole partitions. To keep rewrites small, jobs hash-partition the tables they
create by key. The data is stored in the backing table ``<name>__partitions``, and ``<name>`` is a
view over it that exposes only the declared columns.

Spark's overwrite is not atomic, so readers are redirected while it runs:

    write the new rows to a staging directory -> redirect reads to it -> overwrite -> redirect back

An interruption at any point leaves either the old rows or the new ones, and the next job completes
the rewrite. The staging directory is then deleted, leaving a single copy of the table. No other
directory is ever deleted, and a table's directory is overwritten only if ``owns_folder`` is true.

Each table has one writer at a time. The writer refreshes the table first, because a session caches
file listings and would otherwise miss writes from other sessions.

Streaming logs and outputs are plain partitioned datasets outside the catalog. For these,
`read_partitions` and `overwrite_partitions` access only the specified partitions.
"""

import json
import logging
import math
import re
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from almoner.sources.files import glob_literal, list_files
from almoner.workspace import new_work_dir

logger = logging.getLogger(__name__)

COLUMN_TYPES = {
    "TEXT": StringType(),
    "REAL": DoubleType(),
    "INTEGER": LongType(),
    "BLOB": BinaryType(),
}

PARTITION = "key_partition"
PARTITIONS_SUFFIX = "__partitions"
STAGING_SUFFIX = ".spare"

# Half a million profiles produce a file of about 100 MB.
ROWS_PER_PARTITION = 500_000
MIN_PARTITIONS = 16

# Where Spark stages output files before a commit. A killed write leaves its files here.
UNCOMMITTED_FILE_PATTERNS = (
    ".spark-staging-*/*",
    "_temporary/*/task_*",
    "_temporary/*/_temporary/*",
)

# Staging directories that this process has written and not yet deleted.
_own_spares: set[str] = set()


@dataclass(frozen=True)
class TableLayout:
    """Storage layout of a table. ``store`` is the backing Spark table, located at ``folder``.

    ``owns_folder`` is False for a table backed by a snapshot, and None for an externally created
    table. ``detoured`` lists the partitions currently read from the staging directory.
    An unpartitioned table has ``n_partitions`` of 0, and all of its rows count as partition 0.
    """

    name: str
    store: str
    folder: str
    owns_folder: bool | None
    key: StructField | None
    n_partitions: int
    detoured: list[int]

    @property
    def key_name(self) -> str | None:
        return self.key and self.key.name

    @property
    def spare(self) -> str:
        return self.folder + STAGING_SUFFIX

    @property
    def partition(self) -> Column:
        """Expression that computes a row's partition ID from its key."""
        if not self.n_partitions:
            return F.lit(0)
        return F.pmod(
            F.hash(F.col(self.key.name).cast(self.key.dataType)), self.n_partitions
        )


def estimate_num_partitions(n_rows: int) -> int:
    """Estimate the partition count for a table or log with ``n_rows`` rows."""
    return max(math.ceil(n_rows / ROWS_PER_PARTITION), MIN_PARTITIONS)


def create_table(
    spark: SparkSession, table: str, columns: Mapping[str, str], n_partitions: int = 0
) -> None:
    """Create ``table`` if it does not exist. An existing table's schema is not validated.

    ``columns`` maps each name to one of `COLUMN_TYPES`. At most one type may be followed by
    ``UNIQUE``, which marks that column as the key. If ``n_partitions`` is set, the table is
    hash-partitioned by key. Use `estimate_num_partitions` to choose a count and `compact_table` to
    adjust it later.
    """
    fields, keys = [], []
    for name, declaration in columns.items():
        type_name, _, constraint = " ".join(declaration.upper().split()).partition(" ")
        if type_name not in COLUMN_TYPES or constraint not in ("", "UNIQUE"):
            raise ValueError(f"Column {name!r} has the unknown type {declaration!r}.")
        fields.append(StructField(name, COLUMN_TYPES[type_name]))
        if constraint:
            keys.append(name)
    if len(keys) > 1:
        raise ValueError(f"A table has at most one unique key, not {keys}.")
    if n_partitions and not keys:
        raise ValueError("Only a table with a unique key can be partitioned.")

    if spark.catalog.tableExists(table):
        return
    if n_partitions:
        _create_partitioned(spark, table, StructType(fields), keys[0], n_partitions)
    else:
        spark.sql(
            f"CREATE TABLE IDENTIFIER(:table) ({StructType(fields).toDDL()}) USING parquet "
            "TBLPROPERTIES ('unique_key' = :key, 'owns_folder' = 'true')",
            {"table": table, "key": keys[0] if keys else ""},
        )


def create_table_from(
    rows: DataFrame, table: str, key: str = "ein", n_partitions: int | None = None
) -> None:
    """Create a partitioned ``table`` from ``rows`` if absent. It is visible only once loaded."""
    spark = rows.sparkSession
    if not spark.catalog.tableExists(table):
        n_partitions = n_partitions or estimate_num_partitions(rows.count())
        _create_partitioned(spark, table, rows.schema, key, n_partitions, rows)


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """List the tables in ``database``. Partitioned tables appear once; other views are excluded."""
    table_types = {
        table.name: table.tableType for table in spark.catalog.listTables(database)
    }
    physical_tables = [
        name for name, kind in table_types.items() if kind in ("MANAGED", "EXTERNAL")
    ]
    views = {
        name + PARTITIONS_SUFFIX: name
        for name, kind in table_types.items()
        if kind == "VIEW"
    }
    return [views.get(name, name) for name in physical_tables]


def unique_key(spark: SparkSession, table: str) -> str | None:
    """Return the unique key column of ``table``, or None if it was created without one.

    An externally created table must declare its key first. Assuming it has none would silently
    turn every update into a duplicate row.
    """
    properties_df = spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:table)", {"table": table})
    properties = dict(properties_df.collect())
    if "unique_key" not in properties:
        raise ValueError(
            f"Set the property unique_key of {table} to a column, or to '' for none."
        )
    return properties["unique_key"] or None


def open_table(spark: SparkSession, table: str) -> TableLayout:
    """Refresh ``table``, complete any interrupted rewrite, and return its layout."""
    layout = _get_layout(spark, table)
    spark.catalog.refreshTable(layout.store)
    if layout.detoured:
        logger.warning("Finishing a rewrite of %s that was stopped", table)
        _return_from_spare(spark, layout)
    return replace(layout, detoured=[])


def read_partitions_for_keys(table: str, keys: DataFrame) -> DataFrame:
    """Read the current rows of the partitions that ``keys`` hash to.

    Returns all rows if the table is unpartitioned or ``keys`` lacks its key column.
    """
    spark = keys.sparkSession
    layout = open_table(spark, table)
    if not layout.n_partitions or layout.key_name not in keys.columns:
        return spark.table(table)
    return _read_table_partitions(spark, layout, _get_partition_ids(keys, layout))


def append_rows(table: str, rows: DataFrame) -> None:
    """Append ``rows`` to ``table`` by column name, without enforcing key uniqueness.

    Missing columns are filled with nulls. The insert fails if ``rows`` has extra columns.
    """
    _append(rows, open_table(rows.sparkSession, table))


def overwrite_table(table: str, rows: DataFrame) -> None:
    """Overwrite ``table`` with ``rows``, which may be derived from it and may add columns."""
    layout = open_table(rows.sparkSession, table)
    _rewrite(rows, layout, list(range(layout.n_partitions or 1)))


def delete_and_insert_rows(
    table: str, removed: DataFrame, column: str, inserts: DataFrame | None = None
) -> None:
    """Delete the rows of ``table`` that match ``removed`` on ``column``, and add ``inserts``.

    ``removed`` must identify existing rows by that column and the table's key. Only their
    partitions are rewritten. Inserts into other partitions are appended, and no files change if
    both inputs are empty. Checkpoint the inputs first, since the table changes during the call.
    """
    spark = removed.sparkSession
    layout = open_table(spark, table)
    if partitions := _get_partition_ids(removed, layout):
        existing = _read_table_partitions(spark, layout, partitions)
        is_null = F.col(column).isNull()
        # Null keys bypass the join to avoid skew, since they would all shuffle to one task.
        rows = existing.filter(~is_null).join(
            removed.select(column), column, "left_anti"
        )
        rows = rows.unionByName(existing.filter(is_null))
        if inserts is not None:
            in_rewrite = layout.partition.isin(partitions)
            rows = rows.unionByName(inserts.filter(in_rewrite))
            inserts = inserts.filter(~in_rewrite)
        _rewrite(rows, layout, partitions)
    if inserts is not None and not inserts.isEmpty():
        _append(inserts, layout)


def add_columns(spark: SparkSession, table: str, columns: StructType) -> None:
    """Add any missing ``columns`` to ``table`` as nulls, without rewriting data files."""
    layout = open_table(spark, table)
    if _add_missing_columns(spark, layout, columns) and layout.n_partitions:
        _point_name(spark, layout)


def compact_table(spark: SparkSession, table: str) -> None:
    """Compact the small files left by appends and adjust the partition count to the row count."""
    layout = open_table(spark, table)
    rows = spark.table(table)
    if not layout.n_partitions:
        _rewrite(rows.hint("rebalance"), layout, [0])
        return
    new_layout = replace(layout, n_partitions=estimate_num_partitions(rows.count()))
    staged_ids = list(range(max(layout.n_partitions, new_layout.n_partitions)))
    _stage_partitions(rows, replace(new_layout, detoured=staged_ids))
    _set_property(spark, layout.store, "key_partitions", new_layout.n_partitions)
    _return_from_spare(spark, replace(new_layout, detoured=staged_ids))


def read_rows_on_disk(spark: SparkSession, table: str) -> DataFrame:
    """Read every data file written for ``table``, whether or not it is live.

    Includes the staging directory and any readable uncommitted files from a killed write.
    """
    layout = _get_layout(spark, table)
    parent, _, name = layout.folder.rpartition("/")
    folders = list_files(spark, parent, only=[name, name + STAGING_SUFFIX])
    uncommitted = [
        entry
        for folder in folders
        for pattern in UNCOMMITTED_FILE_PATTERNS
        for entry in list_files(spark, folder.path, pattern)
    ]
    reader = spark.read.schema(spark.table(table).schema)
    reader = reader.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
    return reader.parquet(
        *[glob_literal(entry.path) for entry in folders + uncommitted]
    )


def create_scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the shared directory and return its name."""
    database = f"trial_{uuid.uuid4().hex}"
    spark.sql(
        "CREATE DATABASE IDENTIFIER(:database) LOCATION :location",
        {"database": database, "location": new_work_dir(spark, "database")},
    )
    return database


def create_scratch_table(
    spark: SparkSession,
    snapshot: str,
    key: str = "ein",
    *,
    for_append: bool = False,
    n_partitions: int = 0,
) -> str:
    """Register a Parquet snapshot as a table in a new database and return the table name.

    The table is copy-on-write: the first change moves it to its own directory, so the snapshot is
    never modified. The rows are copied up front only if ``for_append`` or ``n_partitions`` is set.
    Pass an empty ``key`` for a table without a unique key.
    """
    rows = spark.read.parquet(snapshot)
    path = spark._jvm.org.apache.hadoop.fs.Path(snapshot)
    name = path.getName().removesuffix(".parquet")
    table = f"{create_scratch_database(spark)}.{name}"
    if n_partitions:
        create_table_from(rows, table, key, n_partitions)
        return table

    # Qualify the path, since the catalog resolves relative paths against the database directory.
    location = (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )
    if for_append:
        location = new_work_dir(spark, name)
        rows.write.parquet(location)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:table) ({rows.schema.toDDL()}) USING parquet "
        "LOCATION :location TBLPROPERTIES ('unique_key' = :key, 'owns_folder' = :owns)",
        {
            "table": table,
            "location": location,
            "key": key,
            "owns": str(for_append).lower(),
        },
    )
    return table


def list_partition_folders(spark: SparkSession, dataset: str) -> dict[str, str]:
    """Map partition value strings to their directories. Empty if the dataset does not exist yet."""
    folders = list_files(spark, dataset, pattern="*=*")
    return {
        folder.name.rstrip("/").partition("=")[2]: folder.path for folder in folders
    }


def read_partitions(
    spark: SparkSession,
    dataset: str,
    schema: str,
    values: Collection[date | int] | None = None,
) -> DataFrame:
    """Read the dataset partitions matching ``values``, or all partitions by default.

    A filter would return the same rows, but Spark would first list the files of every partition.
    """
    folders = list_partition_folders(spark, dataset)
    selected = (
        folders.keys() if values is None else folders.keys() & set(map(str, values))
    )
    if not selected:
        return spark.createDataFrame([], schema).limit(0)
    return (
        spark.read.schema(schema)
        .option("basePath", dataset)
        .parquet(*map(folders.get, selected))
    )


def overwrite_partitions(
    rows: DataFrame, dataset: str, column: str, values: Collection[date | int]
) -> None:
    """Overwrite the partitions matching ``values`` with ``rows``, leaving the others unchanged.

    Spark stages the new files and then moves each partition into place, so the dataset stays
    readable while they are computed, and a failure before the commit leaves it unchanged.
    """
    rows = rows.hint("rebalance", column).checkpoint()
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        dataset, "overwrite", column
    )

    # Dynamic overwrite skips partitions that receive no rows, so clear those explicitly.
    empty_partitions = set(values) - {
        value for (value,) in rows.select(column).distinct().collect()
    }
    folders = (
        list_partition_folders(rows.sparkSession, dataset) if empty_partitions else {}
    )
    for value in folders.keys() & set(map(str, empty_partitions)):
        rows.drop(column).limit(0).write.parquet(folders[value], mode="overwrite")


def _describe(spark: SparkSession, table: str) -> dict:
    metadata_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", {"table": table}
    )
    return json.loads(metadata_df.first()[0])


def _quote_identifier(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def _set_property(spark: SparkSession, table: str, name: str, value: object) -> None:
    spark.sql(
        f"ALTER TABLE {table} SET TBLPROPERTIES ('{name}' = :value)",
        {"value": str(value)},
    )


def _get_layout(spark: SparkSession, table: str) -> TableLayout:
    table_meta = store_meta = _describe(spark, table)
    name = store = _quote_identifier(
        table_meta["schema_name"], table_meta["table_name"]
    )
    if table_meta["type"] == "VIEW":
        store = _quote_identifier(
            table_meta["schema_name"], table_meta["table_name"] + PARTITIONS_SUFFIX
        )
        store_meta = _describe(spark, store)
    is_parquet = store_meta.get("provider", "").lower() == "parquet"
    if not is_parquet or (name == store and store_meta.get("partition_columns")):
        raise ValueError(
            f"{table} is not a Parquet table, unpartitioned or partitioned by key."
        )

    properties = store_meta.get("table_properties", {})
    location = store_meta["location"].rstrip("/")
    owns_folder = {"true": True, "false": False}.get(properties.get("owns_folder"))
    key = table_meta.get("table_properties", {}).get("unique_key")
    if owns_folder and location.endswith(STAGING_SUFFIX):
        location = location.removesuffix(STAGING_SUFFIX)
        staged_ids = [0]
    else:
        staged_match = re.search(
            rf"{PARTITION} NOT IN (\(.*?\))", table_meta.get("view_text", "")
        )
        staged_ids = (
            list(map(int, re.findall(r"\d+", staged_match[1]))) if staged_match else []
        )
    return TableLayout(
        name,
        store,
        location,
        owns_folder,
        spark.table(store).schema[key] if key else None,
        int(properties.get("key_partitions", 0)),
        staged_ids,
    )


def _create_partitioned(
    spark: SparkSession,
    table: str,
    schema: StructType,
    key: str,
    n_partitions: int,
    rows: DataFrame | None = None,
) -> None:
    store = re.sub(r"(`?)\Z", rf"{PARTITIONS_SUFFIX}\1", table, count=1)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {store} ({schema.toDDL()}) USING parquet "
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({PARTITION} int) "
        f"TBLPROPERTIES ('key_partitions' = '{n_partitions:d}', 'owns_folder' = 'true')"
    )
    if rows is not None:
        partitioned = rows.withColumn(PARTITION, F.pmod(F.hash(key), n_partitions))
        partitioned.hint("rebalance", PARTITION).write.insertInto(store, overwrite=True)
    # CREATE VIEW does not support parameter markers, so escape the key manually.
    escaped_key = re.sub(r"(['\\])", r"\\\1", key)
    spark.sql(
        f"CREATE VIEW {table} TBLPROPERTIES ('unique_key' = '{escaped_key}') "
        f"AS SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {store}"
    )


def _get_partition_ids(keys: DataFrame, layout: TableLayout) -> list[int]:
    if not layout.n_partitions:
        return [] if keys.isEmpty() else [0]
    return sorted(
        partition_id
        for (partition_id,) in keys.select(layout.partition).distinct().collect()
    )


def _read_table_partitions(
    spark: SparkSession, layout: TableLayout, partitions: list[int]
) -> DataFrame:
    rows = spark.table(layout.store)
    if not layout.n_partitions:
        return rows
    return rows.filter(F.col(PARTITION).isin(partitions)).drop(PARTITION)


def _add_missing_columns(
    spark: SparkSession, layout: TableLayout, columns: StructType
) -> bool:
    existing = spark.table(layout.store).columns
    missing = StructType(
        [StructField(f.name, f.dataType) for f in columns if f.name not in existing]
    )
    if missing.fields:
        spark.sql(f"ALTER TABLE {layout.store} ADD COLUMNS ({missing.toDDL()})")
    return bool(missing.fields)


def _append(rows: DataFrame, layout: TableLayout) -> None:
    existing = rows.sparkSession.table(layout.name)
    aligned = existing.limit(0).unionByName(rows, allowMissingColumns=True)
    if layout.owns_folder is False:
        _rewrite(existing.union(aligned), layout, [0])
    elif layout.n_partitions:
        partitioned = aligned.withColumn(PARTITION, layout.partition).hint(
            "rebalance", PARTITION
        )
        partitioned.write.insertInto(layout.store)
    else:
        aligned.write.insertInto(layout.store)


def _rewrite(rows: DataFrame, layout: TableLayout, partitions: list[int]) -> None:
    """Overwrite ``partitions`` with ``rows``. Every row must belong to one of those partitions."""
    spark = rows.sparkSession
    schema = spark.table(layout.store).drop(PARTITION).schema
    new_fields = [
        StructField(f.name, f.dataType)
        for f in rows.schema
        if f.name not in schema.names
    ]
    rows = rows.to(StructType(schema.fields + new_fields))
    if layout.owns_folder:
        _stage_partitions(rows, replace(layout, detoured=partitions))
        _return_from_spare(spark, replace(layout, detoured=partitions))
        return

    store_meta = _describe(spark, layout.store)
    database_dir = unquote(
        spark.catalog.getDatabase(store_meta["schema_name"]).locationUri
    )
    folder = f"{database_dir}/{store_meta['table_name']}-{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    _add_missing_columns(spark, layout, rows.schema)
    _point_name(spark, replace(layout, folder=folder))
    _set_property(spark, layout.store, "owns_folder", "true")
    logger.info(
        "%s moved to %s, and left %s as it was", layout.name, folder, layout.folder
    )


def _stage_partitions(rows: DataFrame, layout: TableLayout) -> None:
    """Stage the new rows of the ``detoured`` partitions and redirect reads to the staged files."""
    spark = rows.sparkSession
    if layout.n_partitions:
        rows = rows.withColumn(PARTITION, layout.partition).hint("rebalance", PARTITION)
    _own_spares.add(layout.spare)
    try:
        rows.drop(PARTITION).write.parquet(layout.spare, mode="overwrite")
    except Exception:
        _remove_owned_staging_dir(spark, layout)
        raise
    _add_missing_columns(spark, layout, rows.schema)
    _point_name(spark, layout)


def _return_from_spare(spark: SparkSession, layout: TableLayout) -> None:
    """Overwrite the ``detoured`` partitions from the staging directory. Safe to retry."""
    schema = spark.table(layout.store).drop(PARTITION).schema
    rows = spark.read.schema(schema).parquet(glob_literal(layout.spare))
    if layout.n_partitions:
        rows.withColumn(PARTITION, layout.partition).write.insertInto(
            layout.store, overwrite=True
        )
        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        partition_rows = spark.sql(f"SHOW PARTITIONS {layout.store}").collect()
        existing_ids = {
            int(partition.rpartition("=")[2]) for (partition,) in partition_rows
        }
        for partition_id in existing_ids & set(layout.detoured) - set(
            _get_partition_ids(rows, layout)
        ):
            partition_spec = f"PARTITION ({PARTITION} = {partition_id:d})"
            spark.sql(f"TRUNCATE TABLE {layout.store} {partition_spec}")
    else:
        rows.write.parquet(layout.folder, mode="overwrite")
    _point_name(spark, replace(layout, detoured=[]))
    _remove_owned_staging_dir(spark, layout)


def _point_name(spark: SparkSession, layout: TableLayout) -> None:
    """Update the table location or view definition to match ``layout`` in one catalog call."""
    if not layout.n_partitions:
        folder = layout.spare if layout.detoured else layout.folder
        spark.sql(f"ALTER TABLE {layout.name} SET LOCATION :folder", {"folder": folder})
        return
    columns = ", ".join(
        map(_quote_identifier, spark.table(layout.store).drop(PARTITION).columns)
    )
    query = f"SELECT {columns} FROM {layout.store}"
    if layout.detoured:
        query += f" WHERE {PARTITION} NOT IN ({', '.join(map(str, layout.detoured))})"
        query += f" UNION ALL SELECT {columns} FROM parquet.{_quote_identifier(glob_literal(layout.spare))}"
    spark.sql(f"ALTER VIEW {layout.name} AS {query}")


def _remove_owned_staging_dir(spark: SparkSession, layout: TableLayout) -> None:
    """Delete the staging directory if this process wrote it, else leave it for the next rewrite."""
    if layout.spare in _own_spares:
        path = spark._jvm.org.apache.hadoop.fs.Path(layout.spare)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        _own_spares.remove(layout.spare)
