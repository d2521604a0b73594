"""Erase organizations from every table so that a later ingest or replay cannot restore them.

Deleting a profile is not enough: the next ingest recreates it as long as its key is listed and its
page is captured. The targets are catalog tables, each updated in place as described in
`sources.tables`. An interrupted run therefore loses no unrelated records, and a rerun completes
the erasure.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.skew import fits_broadcast, split_by_bloom_filter
from almoner.operators.keyed_writes import delete_keys
from almoner.schemas import PAGE_PATH
from almoner.sources.files import parse_key_line
from almoner.sources.tables import (
    open_table,
    overwrite_table,
    read_rows_on_disk,
    create_scratch_table,
)
from almoner.workspace import ensure_checkpoint_dir, new_work_dir


@dataclass(frozen=True)
class ErasureTarget:
    """A table to erase from. ``count_name`` is the receipt column for its deleted record count.

    ``key`` is the name of the key column, or an expression that derives the key. Rows with the
    same ``copies_by`` value are duplicates and count as one record.
    """

    table: str
    count_name: str
    key: str | Column = "ein"
    copies_by: str | None = None


def erase_organizations(
    spark: SparkSession,
    data_dir: str,
    database: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Erase the keys in ``data_dir``'s ``charity_removals`` from profiles, pages and the key list.

    The targets are ``charities``, ``legacy_charities``, ``page_captures``, ``saved_pages`` and
    ``key_lines`` in ``database``, or scratch copies from ``data_dir`` if no database is given.
    Captures are matched by the key in their URL, regardless of host or status, and saved pages by
    their file name prefix. Returns the receipt from `erase_keys`.
    """

    def resolve_table(name: str) -> str:
        if database:
            return f"{database}.{name}"
        return create_scratch_table(
            spark, f"{data_dir}/{name}.parquet", key="", for_append=True
        )

    url_key = F.regexp_extract("url", f"{PAGE_PATH}([^/?#]*)", 1)
    file_name_key = F.regexp_extract("file_name", r"\A[^_.]*", 0)
    targets = [
        ErasureTarget(resolve_table("charities"), "n_profiles"),
        ErasureTarget(resolve_table("legacy_charities"), "n_legacy"),
        ErasureTarget(
            resolve_table("page_captures"), "n_captures", url_key, copies_by="seq"
        ),
        ErasureTarget(resolve_table("saved_pages"), "n_files", file_name_key),
        ErasureTarget(
            resolve_table("key_lines"), "n_lines", parse_key_line(F.col("line_text"))
        ),
    ]
    removals = spark.read.parquet(f"{data_dir}/charity_removals.parquet")
    return erase_keys(removals, targets, output_dir)


def erase_keys(
    keys: DataFrame, targets: list[ErasureTarget], output_dir: str | None = None
) -> DataFrame:
    """Delete all records for the ``ein`` values in ``keys``, ignoring null and empty values.

    After deletion, each target's files are scanned, and the job fails if a matching record remains.
    Targets that do not own their directory are rejected, since their old files would stay on disk.
    Targets are processed in reverse order, so list an ingest's inputs after its output.

    Returns one row per key with its deleted record count for each target. These rows are also
    appended to ``erasure_receipts`` with a timestamp. Targets with no matches are not rewritten.
    """
    spark = keys.sparkSession
    ensure_checkpoint_dir(spark)
    output_dir = output_dir or new_work_dir(spark, "erasure")
    if non_owning_tables := [
        t.table for t in targets if not open_table(spark, t.table).owns_folder
    ]:
        raise ValueError(
            f"Set the property owns_folder of {', '.join(non_owning_tables)} to 'true' first."
        )
    requested_keys = (
        keys.select("ein").filter(F.col("ein") != "").distinct().checkpoint()
    )

    counts = {
        target.count_name: erase_from(target, requested_keys)
        for target in reversed(targets)
    }
    for target in targets:
        if not count_items(
            read_rows_on_disk(spark, target.table), target, requested_keys
        ).isEmpty():
            raise RuntimeError(
                f"Files that a killed write left in {target.table} hold erased keys."
            )

    receipt = requested_keys
    for target in targets:
        deleted_counts = counts[target.count_name].withColumnRenamed(
            "n_items", target.count_name
        )
        receipt = receipt.join(deleted_counts, "ein", "left")
    receipt = receipt.fillna(0).checkpoint()
    timestamped_receipt = receipt.withColumn("erased_at", F.current_timestamp())
    timestamped_receipt.write.parquet(f"{output_dir}/erasure_receipts", mode="append")
    return receipt


def erase_from(target: ErasureTarget, requested_keys: DataFrame) -> DataFrame:
    """Delete ``requested_keys`` from ``target`` and return the deleted record count per key."""
    spark = requested_keys.sparkSession
    df = spark.table(target.table)
    counts = count_items(df, target, requested_keys).checkpoint()
    if counts.isEmpty():
        return counts
    if isinstance(target.key, str):
        delete_keys(
            spark,
            target.table,
            counts.select(F.col("ein").alias(target.key)),
            target.key,
        )
        return counts

    # Page rows are wide and skewed (one key may have a third of them), so a Bloom filter lets most
    # skip the join. Of the candidates, only false positives are retained, identified by key.
    keyed_df = df.withColumn("erased_key", F.coalesce(target.key, F.lit("")))
    matched_keys = counts.select(F.col("ein").alias("erased_key"))
    candidates, unmatched = split_by_bloom_filter(keyed_df, matched_keys, "erased_key")
    false_positives = (
        candidates.select("erased_key")
        .distinct()
        .join(matched_keys, "erased_key", "left_anti")
    )
    false_positives = false_positives.checkpoint()
    false_positives = (
        F.broadcast(false_positives)
        if fits_broadcast(false_positives)
        else false_positives
    )
    retained_df = unmatched.unionByName(
        candidates.join(false_positives, "erased_key", "left_semi")
    )
    overwrite_table(target.table, retained_df.select(*df.columns))
    return counts


def count_items(
    df: DataFrame, target: ErasureTarget, requested_keys: DataFrame
) -> DataFrame:
    """Return ``ein`` and its record count, ``n_items``, for each requested key found in ``df``."""
    key = F.col(target.key) if isinstance(target.key, str) else target.key
    n_items = F.count_distinct(target.copies_by) if target.copies_by else F.count("*")
    return (
        df.groupBy(key.alias("ein"))
        .agg(n_items.alias("n_items"))
        .join(requested_keys, "ein")
    )
