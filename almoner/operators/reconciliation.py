"""Reconcile keys and profiles with the registry: repair keys, link keyless rows, prune and flag.

``registry_master`` is the most recently loaded release. If it has multiple rows for a key, the
one with the highest ``row_id`` is the current record.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.skew import N_SALTS
from almoner.operators.keyed_writes import delete_keys
from almoner.schemas import KEY_HEADER, KEY_PATTERN
from almoner.sources.files import get_cell_by_header, read_key_file, read_registry
from almoner.sources.tables import create_scratch_table
from almoner.workspace import ensure_checkpoint_dir

# A block of similar names is split again while it would produce more candidate pairs than this.
MAX_BLOCK_PAIRS = 1024


def repair_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair keys in the key file that are not nine digits and so cannot match a page.

    Returns one row per malformed ``raw_key``, with the repaired ``ein`` (null if unrepairable)
    and whether that key exists in the registry.
    """
    keys = read_key_file(spark, f"{data_dir}/key_lines.parquet")
    master = spark.read.parquet(f"{data_dir}/registry_master.parquet")

    malformed_keys = (
        keys.filter(~F.col("ein").rlike(KEY_PATTERN))
        .groupBy(F.col("ein").alias("raw_key"))
        .agg(F.count("*").alias("n_lines"))
        .withColumn("ein", _repair_key(F.col("raw_key")))
        # Salt the join to avoid skew: many raw keys may map to the same key or to null.
        .withColumn("salt", F.pmod(F.hash("raw_key"), N_SALTS))
    )
    registered_keys = (
        malformed_keys.select("ein", "salt")
        .distinct()
        .join(master.select("ein").distinct(), "ein")
        .withColumn("in_registry", F.lit(True))
    )
    return (
        malformed_keys.join(registered_keys, ["ein", "salt"], "left")
        .select("raw_key", "n_lines", "ein", "in_registry")
        .fillna({"in_registry": False})
    )


def prune_delisted(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Delete the profiles whose key was in the loaded release but is not in the new one.

    The new release is parsed leniently. Well-formed lines in corrupt files and repairable keys
    count as present, so a truncated download or a dropped leading zero does not delete a profile.
    Uses a scratch copy of ``charities`` unless ``table`` is given. Returns the deleted rows.
    """
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    ensure_checkpoint_dir(spark)
    spark.catalog.refreshTable(table)
    profiles = spark.table(table)
    master = spark.read.parquet(f"{data_dir}/registry_master.parquet")
    records = read_registry(spark, data_dir).records

    key_variants = F.array_distinct(F.array("cell", _repair_key(F.col("cell"))))
    release_keys = records.select(get_cell_by_header(KEY_HEADER).alias("cell")).select(
        F.explode(key_variants).alias("ein")
    )
    delisted = (
        master.select("ein")
        .distinct()
        .join(release_keys.distinct(), "ein", "left_anti")
    )
    rows_to_delete = (
        profiles.join(delisted, "ein").select("ein", "name", "rating").checkpoint()
    )
    delete_keys(spark, table, rows_to_delete)
    return rows_to_delete


def registry_profile_mismatches(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Return the stored profiles whose name or state differs from the registry.

    Name comparison ignores case and punctuation, and state comparison ignores case. A missing
    value on either side does not count as a mismatch.
    """
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )
    master = spark.read.parquet(f"{data_dir}/registry_master.parquet")

    state_in_address = F.regexp_extract("address", r" ([A-Z]{2}) [0-9]++\z", 1)
    profiles = charities.select(
        "ein",
        F.col("name").alias("profile_name"),
        F.nullif(state_in_address, F.lit("")).alias("profile_state"),
    )
    latest_records = master.groupBy("ein").agg(
        F.max_by("name", "row_id").alias("registry_name"),
        F.max_by("state", "row_id").alias("registry_state"),
    )
    name_differs = _normalize_name(F.col("profile_name")) != _normalize_name(
        F.col("registry_name")
    )
    state_differs = F.col("profile_state") != F.translate(
        "registry_state", string.ascii_lowercase, string.ascii_uppercase
    )
    return (
        profiles.join(latest_records, "ein")
        .select(
            "ein",
            "profile_name",
            "registry_name",
            "profile_state",
            "registry_state",
            F.coalesce(name_differs, F.lit(False)).alias("name_differs"),
            F.coalesce(state_differs, F.lit(False)).alias("state_differs"),
        )
        .filter(F.col("name_differs") | F.col("state_differs"))
    )


def link_keyless_rows(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find the registry key for each ``legacy_charities`` row that is missing one.

    A registry row matches if its ZIP code equals the one at the end of the address and the names,
    ignoring case and punctuation, are within ``max_distance`` edits. Returns the closest match,
    with ties broken by lowest key, and the number of matching keys.
    """
    ensure_checkpoint_dir(spark)
    legacy = spark.read.parquet(f"{data_dir}/legacy_charities.parquet")
    master = spark.read.parquet(f"{data_dir}/registry_master.parquet")

    keyless = legacy.filter(F.col("ein").isNull() | (F.col("ein") == "")).select(
        "row_id",
        F.regexp_extract("address", r"[0-9]{5}\z", 0).alias("zip"),
        _normalize_name(F.col("name")).alias("name"),
        F.pmod(F.hash("row_id"), N_SALTS).alias("salt"),
    )
    registry_names = (
        master.filter(
            F.col("ein").rlike(KEY_PATTERN) & F.col("zip").rlike(r"\A[0-9]{5}")
        )
        .select(
            "ein",
            F.substring("zip", 1, 5).alias("zip"),
            _normalize_name(F.col("name")).alias("listed_name"),
        )
        .filter(F.col("listed_name") != "")
        .distinct()
        .withColumn("salt", F.pmod(F.hash("listed_name"), N_SALTS))
        .checkpoint()
    )

    # Many keys may share a name, so pre-aggregate them before matching. A key with multiple
    # names in one ZIP code gets its own group so that it is only counted once.
    name_counts = (
        registry_names.groupBy("zip", "ein", "salt")
        .agg(F.count("*").alias("n_names"))
        .withColumn("n_names", F.sum("n_names").over(Window.partitionBy("zip", "ein")))
    )
    multi_name_key = F.when(F.col("n_names") > 1, F.col("ein"))
    key_groups = (
        registry_names.join(name_counts, ["zip", "ein", "salt"])
        .groupBy("zip", "listed_name", multi_name_key.alias("own_key"))
        .agg(F.min("ein").alias("ein"), F.count("*").alias("n_keys"))
        .checkpoint()
    )

    name_pairs = fuzzy_match_names(
        keyless.filter((F.col("zip") != "") & (F.col("name") != "")).select(
            "zip", "name"
        ),
        key_groups.select("zip", F.col("listed_name").alias("name")),
        max_distance,
    )
    matches = (
        name_pairs.join(key_groups, ["zip", "listed_name"])
        .groupBy(
            "zip", "name", "own_key", F.when(F.isnull("own_key"), F.col("listed_name"))
        )
        .agg(
            F.min(F.struct("distance", "ein")).alias("best"),
            F.max("n_keys").alias("n_keys"),
        )
        .groupBy("zip", "name")
        .agg(F.min("best").alias("best"), F.sum("n_keys").alias("n_matches"))
    )
    salted_matches = (
        keyless.select("zip", "name", "salt").distinct().join(matches, ["zip", "name"])
    )
    return (
        keyless.join(salted_matches, ["zip", "name", "salt"], "left")
        .select("row_id", "best.ein", "best.distance", "n_matches")
        .fillna({"n_matches": 0})
    )


def fuzzy_match_names(
    queries: DataFrame, listed: DataFrame, max_distance: int
) -> DataFrame:
    """Return all name pairs that share a ZIP code and are within ``max_distance`` edits.

    Both inputs have ``zip`` and ``name``; the output is ``(zip, name, listed_name, distance)``.

    Blocking avoids a cross join within each ZIP code. If a listed name is split into
    ``max_distance + 1`` segments, any matching name contains one of them unchanged at about the
    same position (Li et al., "Pass-Join", VLDB 2011), so only names that share such a segment are
    compared. A frequent segment, such as FOUNDATION, produces an oversized block. Matching names
    stay within the distance once that segment is removed, so their remainders are split the same
    way until every block is small. Blocking introduces no false negatives.
    """
    n_segments = max_distance + 1
    is_query = F.col("is_wanted")
    delta = F.when(is_query, max_distance).otherwise(0)
    # `rest` is the remainder of the name; `length` is the length of listed remainders it can match.
    rest, length = F.col("rest"), F.col("length")
    pending = (
        queries.withColumn("is_wanted", F.lit(True))
        .unionByName(listed.withColumn("is_wanted", F.lit(False)))
        .distinct()
        .withColumn("rest", F.col("name"))
        .withColumn(
            "length",
            F.explode(F.sequence(F.length(rest) - delta, F.length(rest) + delta)),
        )
        .filter(length > 0)
        .withColumn("block", F.xxhash64("zip", length))
    )

    segment, shift = F.col("segment"), F.col("shift")
    offset = F.floor(segment * length / n_segments)
    size = (F.floor((segment + 1) * length / n_segments) - offset).cast("int")
    start = (offset + shift + 1).cast("int")
    # Some unchanged segment has at most one edit per segment before it, and likewise after it.
    is_valid_position = (
        (F.abs(shift) <= segment)
        & (F.abs(F.length(rest) - length - shift) <= max_distance - segment)
        & (start >= 1)
        & (start + size - 1 <= F.length(rest))
    )
    block_window = Window.partitionBy("block")
    n_queries = F.sum("n_wanted").over(block_window).cast("double")
    n_pairs = n_queries * F.sum("n_listed").over(block_window)
    needs_split = (F.col("n_pairs") > MAX_BLOCK_PAIRS) & (length >= n_segments)

    finalized = None
    while True:
        blocks = (
            pending.withColumn(
                "segment", F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
            )
            .withColumn("shift", F.explode(F.sequence(-delta, delta)))
            .filter(is_valid_position)
            .select(
                "zip",
                "name",
                "is_wanted",
                F.overlay(rest, F.lit(""), start, size).alias("rest"),
                (length - size).alias("length"),
                F.xxhash64("block", segment, F.substr(rest, start, size)).alias(
                    "block"
                ),
                F.pmod(F.hash("name"), N_SALTS).alias("salt"),
            )
        )
        block_sizes = (
            blocks.groupBy("block", "salt")
            .agg(
                F.count_if(is_query).alias("n_wanted"),
                F.count_if(~is_query).alias("n_listed"),
            )
            .select("block", "salt", n_pairs.alias("n_pairs"))
            .filter(F.col("n_pairs") > 0)
        )
        blocks = blocks.join(block_sizes, ["block", "salt"]).checkpoint()
        small_blocks = blocks.filter(~needs_split)
        finalized = (
            small_blocks if finalized is None else finalized.unionByName(small_blocks)
        )
        pending = blocks.filter(needs_split)
        if pending.isEmpty():
            break
        pending = pending.distinct()

    candidates = finalized.filter(~is_query).withColumnRenamed("name", "listed_name")
    # levenshtein returns -1 above the threshold. The explode stops the filter from recomputing it.
    distance = F.explode(F.array(F.levenshtein("name", "listed_name", max_distance)))
    return (
        finalized.filter(is_query)
        .join(candidates, ["block", "zip"])
        .select("zip", "name", "listed_name", distance.alias("distance"))
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def _repair_key(raw_key: Column) -> Column:
    """Restore a nine-digit key corrupted by spreadsheet formatting; null if unrepairable.

    Strips extra cells, surrounding spaces, a trailing ``.0`` and hyphens, then left-pads with zeros.
    """
    first_cell = F.trim(F.substring_index(raw_key, ",", 1))
    digits = F.regexp_replace(first_cell, r"\.0\z|-", "")
    return F.when(digits.rlike(r"\A[0-9]{1,9}\z"), F.lpad(digits, 9, "0"))


def _normalize_name(name: Column) -> Column:
    """Strip everything but ASCII letters and digits from a name and convert it to uppercase."""
    return F.upper(F.regexp_replace(name, "[^A-Za-z0-9]+", ""))
