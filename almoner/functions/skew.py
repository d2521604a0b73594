"""Utilities for balancing work across tasks, even when a hot key holds a large share of rows."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.workspace import ensure_checkpoint_dir

# Maximum number of tasks a salted join spreads each key over. Jobs replicate the other side only
# for the salts a key actually uses, so a high value adds no cost for rare keys.
N_SALTS = 4096

# The Bloom filter uses 16 bits per key, in pages of 64 words of 64 bits. It is capped at 128 MB,
# where it still rejects 98% of non-matching rows for 100 million keys.
FILTER_PAGE_WORDS = 64
FILTER_PAGE_KEYS = 256
MAX_FILTER_PAGES = 2**18


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes. It is negative if broadcasts are off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` stay within ``spark.sql.autoBroadcastJoinThreshold``, by measuring them.

    Spark's own estimate is of little use after a filter or an aggregate. The size taken here is
    that of the rows as JSON, which errs on the high side. Pass rows that are checkpointed.
    """
    limit = broadcast_limit(rows.sparkSession)
    if limit < 0:
        return False
    n_bytes = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))) + 32)).first()[0]
    return (n_bytes or 0) <= limit


def repartition_if_few_splits(
    rows: DataFrame, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition ``rows`` if the file scan's input splits would use at most half of the cores.

    Pages compress so well that a modest file can take minutes to parse. Scans with enough splits,
    which includes any large scan, are not shuffled. If ``rows`` is the result of a join, pass the
    original file scan as ``scan``.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_splits = (rows if scan is None else scan).rdd.getNumPartitions()
    return rows.repartition(n_cores) if 2 * n_splits <= n_cores else rows


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``keys`` and definite non-matches.

    The split is map-side, so only candidate rows need to be shuffled for an exact join, which helps
    with wide rows. Small key sets are broadcast as hashes. Larger ones use a blocked Bloom filter
    sized by key count, with a false positive rate of about 0.5%. ``keys`` should be checkpointed.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    n_keys = keys.count()
    probe_key = rows[key].cast(keys.schema[key].dataType.simpleString())
    if 32 * n_keys <= broadcast_limit(rows.sparkSession):
        hashes = keys.select(F.xxhash64(key).alias("hash"))
        may_match = F.xxhash64(probe_key) == hashes["hash"]
        return (
            rows.join(F.broadcast(hashes), may_match, "left_semi"),
            rows.join(F.broadcast(hashes), may_match, "left_anti"),
        )

    n_pages = min(n_keys // FILTER_PAGE_KEYS + 1, MAX_FILTER_PAGES)

    def locate_bits(value: Column) -> tuple[Column, Column, Column]:
        digest = F.xxhash64(value, F.lit("key filter"))
        one = F.lit(1).cast("bigint")
        word, *bits = (
            F.shiftright(digest, 6 * n).bitwiseAND(63).cast("int") for n in range(5)
        )
        mask = F.lit(0)
        for bit in bits:
            mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit))
        return F.shiftrightunsigned(digest, 30) % n_pages, word, mask

    page, word, mask = locate_bits(F.col(key))
    word_indices = F.sequence(F.lit(0), F.lit(FILTER_PAGE_WORDS - 1))
    dense = F.transform(
        word_indices, lambda n: F.coalesce(F.try_element_at("words", n), F.lit(0))
    )
    pages = (
        keys.groupBy(page.alias("page"), word.alias("word"))
        .agg(F.bit_or(mask).alias("bits"))
        .groupBy("page")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("words")
        )
        .select("page", dense.alias("words"))
        .checkpoint()
    )

    page, word, mask = locate_bits(probe_key)
    may_match = (page == pages["page"]) & (
        F.get(pages["words"], word).bitwiseAND(mask) == mask
    )
    return (
        rows.join(F.broadcast(pages), may_match, "left_semi"),
        rows.join(F.broadcast(pages), may_match, "left_anti"),
    )


def deduplicate_wide_rows(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate wide ``rows`` by ``key``, shuffling only the likely duplicates.

    Duplicate keys are found from the key column alone, so all other rows skip the shuffle.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    duplicate_keys = (
        rows.groupBy(key).count().filter(F.col("count") > 1).select(key).checkpoint()
    )
    candidate_rows, unique_rows = split_by_bloom_filter(rows, duplicate_keys, key)
    return unique_rows.unionByName(candidate_rows.dropDuplicates([key]))


def with_neighbours(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str] = (),
    weight: Column | None = None,
    n_slices: int | None = None,
) -> DataFrame:
    """Compute lag, lead and totals per ``key`` in ``order``, spreading hot keys across tasks.

    Adds ``previous`` and ``following``, structs of the adjacent rows' ``order`` and ``columns``
    that are null at a key's boundaries. Also adds ``running_total`` and ``key_total``, the
    cumulative and per-key sums of ``weight`` (1 by default). ``key`` must not be null and ``order``
    must be unique within each key.

    Rows are range-partitioned by key and order into evenly sized slices, and the window functions
    run within each slice. A hot key spans many slices, which are combined using one summary row per
    slice. Unless ``n_slices`` is given, Spark picks the number of slices and coalesces small ones.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    partition_args = [n_slices, key, *order] if n_slices else [key, *order]
    # Range boundaries are sampled, so checkpoint to keep them stable across multiple reads.
    sliced = (
        rows.withColumn("weight", F.lit(1) if weight is None else weight)
        .repartitionByRange(*partition_args)
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    values = F.struct(*order, *columns)

    # Only a slice's last key can continue into the next, so this broadcast has one key per slice.
    last_keys = sliced.groupBy("slice").agg(F.max(key).alias(key)).select(key)
    cross_slice_window = Window.partitionBy(key).orderBy("slice")
    slice_boundaries = (
        sliced.join(F.broadcast(last_keys), key, "left_semi")
        .groupBy(key, "slice")
        .agg(
            F.min(values).alias("head"),
            F.max(values).alias("tail"),
            F.sum("weight").alias("sum"),
        )
        .select(
            key,
            "slice",
            F.lag("tail").over(cross_slice_window).alias("row_before"),
            F.lead("head").over(cross_slice_window).alias("row_after"),
            (F.sum("sum").over(cross_slice_window) - F.col("sum")).alias("sum_before"),
            F.sum("sum").over(Window.partitionBy(key)).alias("sum_of_key"),
        )
    )

    if n_slices:
        sliced = sliced.repartition(n_slices, key, "slice")
    slice_window = Window.partitionBy(key, "slice").orderBy(*order)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return sliced.join(slice_boundaries, [key, "slice"], "left").select(
        *rows.columns,
        F.coalesce(F.lag(values).over(slice_window), "row_before").alias("previous"),
        F.coalesce(F.lead(values).over(slice_window), "row_after").alias("following"),
        (
            F.sum("weight").over(running_window) + F.coalesce("sum_before", F.lit(0))
        ).alias("running_total"),
        F.coalesce("sum_of_key", F.sum("weight").over(full_window)).alias("key_total"),
    )
