"""Cluster near-duplicate documents using b-bit MinHash and a multi-index Hamming join.

    text -> shingle set -> signature -> masked chunks -> buckets -> candidate clusters -> components

A signature consists of m chunks of b-bit MinHash values (Li and Koenig, "b-Bit Minwise Hashing",
2010). If two signatures differ in fewer than (e + 1) * m hashes, some chunk has at most e
differences. Each chunk is therefore indexed once for every way to mask e hashes, and any two
signatures within that distance share a bucket (Norouzi et al., "Fast Search in Hamming Space
with Multi-Index Hashing", 2012). Close signatures connect documents into candidate clusters, whose
members are then verified by the exact Jaccard similarity of their shingle sets.

No step materializes all pairs of a bucket or cluster. Pairs are compared in tiles of bounded size,
and a tile emits at most one edge per document. Pages built from one template land in the same
buckets without being near duplicates. Such a large, sparsely linked ("loose") group is treated as
one candidate cluster and split by its rarest shingles before any sets are compared, which loses
no matches.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import combinations, count, groupby
from operator import attrgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.skew import (
    N_SALTS,
    fits_broadcast,
    split_by_bloom_filter,
    repartition_if_few_splits,
)
from almoner.llm.batches import slice_batches
from almoner.operators.graphs import connected_components
from almoner.workspace import checkpoint_and_free_shuffles, ensure_checkpoint_dir

# A tile compares two blocks. A block has about this many documents, or this many 64-bit values of
# their signatures or shingle sets, whichever it reaches first.
BLOCK_DOCUMENTS = 512
BLOCK_VALUES = 2**20

# A large group is loose if more blocks than this would have to be compared with all of its members.
# Beyond that point, counting its shingles shuffles less data than replicating its sets to every tile.
MAX_OPEN_BLOCKS = 8

SLICE_BYTES = 4 * 2**20
DOCUMENTS_PER_TASK = 10_000
LINKS_PER_TASK = 250_000

# An odd multiplier with well-spread bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Takes the values of a tile's left and right documents and returns a boolean matrix of linked pairs.
LinkPredicate = Callable[[list[np.ndarray], list[np.ndarray]], np.ndarray]

# Takes the (doc_id, group) rows of loose groups and returns (doc_id, root) edges.
LargeGroupLinker = Callable[[DataFrame], DataFrame]


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the ``documents`` in ``data_dir`` at 0.85 Jaccard similarity of five-word shingles."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_near_duplicates(repartition_if_few_splits(documents), threshold=0.85)


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Keep the document with the lowest id in each component found by `find_near_duplicates`.

    Rows with a null id or a text without words are never matched and are kept. Rows with the same
    id and text are deduplicated. An id with several texts is dropped only if none of them is kept,
    so no component loses all its members. Columns are unchanged, and empty input gives empty output.
    """
    has_id = F.col("doc_id").isNotNull()
    affected_ids = (
        find_near_duplicates(documents, threshold)
        .where(has_id)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .where(~F.col("kept") | (F.col("n_rows") > 1))
        .checkpoint()
    )

    # Shuffle only the rows that may be dropped or have a duplicate id.
    candidates, unaffected = split_by_bloom_filter(
        documents.where(has_id), affected_ids, "doc_id"
    )
    deduplicated = candidates.dropDuplicates(["doc_id", "text"]).join(
        affected_ids.where(~F.col("kept")), "doc_id", "left_anti"
    )
    return unaffected.unionByName(deduplicated).unionByName(documents.where(~has_id))


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    chunk_errors: int = 1,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Two documents are linked if the Jaccard similarity of their shingle sets (see `hash_shingles`)
    is at least ``threshold``. ``component_id`` is the lowest id in the connected component, and that
    document is ``kept``. Every pair of close signatures is found; ``miss_rate`` bounds the
    probability that the signatures of a pair exactly at the threshold are not close.

    A null or wordless text has no shingles. Like a row with a null id, it is never linked and is
    kept. Rows with a duplicate id are all returned and count as one node of the graph. Columns
    other than ``doc_id`` and ``text`` are ignored, and empty input gives empty output.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    scheme = SignatureScheme.for_threshold(threshold, chunk_errors, miss_rate)
    texts = documents.select(F.col("doc_id").cast("bigint"), "text")

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            sets = [
                hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [hashes.size for hashes in sets],
                    "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "signature": pa.array(
                        list(scheme.sign(sets)), pa.list_(pa.int64())
                    ),
                }
            )

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            sets = [
                hash_shingles(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            values = pa.array(
                [hashes.view(np.int64) for hashes in sets], pa.list_(pa.int64())
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "values": values})

    sketch_schema = (
        "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>"
    )
    is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    sketches = (
        texts.mapInArrow(compute_sketches, sketch_schema)
        .withColumn("digest", F.when(is_eligible, F.col("digest")))
        .checkpoint()
    )

    # Coalesce the narrow tables below to a task count based on the number of documents, which may
    # be far lower than the session's shuffle partition count.
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, sketches.count() // DOCUMENTS_PER_TASK)

    # Deduplicate identical shingle sets before the join; the lowest doc_id represents each set.
    representatives = (
        sketches.where(is_eligible)
        .groupBy("digest")
        .agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("first"))
        .select("digest", "first.*")
        .checkpoint()
        .coalesce(n_tasks)
    )

    buckets = build_lsh_buckets(representatives, scheme, n_tasks)
    candidate_clusters = find_group_components(
        buckets.withColumns(
            {"n_values": F.lit(scheme.n_chunks), "is_anchor": F.lit(True)}
        ),
        representatives.select("doc_id", F.col("signature").alias("values")),
        scheme.are_close,
        n_tasks,
        link_loose=lambda loose_members: loose_members.withColumnRenamed(
            "group", "root"
        ),
    )

    attribute_dfs = [
        candidate_clusters.select(
            F.explode(F.array("doc_id", "root")).alias("doc_id"), "root"
        ),
        buckets.select("doc_id", "centrality"),
        representatives.select("doc_id", "n_shingles"),
    ]
    candidates = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), attribute_dfs
        )
        .groupBy("doc_id")
        .agg(
            F.max("root").alias("group"),
            F.max("centrality").alias("centrality"),
            F.max("n_shingles").alias("n_values"),
        )
        .where(F.col("group").isNotNull())
        .withColumn("is_anchor", F.lit(True))
        .checkpoint()
        .coalesce(n_tasks)
    )
    candidate_texts, _ = split_by_bloom_filter(texts, candidates, "doc_id")
    sets = candidate_texts.mapInArrow(
        compute_shingles, "doc_id bigint, values array<bigint>"
    )
    # Rows with a duplicate id may produce duplicate or empty sets.
    sets = (
        sets.where(F.array_size("values") > 0).distinct().checkpoint().coalesce(n_tasks)
    )
    are_linked = partial(are_similar, threshold=threshold)

    def link_by_rare_shingles(loose_members: DataFrame) -> DataFrame:
        loose_sets = (
            sets.join(loose_members, "doc_id", "left_semi")
            .repartition(n_tasks)
            .checkpoint()
        )
        groups = build_rare_shingle_buckets(loose_sets, threshold, n_tasks)
        return find_group_components(groups, loose_sets, are_linked, n_tasks)

    components = find_group_components(
        candidates, sets, are_linked, n_tasks, link_by_rare_shingles
    )
    labels = (
        representatives.join(components, "doc_id", "left")
        .select("digest", F.coalesce("root", "doc_id").alias("root"))
        .checkpoint()
        .coalesce(n_tasks)
    )
    return (
        join_group_attributes(sketches.drop("signature"), labels, "digest")
        .select(
            "doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id")
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def hash_shingles(text: str | None, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles of ``shingle_words`` words.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    forms a single shingle.
    """
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if not words:
        return hashes
    width = min(shingle_words, len(words))
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for offset in range(width):
        shingles = (
            shingles + hashes[offset : offset + len(shingles)]
        ) * HASH_MULTIPLIER
        shingles ^= shingles >> np.uint64(32)
    shingles.sort()
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def are_similar(
    left: list[np.ndarray], right: list[np.ndarray], threshold: float
) -> np.ndarray:
    """Return a boolean matrix of the set pairs with exact Jaccard similarity >= ``threshold``."""
    ratio = Fraction(threshold).limit_denominator(10**6)
    vocabulary, right_codes = np.unique(np.concatenate(right), return_inverse=True)
    sizes = np.array([len(shingles) for shingles in right])
    starts = np.cumsum(sizes) - sizes

    similar = np.empty((len(left), len(right)), bool)
    for row, shingles in enumerate(left):
        codes = np.searchsorted(vocabulary, shingles).clip(max=len(vocabulary) - 1)
        is_member = np.zeros(len(vocabulary), bool)
        is_member[codes[vocabulary[codes] == shingles]] = True
        intersection = np.add.reduceat(is_member[right_codes], starts, dtype=np.int64)
        union = len(shingles) + sizes - intersection
        similar[row] = intersection * ratio.denominator >= union * ratio.numerator
    return similar


@dataclass(frozen=True)
class SignatureScheme:
    """The layout of a signature: ``n_chunks`` 64-bit words of ``chunk_hashes`` hashes each."""

    n_chunks: int
    chunk_hashes: int
    chunk_errors: int

    @classmethod
    def for_threshold(
        cls, threshold: float, chunk_errors: int = 1, miss_rate: float = 1e-6
    ) -> "SignatureScheme":
        """Return the shortest scheme that meets ``miss_rate`` for pairs at the threshold."""
        if not (
            0.5 <= threshold <= 1 and 0 <= chunk_errors <= 3 and miss_rate >= 1e-12
        ):
            raise ValueError(
                "Need a threshold of 0.5 to 1, 0 to 3 errors and a rate from 1e-12."
            )
        # Each hash of a pair at the threshold differs with this probability. Chunks are sized so
        # that the index tolerates twice the expected number of differences.
        p_diff = max(round(1 - threshold, 9), 0.01)
        chunk_hashes = min(int((chunk_errors + 1) / (2 * p_diff)), 8)
        for n_chunks in count(1):
            scheme, n = (
                cls(n_chunks, chunk_hashes, chunk_errors),
                n_chunks * chunk_hashes,
            )
            tail = range(scheme.max_distance + 1, n + 1)
            p_miss = sum(
                math.comb(n, d) * p_diff**d * (1 - p_diff) ** (n - d) for d in tail
            )
            if p_miss <= miss_rate:
                return scheme

    @property
    def hash_bits(self) -> int:
        return min(63 // self.chunk_hashes, 16)

    @property
    def max_distance(self) -> int:
        """The largest Hamming distance that guarantees some chunk is within ``chunk_errors``."""
        return (self.chunk_errors + 1) * self.n_chunks - 1

    @property
    def masks(self) -> list[int]:
        """One bit mask for every way to zero out ``chunk_errors`` hashes of a chunk."""
        fields = [
            (2**self.hash_bits - 1) << (self.hash_bits * n)
            for n in range(self.chunk_hashes)
        ]
        return [
            sum(subset)
            for subset in combinations(fields, self.chunk_hashes - self.chunk_errors)
        ]

    def sign(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute the b-bit MinHash signature of each shingle set, as one row of chunks per set."""
        n_hashes = self.n_chunks * self.chunk_hashes
        odd_multipliers = [
            xxhash.xxh32_intdigest(b"permutation", n) | 1 for n in range(n_hashes)
        ]
        permutations = np.array(odd_multipliers, np.uint32)[:, None]
        minima = np.full((len(sets), n_hashes), 2**32 - 1, np.uint32)
        for set_minima, shingles in zip(minima, sets):
            for start in range(0, len(shingles), 1024):
                permuted = permutations * shingles[start : start + 1024].astype(
                    np.uint32
                )
                np.minimum(set_minima, permuted.min(axis=1), out=set_minima)

        # Minima are biased toward small values, so mix them before truncating to b bits.
        hashes = (minima.astype(np.uint64) * HASH_MULTIPLIER) >> np.uint64(
            64 - self.hash_bits
        )
        fields = hashes.astype(np.int64).reshape(
            len(sets), self.n_chunks, self.chunk_hashes
        )
        return (fields << (self.hash_bits * np.arange(self.chunk_hashes))).sum(axis=2)

    def are_close(self, left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
        """Return a boolean matrix of signature pairs differing in at most `max_distance` hashes."""
        shifts = self.hash_bits * np.arange(self.chunk_hashes)
        fields = (np.array(left + right)[:, :, None] >> shifts) & (
            2**self.hash_bits - 1
        )
        hashes = fields.astype(np.uint16).reshape(len(fields), -1)
        mismatches = hashes[: len(left), None] != hashes[None, len(left) :]
        return mismatches.sum(axis=2, dtype=np.uint16) <= self.max_distance


def build_lsh_buckets(
    signatures: DataFrame, scheme: SignatureScheme, n_tasks: int
) -> DataFrame:
    """Return ``group``, ``doc_id`` and ``centrality`` for the members of non-singleton buckets.

    Buckets with the same lowest doc_id are merged into one group. Near duplicates share most of
    their buckets, so they are compared in a few groups rather than a hundred. A document's
    centrality is the total size of its buckets, which is highest for the text that its cluster was
    derived from.
    """
    masked_chunk = F.col("chunk").bitwiseAND(F.col("mask"))
    bucket_keys = (
        signatures.select("doc_id", "signature")
        .repartition(n_tasks)
        .checkpoint()
        .select("doc_id", F.posexplode("signature").alias("chunk_no", "chunk"))
        .withColumn("mask", F.explode(F.lit(scheme.masks).cast("array<bigint>")))
        .select("doc_id", F.xxhash64("chunk_no", "mask", masked_chunk).alias("bucket"))
    )

    # Nearly all buckets are singletons. Counting just the keys first keeps them out of the join.
    shared_keys = (
        bucket_keys.groupBy("bucket").count().where(F.col("count") > 1).checkpoint()
    )
    candidates, _ = split_by_bloom_filter(
        bucket_keys, shared_keys.coalesce(n_tasks), "bucket"
    )
    salted = candidates.withColumn(
        "salt", F.pmod(F.hash("doc_id"), N_SALTS)
    ).checkpoint()

    bucket_window = Window.partitionBy("bucket")
    bucket_stats = salted.groupBy("bucket", "salt").agg(
        F.sum(F.count("*")).over(bucket_window).alias("size"),
        F.min(F.min("doc_id")).over(bucket_window).alias("group"),
    )
    centrality = F.sum("size").over(Window.partitionBy("doc_id"))
    return (
        salted.join(bucket_stats.where(F.col("size") > 1), ["bucket", "salt"])
        .select("group", "doc_id", centrality.alias("centrality"))
        .distinct()
        .checkpoint()
        .coalesce(n_tasks)
    )


def build_rare_shingle_buckets(
    sets: DataFrame, threshold: float, n_tasks: int
) -> DataFrame:
    """Build members for `find_group_components` so that any two similar ``sets`` share a group.

    Uses prefix filtering. Each set's shared shingles are ranked by descending frequency, so the rank
    of the rarest one that two sets have in common is at least the size of their overlap. If they are
    similar at threshold t, the overlap is at least t of either set and 2t / (1 + t) of the smaller,
    which is then an anchor of the shingle's bucket (Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection", 2008). Template shingles rank lowest and therefore produce no bucket.
    Buckets are merged as in `build_lsh_buckets`.
    """
    shingles = sets.select(
        "doc_id",
        F.array_size("values").alias("n_values"),
        F.explode("values").alias("shingle"),
    )
    shared_shingles = checkpoint_and_free_shuffles(
        shingles.groupBy("shingle").count().where(F.col("count") > 1)
    )

    # Add 0.5 to the rank so that rounding error cannot drop a pair exactly at the threshold.
    rank = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    )
    rare_shingles = checkpoint_and_free_shuffles(
        join_group_attributes(shingles, shared_shingles, "shingle")
        .where(F.col("count").isNotNull())
        .withColumn("reach", (rank + 0.5) / F.col("n_values"))
        .where(F.col("reach") >= threshold)
        .withColumn("is_anchor", F.col("reach") >= 2 * threshold / (1 + threshold))
        .select("doc_id", "n_values", "shingle", "is_anchor")
    )
    buckets = (
        rare_shingles.groupBy("shingle")
        .agg(
            F.min("doc_id").alias("group"),
            F.count("*").alias("size"),
            F.bool_or("is_anchor").alias("has_anchor"),
        )
        .where((F.col("size") > 1) & F.col("has_anchor"))
        .checkpoint()
    )
    return (
        join_group_attributes(rare_shingles, buckets, "shingle")
        .where(F.col("group").isNotNull())
        .groupBy("group", "doc_id")
        .agg(
            F.sum(F.sum("size")).over(Window.partitionBy("doc_id")).alias("centrality"),
            F.max("n_values").alias("n_values"),
            F.bool_or("is_anchor").alias("is_anchor"),
        )
        .checkpoint()
        .coalesce(n_tasks)
    )


def find_group_components(
    members: DataFrame,
    values: DataFrame,
    are_linked: LinkPredicate,
    n_tasks: int,
    link_loose: LargeGroupLinker | None = None,
) -> DataFrame:
    """Link documents within groups and return the component ``root`` of each non-root ``doc_id``.

    ``members`` has ``group``, ``doc_id``, ``centrality``, ``n_values`` and ``is_anchor``; a pair
    without an anchor need not be compared. ``values`` holds the arrays that ``are_linked`` compares.

    A group that fits in one block is a single tile. In a larger group, every member is first
    compared with the pivot, the most central member. Those that match it need not be compared with
    each other, as they are already connected. Only the unmatched members, or the anchors if they are
    fewer, are compared with the whole group, so a large group of near duplicates takes linear work.
    If those are still too many, the group is delegated to ``link_loose``, along with every group
    that shares a member with it.
    """
    block_fraction = F.greatest(
        F.col("n_values") / BLOCK_VALUES, F.lit(1 / BLOCK_DOCUMENTS)
    )
    pivot_id = F.max_by("doc_id", "centrality")
    large_groups = (
        members.groupBy("group")
        .agg(
            F.ceil(F.sum(block_fraction)).alias("n_blocks"), pivot_id.alias("pivot_id")
        )
        .where(F.col("n_blocks") > 1)
        .checkpoint()
        .coalesce(n_tasks)
    )
    enriched = (
        join_group_attributes(
            members.select("group", "doc_id", "is_anchor"), large_groups, "group"
        )
        .checkpoint()
        .coalesce(n_tasks)
    )
    tile_rows = enriched.where(F.col("pivot_id").isNull()).select(
        "group", F.lit(0).alias("block"), "doc_id", F.lit(0).alias("partner")
    )
    if large_groups.isEmpty():
        edges = compare_tiles(tile_rows, values, are_linked)
    else:
        large_members = enriched.where(F.col("pivot_id").isNotNull())
        known_edges, loose_groups, large_tile_rows = resolve_large_groups(
            large_members, values, are_linked, n_tasks
        )
        is_loose = F.col("is_loose")
        tile_rows = tile_rows.withColumn("is_loose", F.lit(False)).unionByName(
            large_tile_rows
        )
        if link_loose and not loose_groups.isEmpty():
            loose_members = join_group_attributes(
                enriched, loose_groups, "group"
            ).where(is_loose)
            affected_groups = (
                enriched.join(loose_members.select("doc_id"), "doc_id", "left_semi")
                .select("group", F.lit(True).alias("is_touched"))
                .distinct()
                .checkpoint()
            )
            is_affected = F.col("is_touched").isNotNull()
            delegated = join_group_attributes(enriched, affected_groups, "group").where(
                is_affected
            )
            known_edges = known_edges.unionByName(
                link_loose(delegated.select("doc_id", "group"))
            )
            tile_rows = join_group_attributes(
                tile_rows.where(~is_loose), affected_groups, "group"
            ).where(~is_affected)
        tile_rows = tile_rows.select("group", "block", "doc_id", "partner")
        edges = compare_tiles(tile_rows, values, are_linked).unionByName(known_edges)
    edges = edges.distinct().checkpoint().coalesce(n_tasks)

    # Contract each partition's edges into star graphs. With one partition, these are the components.
    n_partitions = edges.count() // LINKS_PER_TASK + 1
    if n_partitions == 1:
        return edges.coalesce(1).mapInArrow(contract_links, edges.schema).checkpoint()
    partitioned = edges.repartitionByRange(n_partitions, "root", "doc_id")
    stars = (
        partitioned.mapInArrow(contract_links, edges.schema)
        .toDF("node", "neighbour")
        .checkpoint()
    )
    return connected_components(stars).withColumnRenamed("node", "doc_id")


def resolve_large_groups(
    large_members: DataFrame, values: DataFrame, are_linked: LinkPredicate, n_tasks: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the member-to-pivot edges, the loose groups and the rows of the remaining tiles."""
    n_blocks = F.col("n_blocks")
    n_open_blocks = F.col("n_open_blocks")
    base_block = F.pmod(F.xxhash64("doc_id"), n_blocks)

    # Several groups can share a pivot, so group by pivot to compare each member with it only once.
    # The pivot is block -1, so it sorts first in its tiles and becomes the root of all its matches.
    member_rows = (
        large_members.groupBy(F.col("pivot_id").alias("group"), "doc_id")
        .agg(F.max(n_blocks).alias("n_blocks"))
        .select(
            "group", base_block.alias("block"), "doc_id", F.lit(-1).alias("partner")
        )
        .checkpoint()
        .coalesce(n_tasks)
    )
    pivot_rows = member_rows.withColumns(
        {"block": F.col("partner"), "doc_id": F.col("group"), "partner": F.col("block")}
    )
    pivot_edges = compare_tiles(
        member_rows.union(pivot_rows.distinct()), values, are_linked
    )
    pivot_edges = pivot_edges.checkpoint().coalesce(n_tasks)

    # Unmatched members (or the anchors, if fewer) move to extra "open" blocks, which are compared
    # with every block. The other members stay in their base blocks.
    pivot_results = (
        large_members.join(
            pivot_edges.withColumn("pivot_id", F.col("root")),
            ["pivot_id", "doc_id"],
            "left",
        )
        .checkpoint()
        .coalesce(n_tasks)
    )
    n_unmatched = F.count_if(F.col("root").isNull())
    n_anchors = F.count_if("is_anchor")
    open_fraction = F.least(n_unmatched, n_anchors) / F.count("*")
    unresolved_groups = (
        pivot_results.groupBy("group")
        .agg(
            F.ceil(F.max(n_blocks) * open_fraction).alias("n_open_blocks"),
            (n_anchors < n_unmatched).alias("by_anchors"),
        )
        .where(n_open_blocks > 0)
        .withColumn("is_loose", n_open_blocks > MAX_OPEN_BLOCKS)
        .checkpoint()
        .coalesce(n_tasks)
    )
    is_open = F.when(F.col("by_anchors"), F.col("is_anchor")).otherwise(
        F.col("root").isNull()
    )
    block = F.when(
        is_open, n_blocks + F.pmod(F.hash("doc_id"), n_open_blocks)
    ).otherwise(base_block)
    partners = F.sequence(
        F.when(is_open, 0).otherwise(n_blocks), n_blocks + n_open_blocks - 1
    )
    tile_rows = (
        join_group_attributes(pivot_results, unresolved_groups, "group")
        .where(n_open_blocks.isNotNull())
        .withColumns({"block": block, "partner": F.explode(partners)})
        .select("group", "block", "doc_id", "partner", "is_loose")
    )
    return pivot_edges, unresolved_groups.where(F.col("is_loose")), tile_rows


def join_group_attributes(
    members: DataFrame, attributes: DataFrame, join_key: str
) -> DataFrame:
    """Left-join ``attributes`` (one row per ``join_key``) onto ``members``, handling skewed keys.

    If ``attributes`` is too large to broadcast, the join is salted and each row is replicated to
    the salts that occur for its key.
    """
    if fits_broadcast(attributes):
        return members.join(F.broadcast(attributes), join_key, "left")
    salted = members.withColumn("salt", F.pmod(F.hash("doc_id"), N_SALTS))
    replicated = salted.select(join_key, "salt").distinct().join(attributes, join_key)
    return salted.join(replicated, [join_key, "salt"], "left").drop("salt")


def compare_tiles(
    tile_rows: DataFrame, values: DataFrame, are_linked: LinkPredicate
) -> DataFrame:
    """Compare each ``block`` of a ``group`` with its ``partner`` blocks, or with itself.

    Returns an edge from each ``doc_id`` to its ``root``, the first document in the tile that it is
    connected to, unless that is the document itself.
    """

    def compare_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.itertuples(index=False))
        edges = []
        for (_, low, high), tile in groupby(rows, attrgetter("group", "low", "high")):
            tile = list(tile)
            left = [doc.values for doc in tile if doc.block == low]
            right = [doc.values for doc in tile if doc.block == high]
            roots = np.arange(len(tile))
            linked = (
                are_linked(left, right) if left and right else np.zeros((0, 0), bool)
            )
            if low == high:
                np.fill_diagonal(linked, False)
            for idx in np.flatnonzero(linked.any(axis=1)):
                is_merged = np.zeros(len(tile), bool)
                is_merged[roots[idx]] = is_merged[roots[-len(right) :][linked[idx]]] = (
                    True
                )
                roots[is_merged[roots]] = is_merged.argmax()

            for idx in np.flatnonzero(roots != np.arange(len(tile))):
                edges.append((tile[idx].doc_id, tile[roots[idx]].doc_id))
            if len(edges) >= 50_000:
                yield pd.DataFrame(edges)
                edges = []
        if edges:
            yield pd.DataFrame(edges)

    return (
        tile_rows.join(values, "doc_id")
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner")
        .repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high", "block", "doc_id")
        .mapInPandas(compare_partition, "doc_id bigint, root bigint")
    )


def contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into star graphs using union-find.

    This preserves connectivity and reduces the number of connected-components iterations.
    """
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        path = []
        while node in parents:
            path.append(node)
            node = parents[node]
        parents.update(dict.fromkeys(path, node))
        return node

    for batch in batches:
        for edge in zip(batch["doc_id"].to_pylist(), batch["root"].to_pylist()):
            low, high = sorted(map(find_root, edge))
            if low != high:
                parents[high] = low
    if nodes := list(parents):
        yield pa.record_batch(
            {"doc_id": nodes, "root": [find_root(node) for node in nodes]}
        )
