"""Measure the divergence between the term distributions of corpus sources, per language.

A term's smoothed share of a source is stored in parts per billion, so all arithmetic is exact. The
metric is Pearson's chi-squared divergence: the sum of ``(p - q) ** 2 // q`` over all terms of the
language.

A naive implementation evaluates every term for every source pair. However, most terms are absent
from most sources, and all absent terms of a source have the same share, so the sum decomposes into:

    a baseline with every term absent from both sources
    + a correction for each source's own terms, from a histogram of its counts
    + a correction for the terms present in both

The last correction uses an FP-tree (Han, Pei and Yin, "Mining Frequent Patterns without Candidate
Generation", 2000). Each term's nonzero counts are sorted by source and inserted as a path. Rare
terms produce few distinct paths, so many share a path or a prefix. The correction is computed once
per node-ancestor pair and weighted by the number of terms that pass through the node.
"""

import string
from collections.abc import Iterator
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.skew import fits_broadcast, repartition_if_few_splits
from almoner.llm.batches import coalesce_and_slice_batches, tokenize_texts
from almoner.llm.ranking import top_k_per_group
from almoner.workspace import checkpoint_and_free_shuffles, ensure_checkpoint_dir

# A term is a run of ASCII letters and non-ASCII characters.
TERM_ASCII = string.ascii_letters

SHARE_UNITS = 10**9
SLICE_BYTES = 12 * 2**20

COUNTS_SCHEMA = (
    "lang string, source string, term string, count bigint, n_documents bigint"
)
CORRECTIONS_SCHEMA = "lang string, source string, item string, value bigint"


class FPTree(NamedTuple):
    """FP-tree as parallel arrays of each node's item, parent (-1 if none) and total path weight."""

    items: np.ndarray
    parents: np.ndarray
    weights: np.ndarray


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the divergence between sources in ``documents`` and their most distinctive terms."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return compute_source_divergence(
        repartition_if_few_splits(documents.select("lang", "source", "text"))
    )


def compute_source_divergence(
    documents: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Compute pairwise source divergence and each source's overrepresented terms, per language.

    A language's vocabulary is the V terms found in at least ``min_documents`` of its documents,
    with only A-Z lowercased. In a source or language with N occurrences of vocabulary terms, a
    term's share is ``1 + 10**9 * (count + 1) // (N + V)``.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Where ``part`` is
    ``pair``, the item is another source and the value is the divergence from it. Where it is
    ``term``, the items are the ``top_terms`` terms overrepresented in the source relative to its
    language, scored by their contribution to the divergence from that language. Rows are ranked by
    descending value, with ties broken by item in UTF-8 order.

    A null text, language or source is treated as an empty string. A source with no vocabulary terms
    is still paired, with value 0 if the vocabulary is empty. Rows are neither truncated nor
    deduplicated. Extra columns are ignored, and empty input returns no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    columns = [
        F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")
    ]
    texts = documents.select(*columns)

    # The collected list has at most one entry per source; the output already has every source pair.
    terms = checkpoint_and_free_shuffles(
        texts.mapInArrow(count_terms, COUNTS_SCHEMA)
        .groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("n_documents").alias("n_documents"))
        .groupBy("lang", "term")
        .agg(
            F.sort_array(F.collect_list(F.struct("source", "count"))).alias("path"),
            F.sum("count").alias("lang_count"),
            F.sum("n_documents").alias("n_documents"),
        )
        .filter(F.col("n_documents") >= min_documents)
    )
    term_counts = terms.select("lang", "term", "lang_count", F.inline("path"))
    histogram = term_counts.groupBy("lang", "source", "count").agg(
        F.count("*").alias("n_terms")
    )
    histogram = histogram.checkpoint()

    # The mass of a source or language is the denominator of its shares, N + V.
    language_stats = terms.groupBy("lang").agg(
        F.count("*").alias("n_kept"), F.sum(F.col("lang_count") + 1).alias("lang_mass")
    )
    source_totals = histogram.groupBy("lang", "source").agg(
        F.sum(F.col("count") * F.col("n_terms")).alias("total")
    )
    sources = (
        texts.select("lang", "source")
        .distinct()
        .join(source_totals, ["lang", "source"], "left")
        .join(language_stats, "lang", "left")
        .fillna(0)
        .withColumn("mass", F.greatest(F.col("total") + F.col("n_kept"), F.lit(1)))
        .checkpoint()
    )
    maybe_broadcast = F.broadcast if fits_broadcast(sources) else lambda df: df

    masses = F.map_from_entries(F.collect_list(F.struct("source", "mass"))).alias(
        "masses"
    )
    shared_corrections = (
        terms.filter(F.array_size("path") > 1)
        .groupBy("lang", "path")
        .agg(F.count("*").alias("n_terms"))
        .join(maybe_broadcast(sources.groupBy("lang").agg(masses)), "lang")
        .withColumn(
            "masses",
            F.transform("path", lambda entry: F.col("masses")[entry["source"]]),
        )
        .sortWithinPartitions("lang", "path")
        .mapInArrow(correct_shared_terms, CORRECTIONS_SCHEMA)
    )
    other_sources = maybe_broadcast(
        sources.select("lang", "source", "mass").toDF("lang", "item", "other")
    )
    pair_divergences = (
        compute_disjoint_corrections(histogram, sources, other_sources)
        .unionByName(shared_corrections)
        .groupBy("lang", "source", "item")
        .agg(F.sum(F.col("value").cast("decimal(28)")).cast("bigint").alias("value"))
    )

    p, q = F.col("p"), F.col("q")
    overrepresented = (
        term_counts.join(maybe_broadcast(sources), ["lang", "source"])
        .withColumn("p", smoothed_share(F.col("count"), F.col("mass")))
        .withColumn("q", smoothed_share(F.col("lang_count"), F.col("lang_mass")))
        .filter(p > q)
        .select(
            "lang",
            "source",
            F.col("term").alias("item"),
            chi_square_term(p, q).alias("value"),
        )
    )
    group_cols = ["lang", "source"]
    order_cols = [F.desc("value"), F.asc("item")]
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return (
        pair_divergences.withColumns({"rank": rank, "part": F.lit("pair")})
        .unionByName(
            top_k_per_group(
                overrepresented, group_cols, order_cols, top_terms
            ).withColumn("part", F.lit("term"))
        )
        .select("lang", "source", "part", "item", "value", "rank")
    )


def smoothed_share(count: Column, mass: Column) -> Column:
    """Return the add-one smoothed share in parts per billion.

    The product uses a decimal to avoid overflow, since counts can exceed 10**10.
    """
    return 1 + F.call_function(
        "div", (count + 1).cast("decimal(20)") * SHARE_UNITS, mass
    )


def chi_square_term(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term and document frequencies by language and source for each batch slice."""
    for batch in coalesce_and_slice_batches(batches, SLICE_BYTES):
        batch = batch.sort_by([("lang", "ascending"), ("source", "ascending")])
        group_starts, row_group_ids = factorize_pairs(batch["lang"], batch["source"])
        terms, term_ids, row_indices = tokenize_texts(batch["text"], TERM_ASCII)
        if not len(row_indices):
            continue
        # Rows are already sorted by group, so this also sorts by term and group.
        keys, counts = np.unique(
            term_ids.astype(np.int64) << 32 | row_indices, return_counts=True
        )
        term_ids = keys >> 32
        group_ids = row_group_ids[keys.astype(np.int32)]
        starts = np.flatnonzero(np.diff(term_ids << 32 | group_ids, prepend=-1))
        yield pa.record_batch(
            {
                "lang": batch["lang"].take(group_starts[group_ids[starts]]),
                "source": batch["source"].take(group_starts[group_ids[starts]]),
                "term": terms.take(term_ids[starts]),
                "count": np.add.reduceat(counts, starts),
                "n_documents": np.diff(starts, append=len(keys)),
            }
        )


def compute_disjoint_corrections(
    histogram: DataFrame, sources: DataFrame, other_sources: DataFrame
) -> DataFrame:
    """Compute partial divergence sums for each source pair, assuming the two share no terms.

    The baseline counts every vocabulary term as absent from both sources. For each term present in
    a source, the absent share is then replaced by the actual share, in both directions of its pairs.
    """
    all_absent = sources.select("lang", "source", F.lit(0), "n_kept")
    p_absent = smoothed_share(F.lit(0), F.col("mass"))
    q_absent = smoothed_share(F.lit(0), F.col("other"))
    p = smoothed_share(F.col("count"), F.col("mass"))
    n_terms = F.col("n_terms")
    baseline = F.when(
        F.col("count") > 0, chi_square_term(p_absent, q_absent)
    ).otherwise(0)

    def to_struct(source_col: str, item_col: str, value: Column) -> Column:
        pair_cols = F.col(source_col).alias("source"), F.col(item_col).alias("item")
        return F.struct(*pair_cols, value.alias("value"))

    forward = to_struct(
        "source", "item", n_terms * (chi_square_term(p, q_absent) - baseline)
    )
    reverse = to_struct(
        "item",
        "source",
        n_terms * (chi_square_term(q_absent, p) - chi_square_term(q_absent, p_absent)),
    )
    return (
        histogram.union(all_absent)
        .join(sources.select("lang", "source", "mass"), ["lang", "source"])
        .join(other_sources, "lang")
        .filter(F.col("source") != F.col("item"))
        .select("lang", F.inline(F.array(forward, reverse)))
    )


def correct_shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield divergence corrections for terms shared by two sources, using one FP-tree per batch."""
    for batch in batches:
        sources, counts = batch["path"].flatten().flatten()
        langs = batch["lang"].take(pc.list_parent_indices(batch["path"]))
        group_first_idx, group_ids = factorize_pairs(langs, sources)
        item_first_idx, item_ids = factorize_pairs(pa.array(group_ids), counts)

        counts = counts.to_numpy()[item_first_idx].astype(object)
        masses = batch["masses"].flatten().to_numpy()[item_first_idx].astype(object)
        present, absent = (
            (1 + SHARE_UNITS * (count + 1) // masses).astype(np.int64)
            for count in (counts, 0)
        )
        item_groups, n_groups = group_ids[item_first_idx], len(group_first_idx)

        lengths = batch["path"].value_lengths().to_numpy()
        tree = build_fp_tree(item_ids, lengths, batch["n_terms"].to_numpy())
        sums = pa.table({"pair": np.empty(0, np.int64), "value": np.empty(0, np.int64)})
        for nodes, ancestors in iter_ancestor_pairs(tree):
            parts = [sums]
            for left, right in permutations([tree.items[nodes], tree.items[ancestors]]):
                p = present[left]
                p_absent = absent[left]
                q = present[right]
                q_absent = absent[right]
                correction = ((p - q) ** 2 // q - (p_absent - q) ** 2 // q) - (
                    (p - q_absent) ** 2 // q_absent
                    - (p_absent - q_absent) ** 2 // q_absent
                )
                pairs = item_groups[left] * n_groups + item_groups[right]
                parts.append(
                    pa.table({"pair": pairs, "value": correction * tree.weights[nodes]})
                )
            sums = pa.concat_tables(parts).group_by("pair", use_threads=False)
            sums = sums.aggregate([("value", "sum")]).rename_columns(["pair", "value"])

        left, right = (
            group_first_idx[ids] for ids in np.divmod(sums["pair"].to_numpy(), n_groups)
        )
        columns = [
            langs.take(left),
            sources.take(left),
            sources.take(right),
            sums["value"].to_numpy(),
        ]
        yield pa.record_batch(columns, ["lang", "source", "item", "value"])


def build_fp_tree(
    items: np.ndarray, lengths: np.ndarray, path_weights: np.ndarray
) -> FPTree:
    """Build an FP-tree from paths concatenated in ``items``, one vectorized level at a time."""
    starts = np.cumsum(lengths) - lengths
    n_items = items.max(initial=0) + 1
    paths = np.arange(len(lengths))
    current_nodes = np.full(len(lengths), -1)
    levels, n_nodes = [np.empty((3, 0), np.int64)], 0
    for depth in range(lengths.max(initial=0)):
        is_active = lengths[paths] > depth
        paths = paths[is_active]
        current_nodes = current_nodes[is_active]
        edge_keys = current_nodes * n_items + items[starts[paths] + depth]
        edges, child_indices = np.unique(edge_keys, return_inverse=True)
        weights = np.zeros(len(edges), np.int64)
        np.add.at(weights, child_indices, path_weights[paths])
        levels.append([edges % n_items, edges // n_items, weights])
        current_nodes = n_nodes + child_indices
        n_nodes = n_nodes + len(edges)
    return FPTree(*np.hstack(levels))


def iter_ancestor_pairs(tree: FPTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(nodes, ancestors)`` arrays: parents first, then grandparents, up to the root."""
    nodes = np.arange(len(tree.parents))
    ancestors = tree.parents
    while (has_ancestor := ancestors >= 0).any():
        nodes = nodes[has_ancestor]
        ancestors = ancestors[has_ancestor]
        yield nodes, ancestors
        ancestors = tree.parents[ancestors]


def factorize_pairs(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value pair, and the pair code at every position."""
    left_ids, right_ids = (
        array.dictionary_encode().indices.to_numpy() for array in (left, right)
    )
    codes = (
        pa.array(left_ids.astype(np.int64) << 32 | right_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )
    running_max = np.maximum.accumulate(codes)
    return np.flatnonzero(np.diff(running_max, prepend=-1)), codes.astype(np.int64)
