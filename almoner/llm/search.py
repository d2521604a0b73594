"""Exact top-k inner product search using Fagin's threshold algorithm.

Vectors are hash-partitioned into shards, and each shard is sorted once per dimension. Queries are
then broadcast to the shards in blocks. Each query scans the sorted lists of its nonzero dimensions,
descending for positive components and ascending for negative ones, and scores every vector it sees.
The query's inner product with the last values read is an upper bound on any unseen vector's score,
so the query terminates once its k-th result exceeds that bound (Fagin, Lotem and Naor, "Optimal
Aggregation Algorithms for Middleware", 2001). The per-shard results are then merged.

The bound prunes well when a few dimensions dominate the score. For dense vectors with similarly
distributed dimensions, it is still loose after a quarter of the shard has been scanned. Such queries
fall back to scoring all remaining vectors with a single matrix multiplication.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StructType

from almoner.llm.batches import compress_ints, decompress_ints
from almoner.llm.ranking import collect_in_blocks, search_shards
from almoner.workspace import checkpoint_and_free_shuffles, ensure_checkpoint_dir

# Target size of a vector shard or query block, in rows and in total components. The tighter limit
# applies.
BLOCK_ROWS = 2**15
BLOCK_VALUES = 2**21

# Queries per vectorized batch. Each query tracks its own lists and seen vectors.
QUERIES_PER_SCAN = 64

# Beyond this fraction of a shard, scoring vectors individually costs more than a matrix product.
MAX_WALKED_SHARE = 0.25

# Doubles multiply fastest, and are exact when the product of the two vectors' norms is below this.
EXACT_DOUBLE_LIMIT = 2.0**52

# Scores that overflow a bigint are clamped to +/-SCORE_LIMIT. The NO_SCORE sentinel is just below.
SCORE_LIMIT = 2**63 - 1
NO_SCORE = -(2**63)

SHARD_SCHEMA = "ids binary, vectors binary, lists binary"
MATCH_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def nearest_embeddings(
    spark: SparkSession,
    data_dir: str,
    k: int = 20,
    query_stride: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Return the top ``k`` matches in ``embeddings`` for each id divisible by ``query_stride``.

    Components are multiplied by ``scale`` and floored so that scores are exact integers.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    vectors = embeddings.select("vec_id", scaled.alias("vector"))
    queries = vectors.filter(F.col("vec_id") % query_stride == 0)
    return top_k_by_threshold(
        vectors, queries.withColumnRenamed("vec_id", "query_id"), k
    )


def top_k_by_threshold(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both tables have an id and a numeric ``vector``, whose components are floored. A query never
    matches the vector with its own id, ties are broken by lowest ``vec_id``, and all candidates are
    returned if there are fewer than ``k``. Scores are exact inner products for components of any
    magnitude. Evaluating the result fails only if a returned score overflows a bigint.

    Rows are dropped if the id or vector is null, or any component is null or non-finite. Shorter
    vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first. Extra
    columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    candidates = select_valid_vectors(vectors, "vec_id")
    valid_queries = select_valid_vectors(queries, "query_id")

    # Truncate queries to the longest vector: extra dimensions would only be multiplied by zero.
    n_vectors, max_size = candidates.agg(
        F.count("*"), F.max(F.array_size("vector"))
    ).first()
    n_dimensions = max_size or 1
    valid_queries = valid_queries.withColumn(
        "vector", F.slice("vector", 1, n_dimensions)
    )
    block_rows = min(math.ceil(BLOCK_VALUES / n_dimensions), BLOCK_ROWS)
    n_shards = max(
        math.ceil(n_vectors / block_rows), spark.sparkContext.defaultParallelism
    )
    dtype = np.float64 if has_fractional_vectors(vectors) else np.int64

    def to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        table = table.sort_by("id")
        list_array = table["vector"].combine_chunks()
        values = list_array.flatten().to_numpy()
        matrix = np.zeros((len(list_array), n_dimensions), values.dtype)
        has_value = (
            np.arange(n_dimensions) < list_array.value_lengths().to_numpy()[:, None]
        )
        matrix[has_value] = np.floor(values) if values.dtype == np.float64 else values
        return table["id"].to_numpy(), matrix

    def sort_shard(table: pa.Table) -> pa.Table:
        shard = SortedLists(*to_matrix(table))
        arrays = shard.ids, shard.vectors.view(np.int64), shard.lists.astype(np.int32)
        return pa.table(
            [[compress_ints(array.ravel())] for array in arrays],
            ["ids", "vectors", "lists"],
        )

    def search_shard(shard: pa.RecordBatch, block: pa.Table) -> pa.RecordBatch:
        ids, values, order = (
            decompress_ints(column[0].as_py()) for column in shard.columns
        )
        matrix = values.view(dtype).reshape(len(ids), n_dimensions)
        index = SortedLists(ids, matrix, order.reshape(n_dimensions, len(ids)))
        query_ids, query_vectors = to_matrix(block)
        batches = (
            slice(i, i + QUERIES_PER_SCAN)
            for i in range(0, len(block), QUERIES_PER_SCAN)
        )
        matches = np.hstack(
            [
                index.top_k(query_ids[batch], query_vectors[batch], k)
                for batch in batches
            ]
        )
        return pa.record_batch(list(matches), ["query_id", "vec_id", "score"])

    shards = checkpoint_and_free_shuffles(
        candidates.withColumn("shard", F.pmod(F.hash("id"), n_shards))
        .repartition(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(sort_shard, SHARD_SCHEMA)
    )
    query_blocks = collect_in_blocks(valid_queries, "id", F.lit(1), block_rows)
    matches = search_shards(
        shards, query_blocks, search_shard, StructType.fromDDL(MATCH_SCHEMA), k
    )
    overflow_msg = F.format_string(
        "A score of query %d does not fit a bigint.", "query_id"
    )
    score = F.when(F.abs("score") < SCORE_LIMIT, F.col("score")).otherwise(
        F.raise_error(overflow_msg)
    )
    return matches.withColumn("score", score)


def has_fractional_vectors(df: DataFrame) -> bool:
    return isinstance(df.schema["vector"].dataType.elementType, FractionalType)


def select_valid_vectors(df: DataFrame, id_column: str) -> DataFrame:
    """Drop invalid rows and deduplicate to one ``vector`` of doubles or bigints per ``id``."""

    def is_finite(component: Column) -> Column:
        # Spark orders NaN above infinity.
        return F.coalesce(F.abs(component.cast("double")) < math.inf, F.lit(False))

    vector = F.col("vector").cast(
        "array<double>" if has_fractional_vectors(df) else "array<bigint>"
    )
    return (
        df.filter(F.col(id_column).isNotNull() & F.forall("vector", is_finite))
        .groupBy(F.col(id_column).cast("bigint").alias("id"))
        .agg(F.min(vector).alias("vector"))
    )


class SortedLists:
    """A shard of vectors ordered by id, with row indices sorted by descending value per dimension."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray | None = None
    ):
        self.ids = ids
        self.vectors = vectors
        self.doubles = vectors.astype(float, copy=False)
        self.lists = np.argsort(vectors.T)[:, ::-1] if lists is None else lists
        self.lengths = np.linalg.norm(self.doubles, axis=1)
        self.n_scored = 0

    def top_k(
        self, query_ids: np.ndarray, query_vectors: np.ndarray, k: int
    ) -> np.ndarray:
        """Return each query's top ``k`` matches as three rows: query ids, vector ids and scores."""
        n_rows = len(self.ids)
        weights = query_vectors.astype(float)
        norms = np.linalg.norm(weights, axis=1)
        n_lists = np.count_nonzero(query_vectors, axis=1) + 1
        best_scores, best_rows = np.full((2, len(query_vectors), k), NO_SCORE)
        is_seen = np.zeros((len(query_vectors), n_rows), bool)

        def update_top_k(
            queries: np.ndarray, rows: np.ndarray, products: np.ndarray
        ) -> None:
            """Merge (query, row) pairs into the top k, recomputing products that may be inexact."""
            needs_exact = ~(norms[queries] * self.lengths[rows] < EXACT_DOUBLE_LIMIT)
            scores = np.where(needs_exact, 0, products).astype(np.int64)
            for i in np.flatnonzero(needs_exact):
                scores[i] = exact_score(
                    query_vectors[queries[i]], self.vectors[rows[i]]
                )
            scores[query_ids[queries] == self.ids[rows]] = NO_SCORE

            queries = np.append(np.repeat(np.arange(len(query_vectors)), k), queries)
            scores = np.append(best_scores, scores)
            rows = np.append(best_rows, rows)
            is_candidate = scores >= best_scores[queries, -1]
            queries = queries[is_candidate]
            scores = scores[is_candidate]
            rows = rows[is_candidate]
            order = np.lexsort((rows, ~scores, queries))
            group_starts = np.flatnonzero(np.diff(queries[order], prepend=-1))
            top_indices = order[group_starts[:, None] + np.arange(k)]
            best_scores[:], best_rows[:] = scores[top_indices], rows[top_indices]

        active, depth = np.arange(len(query_vectors)), 0
        while active.size:
            start, depth = depth, max(2 * depth, k)
            needs_full_scan = n_lists[active] * depth > MAX_WALKED_SHARE * n_rows
            fallback, active = active[needs_full_scan], active[~needs_full_scan]
            if fallback.size:
                products, is_unseen = (
                    weights[fallback] @ self.doubles.T,
                    ~is_seen[fallback],
                )
                tolerance = norms[fallback, None] * self.lengths.max() / 2**40
                cutoff = np.where(
                    best_scores[fallback, -1:] == NO_SCORE,
                    -np.inf,
                    best_scores[fallback, -1:],
                )
                queries, rows = np.nonzero(is_unseen & ~(products + tolerance < cutoff))
                update_top_k(fallback[queries], rows, products[queries, rows])
                self.n_scored += np.count_nonzero(is_unseen)
            if not active.size:
                break

            # Sorted access. Id order acts as an extra list, used to break ties with the bound.
            offsets, (queries, dimensions) = np.arange(start, depth), np.nonzero(
                weights[active]
            )
            is_positive = weights[active[queries], dimensions, None] > 0
            list_rows = self.lists[
                dimensions[:, None], np.where(is_positive, offsets, ~offsets)
            ]
            id_order_pairs = active[:, None] * n_rows + offsets
            pairs = np.sort(
                np.append(active[queries, None] * n_rows + list_rows, id_order_pairs)
            )
            pairs = pairs[(np.diff(pairs, prepend=-1) > 0) & ~is_seen.flat[pairs]]
            is_seen.flat[pairs] = True

            # Random access: compute full scores for each query's newly seen vectors.
            pair_queries, rows = np.divmod(pairs, n_rows)
            rows_by_query = np.split(rows, np.searchsorted(pair_queries, active[1:]))
            products = [
                self.doubles[new_rows] @ weights[query]
                for query, new_rows in zip(active, rows_by_query)
            ]
            update_top_k(pair_queries, rows, np.concatenate(products))
            self.n_scored += len(pairs)

            terms = (
                weights[active[queries], dimensions]
                * self.doubles[list_rows[:, -1], dimensions]
            )
            bound, abs_sum = (
                np.bincount(queries, x, len(active)) for x in (terms, abs(terms))
            )
            bound = bound + np.where(abs_sum < EXACT_DOUBLE_LIMIT, 0, abs_sum / 2**40)
            kth_score = best_scores[active, -1]
            kth_row = best_rows[active, -1]
            is_done = (kth_score > bound) | ((kth_score == bound) & (kth_row < depth))
            active = active[~is_done | (kth_score == NO_SCORE)]

        queries, ranks = np.nonzero(best_scores != NO_SCORE)
        match_ids = self.ids[best_rows[queries, ranks]]
        return np.array([query_ids[queries], match_ids, best_scores[queries, ranks]])


def exact_score(query_vector: np.ndarray, vector: np.ndarray) -> int:
    """Compute the inner product with Python integers, clamped to +/-``SCORE_LIMIT``."""
    score = sum(int(weight) * int(value) for weight, value in zip(query_vector, vector))
    return max(min(score, SCORE_LIMIT), -SCORE_LIMIT)
