"""Rank documents for text queries by BM25, using sequential scans of impact-sorted posting lists.

The inverted index is partitioned by document: each row is a shard holding the postings of a few
thousand texts, built in the task that read them. Postings are never shuffled, and a frequent term
has one short posting list per shard.

Within a shard, a query runs the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, "Optimal
Aggregation Algorithms for Middleware", 2001). It scans its terms' posting lists in descending
impact order. A document's partial score is a lower bound, and adding the impacts at the cursors of
the lists where it has not yet appeared gives an upper bound. A list's scan terminates early once
its unread postings cannot contain a top-k candidate. The per-shard results are then merged.

Scores are integers, so they do not depend on summation order. Given N documents with at least one
term and L tokens in total, the IDF of a term with document frequency df is
``floor(1000 * ln((2N + 2) / (2df + 1)))``. With term frequency tf in a document of n tokens, its
impact is ``10**9 * tf // (1000 * tf + 12 * m)``, where ``m = 75 + 25 * n * N // L``. This is BM25
with k1 = 1.2 and b = 0.25.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.functions.skew import split_by_bloom_filter, repartition_if_few_splits
from almoner.llm.batches import (
    coalesce_and_slice_batches,
    compress_ints,
    spans_to_indices,
    tokenize_texts,
    decompress_ints,
)
from almoner.llm.ranking import collect_in_blocks, search_shards
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

# A term is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
TERM_ASCII = string.ascii_letters + string.digits
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SHARD_BYTES = 12 * 2**20

# Maximum size of the terms and weights in one broadcast block of queries.
BLOCK_BYTES = 16 * 2**20

# Factor by which the scan depth grows in each NRA round.
DEPTH_GROWTH = 4

SHARD_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<string>, dfs array<bigint>, "
    "steps binary, tfs binary"
)


@dataclass(frozen=True)
class LexicalIndex:
    """The ``shards`` of an inverted index, with its document count and total token count."""

    shards: DataFrame
    n_documents: int
    n_terms: int


def ranked_documents(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top ``k`` matching ``documents`` for each ``benchmark`` item in ``data_dir``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return search_index(build_index(repartition_if_few_splits(documents)), benchmark, k)


def build_index(documents: DataFrame, index_dir: str | None = None) -> LexicalIndex:
    """Build an inverted index of ``text`` as a new Parquet dataset that `open_index` can reopen.

    Only A to Z are lowercased. Rows with a null id or no terms, such as null or empty texts, are
    skipped. Every other row is indexed in full as a separate document, even if its id or text is a
    duplicate. Extra columns are ignored, and empty input produces an empty index.
    """
    index_dir = index_dir or new_work_dir(documents.sparkSession, "lexical-index")

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_and_slice_batches(batches, SHARD_BYTES):
            batch = batch.sort_by("doc_id")
            terms, term_ids, rows = tokenize_texts(batch["text"], TERM_ASCII)
            if not len(rows):
                continue
            postings, tfs = np.unique(
                term_ids.astype(np.int64) << 32 | rows, return_counts=True
            )
            yield pa.record_batch(
                {
                    "doc_ids": [batch["doc_id"].to_numpy()],
                    "lengths": [np.bincount(rows, minlength=batch.num_rows)],
                    "terms": pa.ListArray.from_arrays([0, len(terms)], terms),
                    "dfs": [np.bincount(postings >> 32, minlength=len(terms))],
                    "steps": [
                        compress_ints(
                            np.diff(postings.astype(np.int32), prepend=np.int32(0))
                        )
                    ],
                    "tfs": [compress_ints(tfs.astype(np.int32))],
                }
            )

    texts = documents.select(F.col("doc_id").cast("bigint"), "text").dropna()
    texts.mapInArrow(build_shards, SHARD_SCHEMA).write.parquet(index_dir)
    return open_index(documents.sparkSession, index_dir)


def open_index(spark: SparkSession, index_dir: str) -> LexicalIndex:
    """Load the index that `build_index` wrote to ``index_dir``."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(index_dir)
    doc_lengths = shards.select(F.explode("lengths").alias("n"))
    n_documents, n_terms = doc_lengths.agg(
        F.count_if(F.col("n") > 0), F.sum("n")
    ).first()
    return LexicalIndex(shards, n_documents, n_terms or 0)


def search_index(index: LexicalIndex, queries: DataFrame, k: int = 20) -> DataFrame:
    """Return ``item_id``, ``rank``, ``doc_id`` and ``score`` of each query's top ``k`` documents.

    Query terms are weighted by their frequency in ``text``. Only positive scores are returned, so
    a null, empty or unmatched query produces no rows. Ties go to the lower ``doc_id``.

    Rows are deduplicated, and distinct texts with the same ``item_id`` are merged into one query.
    A null id is treated as a regular key. Extra columns are ignored, and empty input returns no
    rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    ensure_checkpoint_dir(queries.sparkSession)
    n_documents = index.n_documents
    n_terms = index.n_terms

    lower_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    query_terms = (
        queries.select("item_id", "text")
        .distinct()
        .select(
            "item_id",
            F.explode(F.regexp_extract_all(lower_text, F.lit(TERM_PATTERN), 0)),
        )
        .groupBy("item_id", F.col("col").alias("term"))
        .count()
        .checkpoint()
    )
    doc_freqs = index.shards.select(F.inline(F.arrays_zip("terms", "dfs"))).toDF(
        "term", "df"
    )
    doc_freqs, _ = split_by_bloom_filter(
        doc_freqs, query_terms.select("term").distinct().checkpoint(), "term"
    )
    idf = F.floor(1000 * F.log((2.0 * n_documents + 2) / (2.0 * F.sum("df") + 1)))
    weighted_term = F.struct("term", (F.col("count") * F.col("rarity")).alias("weight"))
    weighted_queries = (
        query_terms.join(doc_freqs.groupBy("term").agg(idf.alias("rarity")), "term")
        .filter(F.col("rarity") > 0)
        .groupBy("item_id")
        .agg(F.collect_list(weighted_term).alias("terms"))
    )

    def search(shard: pa.RecordBatch, block: pa.Table) -> pa.RecordBatch:
        terms_by_query = block["terms"].combine_chunks()
        terms, weights = terms_by_query.flatten().flatten()
        posting_lists = ImpactLists(shard, terms, n_documents, n_terms)
        weights, ends = weights.to_numpy(), np.cumsum(
            terms_by_query.value_lengths().to_numpy()
        )
        results = [
            posting_lists.top_k(
                posting_lists.list_nos[start:end], weights[start:end], k
            )
            for start, end in zip([0, *ends], ends)
        ]
        doc_ids, scores = np.hstack(results)
        query_indices = np.repeat(
            np.arange(len(results)), [hits.shape[1] for hits in results]
        )
        item_ids = block["item_id"].combine_chunks().take(query_indices)
        return pa.record_batch(
            {"item_id": item_ids, "doc_id": doc_ids, "score": scores}
        )

    n_bytes = F.octet_length(F.array_join("terms.term", "")) + 12 * F.array_size(
        "terms"
    )
    schema = (
        StructType([weighted_queries.schema["item_id"]])
        .add("doc_id", "long")
        .add("score", "long")
    )
    blocks = collect_in_blocks(weighted_queries, "item_id", n_bytes, BLOCK_BYTES)
    return search_shards(index.shards, blocks, search, schema, k)


class ImpactLists:
    """A shard's posting lists for the given ``terms``, each sorted by descending impact.

    ``list_nos`` maps each term to its posting list, which is empty if the term is not in the shard.
    Shard-local document indices follow ``doc_id`` order.
    """

    def __init__(
        self, shard: pa.RecordBatch, terms: pa.Array, n_documents: int, n_terms: int
    ):
        self.doc_ids = shard["doc_ids"].flatten().to_numpy()
        doc_freqs = np.append(shard["dfs"].flatten().to_numpy(), 0)
        term_ids = (
            pc.index_in(terms, shard["terms"].flatten())
            .fill_null(len(doc_freqs) - 1)
            .to_numpy()
        )
        unique_ids, self.list_nos = np.unique(term_ids, return_inverse=True)
        offsets = spans_to_indices(
            (np.cumsum(doc_freqs) - doc_freqs)[unique_ids], doc_freqs[unique_ids]
        )
        docs = decompress_ints(shard["steps"][0].as_py()).cumsum()[offsets]
        tfs = decompress_ints(shard["tfs"][0].as_py())[offsets].astype(np.int64)

        # Use Python integers so the product cannot overflow, regardless of corpus size.
        doc_lengths = shard["lengths"].flatten().to_numpy().astype(object)
        length_norms = (75 + 25 * doc_lengths * n_documents // n_terms).astype(np.int64)
        impacts = 10**9 * tfs // (1000 * tfs + 12 * length_norms[docs])

        # Impacts are below 2**20, so one packed key sorts by list and then by descending impact.
        order = np.argsort(
            np.repeat(np.arange(len(unique_ids)) << 20, doc_freqs[unique_ids]) - impacts
        )
        self.docs = docs[order]
        self.impacts = np.append(impacts[order], 0)
        self.ends = np.cumsum(doc_freqs[unique_ids])
        self.starts = self.ends - doc_freqs[unique_ids]
        self.n_read = 0

    def top_k(self, list_nos: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
        """Return the ids and exact scores of the top ``k`` documents as a two-row array."""
        cursors = self.starts[list_nos]
        ends = self.ends[list_nos]
        lower_bounds = np.zeros(len(self.doc_ids), np.int64)
        is_candidate = np.ones(len(self.doc_ids), bool)
        top_docs = seen_docs = seen_lists = np.empty(0, np.int64)
        active_lists = np.flatnonzero(cursors < ends)
        depth = k
        while active_lists.size:
            # Sequential access: read the next batch of postings from each active list.
            n_to_read = np.minimum(ends - cursors, depth)[active_lists]
            offsets = spans_to_indices(cursors[active_lists], n_to_read)
            lists = np.repeat(active_lists, n_to_read)
            cursors[active_lists] += n_to_read
            self.n_read += len(offsets)
            candidate_mask = is_candidate[self.docs[offsets]]
            offsets = offsets[candidate_mask]
            lists = lists[candidate_mask]
            np.add.at(
                lower_bounds, self.docs[offsets], weights[lists] * self.impacts[offsets]
            )
            seen_docs = np.append(seen_docs, self.docs[offsets])
            seen_lists = np.append(seen_lists, lists)

            # A list adds at most its next weighted impact, and nothing to documents seen in it.
            list_bounds = np.where(cursors < ends, weights * self.impacts[cursors], 0)
            upper_bounds = lower_bounds + list_bounds.sum()
            np.subtract.at(upper_bounds, seen_docs, list_bounds[seen_lists])

            # Prune candidates that cannot outrank the k-th document by score or by id tie-break.
            top_docs = top_k_indices(
                lower_bounds, np.flatnonzero(is_candidate & (lower_bounds > 0)), k
            )
            kth_doc, kth_score = (
                (top_docs[-1], lower_bounds[top_docs[-1]])
                if len(top_docs) == k
                else (-1, 0)
            )
            is_candidate[: kth_doc + 1] &= upper_bounds[: kth_doc + 1] >= kth_score
            is_candidate[kth_doc + 1 :] &= upper_bounds[kth_doc + 1 :] > kth_score

            keep_mask = is_candidate[seen_docs]
            seen_docs = seen_docs[keep_mask]
            seen_lists = seen_lists[keep_mask]
            n_seen = np.bincount(seen_lists, minlength=len(cursors))
            active_lists = np.flatnonzero(
                (list_bounds > 0) & (n_seen < np.count_nonzero(is_candidate))
            )
            depth *= DEPTH_GROWTH
        return np.array([self.doc_ids[top_docs], lower_bounds[top_docs]])


def top_k_indices(scores: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the top ``k`` indices in ``candidates``, ordered by descending score.

    ``candidates`` must be sorted ascending so that ties go to the lower index.
    """
    if len(candidates) > k:
        candidates = candidates[
            scores[candidates] >= np.partition(scores[candidates], -k)[-k]
        ]
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]
