"""Score document quality by perplexity under a language model trained on trusted text.

The model is a word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman,
"An Empirical Study of Smoothing Techniques for Language Modeling", 1998). It is not pruned, and is
stored in a sharded table that scales with the training data.

    documents -> trigrams by shard --+
                                     +-> join on shard -> sums per document -> quantiles by language
    trusted text -> counts by shard -+

P(w | u, v) factors into the backoff weight of the context (u, v) and a term that depends only on
counts of n-grams ending in (v, w). The backoff weight is stored with the bigram (u, v), which the
previous token already looks up, and this leaves the product over a document unchanged. Each token
therefore queries a single shard, keyed by v. To reduce skew, the n-grams of a frequent v are salted
by w across several shards, without duplicating any of them.

N-grams are shuffled in the block format of `ngram_blocks`. The empty string is the document
boundary token.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from almoner.functions.skew import (
    fits_broadcast,
    split_by_bloom_filter,
    repartition_if_few_splits,
)
from almoner.llm.batches import coalesce_and_slice_batches, slice_batches
from almoner.llm.ngram_blocks import (
    BLOCK_SCHEMA,
    CONTEXTS,
    REQUESTS,
    TRIGRAMS,
    WORD_COUNTS,
    Block,
    deal,
    concat_blocks,
    downcast_ints,
    pack_block,
    pack_values,
    encode_pair_keys,
    compute_range_sizes,
    sort_vocabulary,
    route_blocks,
    iter_rows,
    find_run_starts,
    argsort_ngrams,
    merge_vocabularies,
    unpack_block,
    unpack_values,
)
from almoner.workspace import (
    checkpoint_and_free_shuffles,
    ensure_checkpoint_dir,
    release_checkpoint,
)

TOKENS_PER_SHARD = 2**20
SLICE_BYTES = 6 * 2**20

# Number of a shard's rows processed per lookup batch.
ROWS_PER_LOOKUP = 64

# Words below this relative frequency are not worth salting, which caps the words collected to the
# driver at 200,000. This only affects the shard layout: the model still counts rare words.
MIN_SPREAD_SHARE = 1e-5

# Log-probabilities are summed in fixed point, in units of this many bits, so that the sum is
# order-independent and identical texts get identical scores.
BIT_UNIT = 2.0**-24

# Fraction of documents sampled to estimate per-shard load. Affects the plan, not the results.
LOAD_SAMPLE_FRACTION = 0.01

# Schema of an assembled shard, including its contribution to the global model statistics.
SHARD_FIELDS = pa.schema(
    {
        "shard": pa.int64(),
        "words": pa.binary(),
        "ngrams": pa.list_(pa.binary()),
        "values": pa.list_(pa.binary()),
        "contexts": pa.list_(pa.binary()),
        "tallies": pa.list_(pa.list_(pa.int64())),
        "frequent": pa.list_(
            pa.struct({"word": pa.string(), "sums": pa.list_(pa.int64())})
        ),
    }
)


@dataclass(frozen=True)
class ShardLayout:
    """N-gram sharding scheme. ``spreads`` maps each frequent word to its number of shards."""

    n_shards: int
    spreads: dict[str, int]

    @property
    def frequent_words(self) -> pa.Array:
        return pa.array(list(self.spreads), pa.string())

    def shards_of(self, block: Block) -> np.ndarray:
        """Hash each n-gram to a shard by its first word, salting frequent words with the second."""
        word_bytes = block.words.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh32_intdigest, word_bytes), np.int64)
        frequent_idx = pc.index_in(block.words, self.frequent_words).fill_null(-1)
        spreads = np.array([*self.spreads.values(), 1])[frequent_idx.to_numpy()]
        first, second = block.ngrams[:2]
        return (hashes[first] + hashes[second] % spreads[first]) % self.n_shards

    def deal(self, block: Block, kind: int) -> Iterator[pa.RecordBatch]:
        return deal(
            block, kind, self.shards_of(block), compute_range_sizes(self.n_shards)[0]
        )


@dataclass(frozen=True)
class SmoothingParams:
    """Global smoothing parameters shared by all shards.

    ``word_total`` is the sum of the unigram continuation counts, and ``start_share`` is the backoff
    weight of the start-of-document context. ``frequent`` has one column per frequent word: its
    continuation count, the sum of its bigram counts, and how many of those are 1, 2, and 3+.
    """

    discounts: dict[int, np.ndarray]
    word_total: int
    unseen_probability: float
    start_share: float
    frequent: np.ndarray


@dataclass(frozen=True)
class TrigramModel:
    """Sharded trigram model, stored as three rows of ``counts`` per shard.

    The trigram row holds trigrams in (v, w, u) order, each with its count and the number of
    trigrams in its context with counts of 1, 2, and 3+. The context row holds the total count and
    the same three statistics for each bigram (v, w) of those trigrams. The word count row is
    aligned with the shard's vocabulary.
    """

    layout: ShardLayout
    counts: DataFrame
    smoothing: SmoothingParams


def perplexity_quality(
    spark: SparkSession, data_dir: str, keep_share: float = 0.9, n_folds: int = 10
) -> DataFrame:
    """Score ``documents`` with a model trained on those marked good and non-toxic in ``labels``.

    The best ``keep_share`` of each language is flagged as ``kept``. Perplexity is biased low on
    training data, so the threshold is computed from unseen text only: one of ``n_folds`` folds of
    the trusted documents is held out, and its scores are weighted to represent all of them. Each
    row's ``role`` is ``trained``, ``held_out`` or ``other``.

    Duplicate labels count once, and any negative label makes a document untrusted. Rows with a null
    id or no words have null perplexity and are not kept. Empty input produces no rows.
    """
    ensure_checkpoint_dir(spark)
    documents = repartition_if_few_splits(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")

    is_trusted = (F.min("quality") == 1) & ~F.max("toxic").eqNullSafe(1)
    doc_labels = (
        labels.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(is_trusted.alias("trusted"))
    )
    role = F.when(F.pmod(F.hash("doc_id"), n_folds) == 0, "held_out").otherwise(
        "trained"
    )
    roles = (
        doc_labels.where(F.col("trusted"))
        .select("doc_id", role.alias("role"))
        .checkpoint()
    )
    train_ids = roles.where(F.col("role") == "trained")
    candidates, _ = split_by_bloom_filter(
        documents.select("doc_id", "text"), train_ids, "doc_id"
    )
    # Bloom filter false positives are rare, so anti-join the texts against that small set.
    false_positives = (
        candidates.select("doc_id").join(train_ids, "doc_id", "left_anti").checkpoint()
    )
    train_docs = candidates.where(F.col("doc_id").isNotNull()).join(
        (
            F.broadcast(false_positives)
            if fits_broadcast(false_positives)
            else false_positives
        ),
        "doc_id",
        "left_anti",
    )

    scores = score_perplexity(documents, train_trigram_model(train_docs))
    scored_docs = documents.select("doc_id", "lang").join(scores, "doc_id", "left")
    role = F.coalesce("role", F.lit("other"))
    return keep_best_by_language(
        scored_docs.join(roles, "doc_id", "left"), keep_share, role
    )


def train_trigram_model(train_docs: DataFrame, min_shards: int = 64) -> TrigramModel:
    """Train a trigram model on the ``text`` column, lowercased and tokenized on whitespace.

    Null and blank texts are ignored, and duplicate rows are counted each time they occur. The base
    distribution is uniform over the vocabulary plus one out-of-vocabulary (OOV) token. If the
    training data has no words, every word is OOV and has probability 1.
    """
    ensure_checkpoint_dir(train_docs.sparkSession)
    texts = train_docs.select("text")
    layout = plan_shard_layout(texts, min_shards)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_and_slice_batches(batches, SLICE_BYTES):
            words, trigrams, row_indices = extract_trigrams(batch["text"])
            ones = np.ones((1, len(row_indices)), np.int8)
            yield from layout.deal(
                sum_counts(Block(*sort_vocabulary(words, trigrams), ones)), TRIGRAMS
            )

    def compute_context_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Aggregate each context while its trigrams are co-located, then reshard both by bigram."""
        for row in iter_rows(batches):
            words, (v, u, w), (counts,) = unpack_block(row)
            starts = find_run_starts(encode_pair_keys(v, u))
            sums = downcast_ints(
                np.add.reduceat(
                    add_count_indicators(counts), starts, axis=1, dtype=np.int64
                )
            )
            context_hist = np.repeat(
                downcast_ints(sums[1:]), np.diff(starts, append=len(v)), axis=1
            )
            trigrams = Block(
                words, np.stack([v, w, u]), np.vstack([counts, context_hist])
            )
            contexts = Block(words, np.stack([u[starts], v[starts]]), sums)
            yield from layout.deal(trigrams.in_order(), TRIGRAMS)
            yield from layout.deal(contexts.in_order(), CONTEXTS)

    def assemble_group(group: pa.Table) -> pa.Table:
        return assemble_shard(group.to_pylist(), layout.frequent_words)

    counts_by_context = checkpoint_and_free_shuffles(
        route_blocks(texts.mapInArrow(count_trigrams, BLOCK_SCHEMA), layout.n_shards)
        .groupBy("shard")
        .applyInArrow(merge_counts, BLOCK_SCHEMA)
    )
    shards = checkpoint_and_free_shuffles(
        route_blocks(
            counts_by_context.mapInArrow(compute_context_stats, BLOCK_SCHEMA),
            layout.n_shards,
        )
        .groupBy("shard")
        .applyInArrow(assemble_group, from_arrow_schema(SHARD_FIELDS))
    )
    release_checkpoint(counts_by_context)

    non_empty = shards.where(F.col("words").isNotNull())
    trigrams = non_empty.select(
        "shard", F.lit(TRIGRAMS).alias("kind"), "words", "ngrams", "values"
    )
    contexts = non_empty.select("shard", F.lit(CONTEXTS), "contexts").toDF(
        "shard", "kind", "values"
    )
    word_counts = compute_continuation_counts(trigrams)
    counts = trigrams.unionByName(contexts, allowMissingColumns=True).unionByName(
        word_counts.drop("tally"), allowMissingColumns=True
    )
    return TrigramModel(layout, counts, estimate_smoothing(shards, word_counts, layout))


def plan_shard_layout(texts: DataFrame, min_shards: int) -> ShardLayout:
    """Choose the shard count, and salt frequent words into buckets of about a quarter shard."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            _, _, row_indices = extract_trigrams(batch["text"])
            yield pa.record_batch({"n": [len(row_indices)]})

    n_tokens = (
        texts.mapInArrow(count_tokens, "n bigint").agg(F.sum("n")).first()[0] or 0
    )
    n_shards = max(n_tokens // TOKENS_PER_SHARD + 1, min_shards)
    word_counts = count_frequent_words(
        texts, n_tokens, max(1 / (4 * n_shards), MIN_SPREAD_SHARE)
    )
    spreads = {
        word: min(4 * n_shards * n // (n_tokens + 1) + 1, n_shards)
        for word, n in word_counts.items()
    }
    return ShardLayout(
        n_shards, {word: spread for word, spread in spreads.items() if spread > 1}
    )


def count_frequent_words(
    texts: DataFrame, n_tokens: int, support: float
) -> dict[str, int]:
    """Return exact counts of the words that occur more than ``support * n_tokens`` times.

    Such a heavy hitter exceeds half that count within the slices where its relative frequency is
    above ``support / 2``. The first pass finds candidates with this property, and the second counts
    them across all slices. Each pass emits at most ``2 / support`` words per slice, regardless of
    vocabulary size.
    """

    def collect_counts_above(
        threshold: float, predicate: Callable[[pa.Array, np.ndarray], np.ndarray]
    ) -> dict:
        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_and_slice_batches(batches, SLICE_BYTES):
                words, (_, _, w), _ = extract_trigrams(batch["text"])
                n = np.bincount(w, minlength=len(words))
                indices = np.flatnonzero(predicate(words, n))
                yield pa.record_batch({"word": words.take(indices), "n": n[indices]})

        counts = texts.mapInArrow(count_words, "word string, n bigint").groupBy("word")
        return dict(
            counts.agg(F.sum("n").alias("n")).where(F.col("n") > threshold).collect()
        )

    partial_counts = collect_counts_above(
        support / 2 * n_tokens, lambda _, n: n > support / 2 * n.sum()
    )
    candidates = pa.array(list(partial_counts), pa.string())
    return collect_counts_above(
        support * n_tokens, lambda words, _: np.asarray(pc.is_in(words, candidates))
    )


def add_count_indicators(counts: np.ndarray) -> np.ndarray:
    """Stack ``counts`` with three indicator rows for counts of 1, 2, and 3+."""
    return np.array([counts, counts == 1, counts == 2, counts >= 3], counts.dtype)


def sum_counts(block: Block) -> Block:
    """Sum counts by n-gram and return the distinct n-grams in ascending order."""
    words, ngrams, counts = block.in_order()
    starts = find_run_starts(ngrams)
    sums = np.add.reduceat(counts, starts, axis=1, dtype=np.int64)
    return Block(words, ngrams.take(starts, axis=1), downcast_ints(sums))


def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a shard's blocks into a single block, summing counts one batch at a time."""
    merged = []
    for batch in batches:
        shard = batch["shard"][0].as_py()
        merged = [
            sum_counts(concat_blocks([*merged, *map(unpack_block, batch.to_pylist())]))
        ]
    row = {"shard": shard, **pack_block(merged[0], TRIGRAMS), "offsets": b""}
    yield pa.RecordBatch.from_pylist([row])


def assemble_shard(rows: list[dict], frequent_words: pa.Array) -> pa.Table:
    """Concatenate a shard's trigrams, align its contexts to their bigrams, and compute statistics.

    ``tallies`` holds histograms of the trigram and bigram counts (capped at 5), followed by the
    sums for the start-of-document context, the only context that is not also a bigram.
    """
    shard = {"shard": rows[0]["shard"]}
    stats = np.zeros((3, 6), np.int64)
    blocks = {TRIGRAMS: [], CONTEXTS: []}
    for row in rows:
        blocks[row["kind"]].append(unpack_block(row))
    for words, ngrams, sums in blocks[CONTEXTS]:
        is_start = (ngrams == words.index("").as_py()).all(axis=0)
        stats[2, :4] += sums[:, is_start].sum(axis=1)

    if blocks[TRIGRAMS]:
        trigrams = concat_blocks(blocks[TRIGRAMS]).in_order()
        starts = find_run_starts(trigrams.ngrams[:2])
        (v, w), n_words = trigrams.ngrams[:2, starts], len(trigrams.words)
        # Lower-order n-grams use continuation counts: the number of distinct preceding words.
        counts = np.diff(starts, append=trigrams.ngrams.shape[1])
        for histogram, ngram_counts in zip(stats, (trigrams.values[0], counts)):
            histogram += np.bincount(ngram_counts.clip(max=5), minlength=6)

        context_sums = np.zeros((4, len(starts) + 1), np.int64)
        if blocks[CONTEXTS]:
            words, ngrams, sums = zip(*blocks[CONTEXTS])
            _, (_, *ngrams) = merge_vocabularies(
                [trigrams.words, *words], [v[:0], *ngrams]
            )
            context_sums[
                :,
                find_key_indices(
                    encode_pair_keys(v, w), encode_pair_keys(*np.hstack(ngrams))
                ),
            ] = np.hstack(sums)

        sums = [np.bincount(w, minlength=n_words)]
        sums += [
            np.bincount(v, weights, n_words).astype(np.int64)
            for weights in add_count_indicators(counts)
        ]
        indices = pc.index_in(frequent_words, trigrams.words).drop_null().to_numpy()
        frequent_stats = zip(
            trigrams.words.take(indices).to_pylist(), np.array(sums).T[indices].tolist()
        )
        shard |= pack_block(trigrams, TRIGRAMS)
        shard |= {
            "contexts": pack_values(context_sums[:, :-1]),
            "frequent": list(frequent_stats),
        }
    return pa.Table.from_pylist([shard | {"tallies": stats.tolist()}], SHARD_FIELDS)


def find_key_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each of ``lookup_keys`` in ``sorted_keys``, or -1 if it is missing."""
    indices = sorted_keys.searchsorted(lookup_keys)
    return np.where(np.append(sorted_keys, -1)[indices] == lookup_keys, indices, -1)


def compute_continuation_counts(trigrams: DataFrame) -> DataFrame:
    """For each word of each shard, count the distinct bigrams ending in it across the whole model.

    ``tally`` is a histogram of those counts (capped at 5), with each word in only one shard's tally.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            words, ngrams, _ = unpack_block(row)
            bigrams = ngrams[:2, find_run_starts(ngrams[:2])]
            indices = np.flatnonzero(np.bincount(bigrams.ravel()))
            n = np.bincount(bigrams[1], minlength=len(words))[indices]
            columns = [
                np.full(len(indices), row["shard"]),
                indices,
                words.take(indices),
                n,
            ]
            yield pa.record_batch(columns, ["shard", "place", "word", "n"])

    def pack_counts(words: pa.Table) -> pa.Table:
        indices, counts, is_first = (
            words[name].to_numpy() for name in ("place", "n", "is_first")
        )
        dense_counts = np.zeros((1, indices.max() + 1), np.int64)
        dense_counts[0, indices] = counts
        histogram = np.bincount(counts[is_first].clip(max=5), minlength=6)
        columns = [words["shard"][:1], [pack_values(dense_counts)], [histogram]]
        return pa.table(columns, ["shard", "values", "tally"])

    # Window skew is bounded: even a frequent word has at most one row per shard.
    word_window = Window.partitionBy("word")
    is_first = F.col("shard") == F.min("shard").over(word_window)
    return checkpoint_and_free_shuffles(
        trigrams.mapInArrow(
            emit_partial_counts, "shard bigint, place bigint, word string, n bigint"
        )
        .select(
            "shard",
            "place",
            F.sum("n").over(word_window).alias("n"),
            is_first.alias("is_first"),
        )
        .groupBy("shard")
        .applyInArrow(
            pack_counts, "shard bigint, values array<binary>, tally array<bigint>"
        )
        .withColumn("kind", F.lit(WORD_COUNTS))
    )


def estimate_smoothing(
    shards: DataFrame, word_counts: DataFrame, layout: ShardLayout
) -> SmoothingParams:
    """Aggregate count and frequent-word statistics across shards, and estimate the discounts."""

    def sum_elementwise(array_col: Column, length: int) -> Column:
        return F.array(
            *[F.coalesce(F.sum(array_col[i]), F.lit(0)) for i in range(length)]
        )

    stats = shards.agg(sum_elementwise(F.flatten("tallies"), 18)).first()[0]
    trigram_hist, bigram_hist, (start_total, *start_hist) = np.reshape(stats, (3, 6))
    unigram_hist = np.array(
        word_counts.agg(sum_elementwise(F.col("tally"), 6)).first()[0]
    )
    discounts = dict(
        enumerate(map(estimate_discounts, (unigram_hist, bigram_hist, trigram_hist)), 1)
    )
    sums = (
        shards.select(F.inline("frequent"))
        .groupBy("word")
        .agg(sum_elementwise(F.col("sums"), 5))
    )
    frequent_stats = np.array(
        list(map(dict(sums.collect()).get, layout.spreads)), np.int64
    )

    # Each distinct bigram adds one to the continuation count of its last word.
    n_words = int(unigram_hist.sum())
    word_total = int(bigram_hist.sum())
    discount_mass = unigram_hist @ discounts[1].take(np.arange(6), mode="clip")
    backoff_weight = discount_mass / word_total if word_total else 1.0
    start_backoff = (
        discounts[3][1:] @ start_hist[:3] / start_total if start_total else 1.0
    )
    unseen_prob = backoff_weight / (n_words + 1)
    return SmoothingParams(
        discounts,
        word_total,
        unseen_prob,
        start_backoff,
        frequent_stats.reshape(-1, 5).T,
    )


def score_perplexity(
    documents: DataFrame, model: TrigramModel, n_passes: int = 4
) -> DataFrame:
    """Return each document's ``doc_id`` and ``perplexity`` over its words and its end token.

    The corpus is split across ``n_passes`` passes. Each pass checkpoints its scores and frees its
    shuffle files, which bounds scratch space and the recomputation after an executor is lost.

    Documents with a null id or no words are dropped. Rows with the same id are pooled into one
    score, and extra columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    layout, smoothing = model.layout, model.smoothing
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").dropna()

    def build_request_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in coalesce_and_slice_batches(batches, SLICE_BYTES):
            words, trigrams, row_indices = extract_trigrams(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()[None, row_indices]
            yield Block(*sort_vocabulary(words, trigrams[[0, 2, 1]]), doc_ids)

    def measure_shard_load(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in build_request_blocks(batches):
            shards, loads = np.unique(layout.shards_of(block), return_counts=True)
            yield pa.record_batch({"shard": shards, "load": loads})

    def partition_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in build_request_blocks(batches):
            yield from layout.deal(block, REQUESTS)

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score requests in a streaming merge join. A shard's counts must precede its requests."""
        frequent_words = layout.frequent_words
        for _, rows in groupby(iter_rows(batches), itemgetter("shard")):
            shard, counts = None, {}
            while chunk := list(islice(rows, ROWS_PER_LOOKUP)):
                counts |= {row["kind"]: row for row in chunk if row["kind"] != REQUESTS}
                if requests := [
                    unpack_block(row) for row in chunk if row["kind"] == REQUESTS
                ]:
                    shard = shard or ModelShard(counts, smoothing, frequent_words)
                    units = np.rint(shard.bits(requests) / BIT_UNIT).astype(np.int64)
                    doc_ids = np.concatenate([block.values[0] for block in requests])
                    starts = find_run_starts(doc_ids)
                    yield pa.record_batch(
                        {
                            "doc_id": doc_ids[starts],
                            "units": np.add.reduceat(units, starts),
                            "n_tokens": np.diff(starts, append=len(units)),
                        }
                    )

    # Mitigate skew, such as a phrase that makes up a third of the corpus, by replicating hot shards
    # and salting their requests across the replicas.
    loads = (
        texts.sample(LOAD_SAMPLE_FRACTION, seed=0)
        .mapInArrow(measure_shard_load, "shard bigint, load bigint")
        .groupBy("shard")
        .agg(F.sum("load").alias("load"))
        .checkpoint()
    )
    mean_load = (loads.agg(F.sum("load")).first()[0] or 1) / layout.n_shards
    hot_shards = loads.select(
        "shard", F.floor(F.col("load") / mean_load).alias("n_copies")
    )
    hot_shards = hot_shards.where(F.col("n_copies") > 1)
    hot_shards = F.broadcast(hot_shards) if fits_broadcast(hot_shards) else hot_shards
    n_copies = F.coalesce("n_copies", F.lit(1))
    counts = model.counts.join(hot_shards, "shard", "left").withColumn(
        "copy", F.explode(F.sequence(F.lit(0), n_copies - 1))
    )

    bits_per_token = F.sum("units") * BIT_UNIT / F.sum("n_tokens")
    pass_scores = []
    for pass_idx in range(n_passes):
        pass_texts = texts.where(F.pmod(F.xxhash64("doc_id"), n_passes) == pass_idx)
        requests = (
            route_blocks(
                pass_texts.mapInArrow(partition_requests, BLOCK_SCHEMA), layout.n_shards
            )
            .join(hot_shards, "shard", "left")
            .withColumn("copy", F.pmod(F.xxhash64("values"), n_copies))
        )
        scores = (
            counts.unionByName(requests.drop("offsets"), allowMissingColumns=True)
            .repartition("shard", "copy")
            .sortWithinPartitions("shard", "kind")
            .mapInArrow(score_requests, "doc_id bigint, units bigint, n_tokens bigint")
            .groupBy("doc_id")
            .agg(F.pow(2, bits_per_token).alias("perplexity"))
        )
        pass_scores.append(checkpoint_and_free_shuffles(scores))
    return reduce(DataFrame.unionByName, pass_scores)


def keep_best_by_language(
    scores: DataFrame, keep_share: float = 0.9, role: Column | None = None
) -> DataFrame:
    """Flag the lowest-perplexity ``keep_share`` of each language as ``kept``.

    Returns ``doc_id``, ``lang``, ``perplexity``, ``max_perplexity``, ``kept`` and ``role``.

    ``max_perplexity`` is the ``keep_share`` quantile of the language's scored rows, rounded up to a
    thousandth of a bit. This bounds the number of buckets per language regardless of row count.
    Rows whose ``role`` is ``trained`` transfer their quantile weight to the ``held_out`` rows, and
    are all kept if no other rows set a threshold. Ties are all kept. Null languages form their own
    group, and rows with null perplexity are not kept.
    """
    ensure_checkpoint_dir(scores.sparkSession)
    bucket = F.ceil(F.log2("perplexity") * 1000).alias("step")
    role = (F.lit("other") if role is None else role).alias("role")
    bucketed = scores.select("doc_id", "lang", "perplexity", bucket, role).checkpoint()

    lang_window = Window.partitionBy("lang")
    counts = [
        F.count_if(F.col("role") == r).alias(r)
        for r in ("trained", "held_out", "other")
    ]
    n_trained, n_held_out = (
        F.sum(name).over(lang_window) for name in ("trained", "held_out")
    )
    held_out_weight = 1 + n_trained / F.greatest(n_held_out, F.lit(1))
    cumulative_share = F.sum("weight").over(lang_window.orderBy("step")) / F.sum(
        "weight"
    ).over(lang_window)
    thresholds = (
        bucketed.where(F.col("step").isNotNull())
        .groupBy("lang", "step")
        .agg(*counts)
        .withColumn("weight", F.col("other") + F.col("held_out") * held_out_weight)
        .where(F.col("weight") > 0)
        .withColumn("share", cumulative_share)
        .where(F.round("share", 12) >= keep_share)
        .groupBy(F.col("lang").alias("limit_lang"))
        .agg(F.min("step").alias("last_step"))
        .checkpoint()
    )
    return bucketed.join(
        F.broadcast(thresholds) if fits_broadcast(thresholds) else thresholds,
        F.col("lang").eqNullSafe(F.col("limit_lang")),
        "left",
    ).select(
        "doc_id",
        "lang",
        "perplexity",
        F.pow(2, F.col("last_step") / 1000).alias("max_perplexity"),
        F.coalesce(
            F.col("step") <= F.col("last_step"), F.col("step").isNotNull()
        ).alias("kept"),
        "role",
    )


def estimate_discounts(n_with_count: np.ndarray) -> np.ndarray:
    """Estimate the Kneser-Ney discounts for counts of 0, 1, 2, and 3+ from the counts of counts.

    Falls back to half the count when the data is too sparse for an estimate between 0 and the count.
    """
    counts, n = np.arange(1, 4), n_with_count
    if not n[1:5].all():
        return np.append(0, counts / 2)
    estimate = counts - (counts + 1) * n[1] / (n[1] + 2 * n[2]) * n[2:5] / n[1:4]
    return np.append(0, np.where(estimate > 0, estimate, counts / 2))


class ModelShard:
    """In-memory model shard, built from its count ``rows`` keyed by kind.

    Each value array ends with a sentinel entry for unseen keys, which is selected by index -1.
    """

    def __init__(
        self,
        rows: dict[int, dict],
        smoothing: SmoothingParams,
        frequent_words: pa.Array,
    ):
        if TRIGRAMS in rows:
            words, (v, w, u), trigram_sums = unpack_block(rows[TRIGRAMS])
            context_sums, (continuation_counts,) = (
                unpack_values(rows[k]) for k in (CONTEXTS, WORD_COUNTS)
            )
        else:
            words = frequent_words[:0]
            trigram_sums = np.empty((4, 0), np.int64)
            (v, w, u, continuation_counts), context_sums = trigram_sums, trigram_sums
        frequent_idx = np.arange(len(frequent_words))
        self.words, (_, remapped_idx) = merge_vocabularies(
            [words, frequent_words], [v[:0], frequent_idx]
        )
        self.start_share = smoothing.start_share
        discounts = smoothing.discounts

        def apply_discount(counts: np.ndarray, order: int) -> np.ndarray:
            return counts - discounts[order][counts.clip(max=3)]

        def compute_backoff(sums: np.ndarray, order: int) -> np.ndarray:
            discount_mass = discounts[order][1:] @ sums[1:]
            return np.append(
                np.where(sums[0] > 0, discount_mass / np.maximum(sums[0], 1), 1), 1
            )

        starts = find_run_starts(encode_pair_keys(v, w))
        counts = np.diff(starts, append=len(v))
        first_words = v[starts]
        self.bigram_keys = encode_pair_keys(first_words, w[starts])
        self.trigram_keys = encode_pair_keys(
            np.repeat(np.arange(len(starts)), counts), u
        )

        # An infrequent word's bigrams are co-located, so only frequent words need global sums.
        word_sums = np.zeros((5, len(self.words)), np.int64)
        word_sums[0, : len(continuation_counts)] = continuation_counts
        word_sums[1:] = [
            np.bincount(first_words, row, len(self.words))
            for row in add_count_indicators(counts)
        ]
        word_sums[:, remapped_idx] = smoothing.frequent

        discounted_probs = apply_discount(np.append(word_sums[0], 0), 1) / max(
            smoothing.word_total, 1
        )
        self.unigrams = discounted_probs + smoothing.unseen_probability
        self.word_left = compute_backoff(word_sums[1:], 2)
        self.context_left = compute_backoff(context_sums, 3)
        self.bigrams = np.append(
            apply_discount(counts, 2) / word_sums[1, first_words], 0
        )
        discount_mass = discounts[3][1:] @ trigram_sums[1:]
        self.boosts = np.append(apply_discount(trigram_sums[0], 3) / discount_mass, 0)

    def bits(self, requests: list[Block]) -> np.ndarray:
        """Return each requested trigram's contribution to its document's -log2 probability."""
        words = pa.concat_arrays([block.words for block in requests])
        offsets = np.cumsum([0, *(len(block.words) for block in requests)])
        indices = np.hstack(
            [block.ngrams + offset for block, offset in zip(requests, offsets)]
        )
        is_end = pc.binary_length(words).to_numpy()[indices[1]] == 0
        trigrams = (
            pc.index_in(words, self.words)
            .fill_null(len(self.words))
            .to_numpy()[indices]
        )

        # Lookups are several times faster on sorted trigrams.
        sort_order = argsort_ngrams(trigrams[:2])
        v, w, u = trigrams.take(sort_order, axis=1)
        bigram_idx = find_key_indices(self.bigram_keys, encode_pair_keys(v, w))
        matched = np.flatnonzero(bigram_idx >= 0)
        boosts = np.zeros(len(v))
        boosts[matched] = self.boosts[
            find_key_indices(
                self.trigram_keys, encode_pair_keys(bigram_idx[matched], u[matched])
            )
        ]

        # P(v) is always available in this shard. P(w) is missing only if w never follows v, in
        # which case it is just a multiplicative factor. Every token, including the boundary, occurs
        # once as w and once as v, so substituting P(v) for P(w) preserves the document's product.
        # Likewise, each bigram applies the backoff weight of the next word's context, and the end
        # token applies that of the first word's context.
        ratios = (
            self.word_left[v] + (self.bigrams[bigram_idx] + boosts) / self.unigrams[w]
        )
        bits = np.empty(len(sort_order))
        bits[sort_order] = -np.log2(
            ratios * self.unigrams[v] * self.context_left[bigram_idx]
        )
        return bits - is_end * np.log2(self.start_share)


def extract_trigrams(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, one trigram per word and end token, and each trigram's row index."""
    # Padding adds an empty boundary token at both ends of each text, so two separate adjacent texts.
    padded = pa.array(
        [f" {(text or '').lower()} " for text in texts.to_pylist()], pa.string()
    )
    tokens = pc.ascii_split_whitespace(padded)
    encoded = tokens.flatten().dictionary_encode()
    w = encoded.indices.to_numpy()
    v, u = np.roll(w, 1), np.roll(w, 2)
    is_within_text = (v != 0) | (w != 0)
    row_indices = pc.list_parent_indices(tokens).to_numpy()
    return (
        encoded.dictionary,
        np.stack([v, u, w]).compress(is_within_text, axis=1),
        row_indices[is_within_text],
    )
