"""Shuffle n-grams to their shards in compressed blocks, far smaller than one row per n-gram.

Blocks are dictionary-encoded: each has its own vocabulary, ``words``, and its ``ngrams`` are indices
into it. Words are identified by their string value, so no process needs the global vocabulary.

Only large blocks are efficient, so a task never splits its n-grams into more than `FANOUT` blocks.
With more shards than that, a block targets a range of shards, and a relay stage merges it with
blocks from other tasks and partitions them again. The cost per text grows only with the number of
relay stages, which is logarithmic in the number of shards.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.batches import compress_ints, decompress_ints

FANOUT = 128

# A relay task flushes its buffered blocks once they hold this many n-grams.
RELAY_NGRAMS = 2**20

# Row kinds. N-grams in REQUESTS rows keep their text order; those in all other kinds are sorted.
WORD_COUNTS, CONTEXTS, TRIGRAMS, REQUESTS = range(1, 5)

# ``offsets`` holds each n-gram's shard, relative to the first shard in the block's range.
BLOCK_SCHEMA = (
    "shard bigint, kind bigint, words binary, ngrams array<binary>, values array<binary>, "
    "offsets binary"
)


class Block(NamedTuple):
    """N-grams as columns of indices into ``words``, each with a column of integer ``values``."""

    words: pa.Array
    ngrams: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> "Block":
        return Block(
            self.words,
            self.ngrams.take(indices, axis=1),
            self.values.take(indices, axis=1),
        )

    def in_order(self) -> "Block":
        return self.take(argsort_ngrams(self.ngrams))


def compute_range_sizes(n_shards: int) -> list[int]:
    """Return the number of shards per block after the initial split and after each relay stage."""
    n_stages = 1
    while FANOUT**n_stages < n_shards:
        n_stages += 1
    fanout = math.ceil(n_shards ** (1 / n_stages))
    return [fanout**remaining_stages for remaining_stages in reversed(range(n_stages))]


def deal(
    block: Block, kind: int, shards: np.ndarray, range_size: int
) -> Iterator[pa.RecordBatch]:
    """Partition ``block`` by the ``shards`` of its n-grams, into one row per non-empty range."""
    if not len(shards):
        return
    range_ids = shards // range_size
    relative_ids = range_ids - range_ids.min()
    order = np.argsort(
        relative_ids.astype(np.min_scalar_type(relative_ids.max())), kind="stable"
    )
    rows = []
    for start, end in pairwise([*find_run_starts(relative_ids[order]), len(order)]):
        indices = order[start:end]
        base_shard = int(range_ids[order[start]]) * range_size
        offsets = (
            compress_ints(downcast_ints(shards[indices] - base_shard))
            if range_size > 1
            else b""
        )
        rows.append(
            {
                "shard": base_shard,
                **pack_block(block.take(indices), kind),
                "offsets": offsets,
            }
        )
    yield pa.RecordBatch.from_pylist(rows)


def route_blocks(blocks: DataFrame, n_shards: int) -> DataFrame:
    """Shuffle ``blocks`` through relay stages until each block targets a single shard.

    The input must already be split using the first size from `compute_range_sizes`. A relay task
    reads one shard range from `FANOUT` upstream tasks, which is about one task's worth of data.
    Parallelism therefore stays the same, however few or skewed the ranges are.
    """
    for range_size in compute_range_sizes(n_shards)[1:]:
        blocks = (
            blocks.withColumn("bundle", F.floor(F.spark_partition_id() / FANOUT))
            .repartition("shard", "bundle")
            .sortWithinPartitions("shard", "kind")
            .mapInArrow(
                lambda batches, size=range_size: relay_blocks(batches, size),
                BLOCK_SCHEMA,
            )
        )
    return blocks


def relay_blocks(
    batches: Iterator[pa.RecordBatch], range_size: int
) -> Iterator[pa.RecordBatch]:
    def flush(blocks: list[Block], shards: list[np.ndarray], kind: int) -> Iterator:
        block = concat_blocks(blocks)
        target_shards = np.concatenate(shards)
        order = (
            np.arange(len(target_shards))
            if kind == REQUESTS
            else argsort_ngrams(block.ngrams)
        )
        return deal(block.take(order), kind, target_shards[order], range_size)

    for (base_shard, kind), rows in groupby(
        iter_rows(batches), itemgetter("shard", "kind")
    ):
        blocks, shards, n_ngrams = [], [], 0
        for row in rows:
            if n_ngrams >= RELAY_NGRAMS:
                yield from flush(blocks, shards, kind)
                blocks, shards, n_ngrams = [], [], 0
            blocks.append(unpack_block(row))
            shards.append(decompress_ints(row["offsets"]).astype(np.int64) + base_shard)
            n_ngrams += len(shards[-1])
        yield from flush(blocks, shards, kind)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            yield from batch.slice(start, 64).to_pylist()


def concat_blocks(blocks: Sequence[Block]) -> Block:
    """Concatenate blocks into one, preserving n-gram order."""
    words, ngrams = merge_vocabularies(
        [b.words for b in blocks], [b.ngrams for b in blocks]
    )
    return Block(
        *sort_vocabulary(words, np.hstack(ngrams)),
        np.hstack([b.values for b in blocks])
    )


def merge_vocabularies(
    words: Sequence[pa.Array], ngrams: Sequence[np.ndarray]
) -> tuple[pa.Array, list[np.ndarray]]:
    """Return the distinct words of several blocks in first-seen order, and the reindexed n-grams."""
    encoded = pa.concat_arrays(words).dictionary_encode()
    mappings = np.split(
        encoded.indices.to_numpy(), np.cumsum([len(vocab) for vocab in words])
    )
    return encoded.dictionary, [
        mapping[indices] for mapping, indices in zip(mappings, ngrams)
    ]


def sort_vocabulary(words: pa.Array, ngrams: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Sort words by rough frequency, then lexically, and reindex the n-grams to compress well."""
    frequencies = np.bincount(ngrams.ravel(), minlength=len(words))
    magnitudes = np.log10(frequencies + 1).astype(np.int8)
    lexical_order = pc.sort_indices(words).to_numpy()
    rank_order = lexical_order[np.argsort(-magnitudes[lexical_order], kind="stable")]
    ranks = np.empty(len(words), np.int32)
    ranks[rank_order] = np.arange(len(words))
    return words.take(rank_order), ranks[ngrams]


def encode_pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack each pair of block-local indices into one sortable 64-bit key."""
    return first.astype(np.int64) << 32 | second


def argsort_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return the indices that sort the n-grams.

    Uses repeated plain sorts, which are far faster than ``np.lexsort``. Working back from the last
    word, each pass sorts keys that pack an n-gram's position with as many word indices as fit.
    """
    order = positions = np.arange(ngrams.shape[1])
    position_bits = len(positions).bit_length()
    word_bits = int(ngrams.max(initial=1)).bit_length()
    words_per_pass = (63 - position_bits) // word_bits
    for end in range(len(ngrams), 0, -words_per_pass):
        keys = np.zeros(len(positions), np.int64)
        for row in ngrams[max(end - words_per_pass, 0) : end]:
            keys <<= word_bits
            keys |= row
        if order is not positions:
            keys = keys[order]
        keys <<= position_bits
        keys |= positions
        keys.sort()
        keys &= 2**position_bits - 1
        order = keys if order is positions else order[keys]
    return order


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, or of equal columns for 2-D input."""
    rows = np.atleast_2d(values)
    is_start = np.ones(rows.shape[1], bool)
    is_start[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def downcast_ints(numbers: np.ndarray) -> np.ndarray:
    """Cast ``numbers`` to the smallest signed integer type that holds them."""
    bound = max(int(numbers.max(initial=0)), -int(numbers.min(initial=0)) - 1)
    return numbers.astype(np.min_scalar_type(-bound - 1), copy=False)


def pack_values(values: np.ndarray) -> list[bytes]:
    return [compress_ints(downcast_ints(row)) for row in values]


def unpack_values(row: dict) -> np.ndarray:
    """Decompress the row's value arrays into the narrowest dtype that holds them all."""
    return np.array([decompress_ints(packed) for packed in row["values"]])


def pack_block(block: Block, kind: int) -> dict:
    """Compress a block, dropping unused words and delta-encoding ascending sequences."""
    is_used = np.zeros(len(block.words), bool)
    is_used[block.ngrams] = True
    used = np.flatnonzero(is_used)
    mapping = np.empty(len(block.words), np.int32)
    mapping[used] = np.arange(len(used))
    ngrams = mapping[block.ngrams]
    values = block.values
    if kind == REQUESTS:
        values = np.diff(values, prepend=0)
    else:
        ngrams[:2] = np.diff(ngrams[:2], prepend=0) % len(used)
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(used)], block.words.take(used)), " "
    )
    return {
        "kind": kind,
        "words": zstandard.compress(joined[0].as_buffer()),
        "ngrams": pack_values(ngrams),
        "values": pack_values(values),
    }


def unpack_block(row: dict) -> Block:
    joined = pa.array([zstandard.decompress(row["words"])], pa.string())
    words = pc.split_pattern(joined, " ").flatten()
    values = unpack_values(row)
    ngrams = np.array([decompress_ints(packed) for packed in row["ngrams"]], np.int32)
    if row["kind"] == REQUESTS:
        values = values.cumsum(axis=1, dtype=np.int64)
    else:
        ngrams[:2] = ngrams[:2].cumsum(axis=1) % len(words)
    return Block(words, ngrams, values)
