"""Encode documents as byte-level BPE tokens, and decode them again.

Each task pre-tokenizes a megabyte of text at a time and encodes each distinct piece once. Pieces
are bucketed by length into padded matrices, one piece per row. Each iteration merges the leftmost
lowest-rank pair in every row, compacts the matrix, and drops finished rows. There is no shuffle,
and only the vocabulary is sent to the tasks.
"""

import base64
import heapq
import os
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.skew import repartition_if_few_splits
from almoner.llm.batches import slice_batches
from almoner.llm.characters import Splitter, tiktoken_members

# The public multilingual vocabulary and its pre-tokenization regex.
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encoding uses about 30 times the input size in memory.
SLICE_BYTES = 2**20

# Matrix merging is quadratic in the width, so the rare longer piece is merged with a heap.
MAX_MATRIX_WIDTH = 4096

PAD = -1
NO_MERGE = np.iinfo(np.int32).max
EMPTY_SLOT = np.iinfo(np.int64).max

# Fibonacci hashing multiplier (2**64 divided by the golden ratio): odd, with well-distributed bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode the ``documents`` table, and return checksums for auditing both steps.

    ``ids_sha256`` is the hash of the comma-separated decimal ids, and ``decoded_sha256`` is the
    hash of the decoded bytes.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    codec = BytePairCodec.load(tokenizer_dir)

    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_documents(
        repartition_if_few_splits(documents), codec, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_documents(
    documents: DataFrame, codec: "BytePairCodec", round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's ``text`` and return ``doc_id``, ``token_ids`` and ``n_tokens``.

    No special tokens are emitted. With ``round_trip``, the same task also decodes the ids into a
    binary ``decoded`` column. Rows are encoded independently, regardless of id or length, and extra
    columns are ignored. Null text is treated as empty, and empty input returns no rows.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            token_ids = codec.encode(batch["text"].fill_null("").to_pylist())
            decoded = {"decoded": codec.decode(token_ids)} if round_trip else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "token_ids": token_ids, **decoded}
            )

    schema = "doc_id bigint, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return (
        documents.select(F.col("doc_id").cast("bigint"), "text")
        .mapInArrow(encode_batches, schema)
        .withColumn("n_tokens", F.array_size("token_ids").cast("bigint"))
    )


def decode_documents(tokens: DataFrame, codec: "BytePairCodec") -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, replacing it if it already exists.

    The result is null if the array is null or contains a null or out-of-vocabulary id.
    """

    @F.arrow_udf("binary")
    def decode(token_ids: pa.Array) -> pa.Array:
        return codec.decode(token_ids)

    return tokens.withColumn("decoded", decode(F.col("token_ids").cast("array<int>")))


class BytePairCodec:
    """Byte-level BPE encoder and decoder in which a token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self.ranks = dict(ranks)
        self.splitter = Splitter(split_pattern, tiktoken_members)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )

        merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        # Hash table with linear probing and a load factor of at most 0.5.
        self.slot_bits = (2 * len(merges) + 1).bit_length()
        self.slot_pairs = np.full(2**self.slot_bits, EMPTY_SLOT)
        self.slot_ranks = np.full(2**self.slot_bits, NO_MERGE, np.int32)
        initial_slots = self.first_slots(np.array(list(merges), np.int64)).tolist()
        for (pair, rank), slot in zip(merges.items(), initial_slots):
            while self.slot_pairs[slot] != EMPTY_SLOT:
                slot = (slot + 1) % len(self.slot_pairs)
            self.slot_pairs[slot], self.slot_ranks[slot] = pair, rank

    @classmethod
    def load(
        cls, folder: str | None = None, file_name: str = VOCABULARY_FILE
    ) -> "BytePairCodec":
        """Load a tiktoken file with one base64-encoded token and its rank per line.

        ``folder`` defaults to ``$TOKENIZER_DIR``.
        """
        lines = (
            Path(folder or os.environ["TOKENIZER_DIR"], file_name)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, lines)
            }
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        pieces = pa.array(
            [self.splitter.pieces(text) for text in texts], pa.list_(pa.binary())
        )
        dict_array = pieces.values.dictionary_encode()
        piece_ids = self.encode_pieces(dict_array.dictionary.to_pylist()).take(
            dict_array.indices
        )
        return pa.ListArray.from_arrays(
            piece_ids.offsets.take(pieces.offsets), piece_ids.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.BinaryArray:
        ids = pc.list_flatten(token_ids)
        is_in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens)))
        tokens = self.tokens.take(pc.if_else(is_in_range, ids, None))
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(token_ids).fill_null(0).to_numpy())
        )
        token_lists = pa.ListArray.from_arrays(
            offsets, tokens, mask=token_ids.is_null()
        )
        return pc.binary_join(token_lists, b"")

    def encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        """Return the token ids of each piece. Pieces already in the vocabulary skip merging."""
        lengths = np.array([len(piece) for piece in pieces], np.int64)
        starts = np.cumsum(lengths) - lengths
        exact_ids = np.array([self.ranks.get(piece, PAD) for piece in pieces], np.int32)
        unmerged = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]

        # A piece never has more tokens than bytes, so the output can reuse its byte offsets.
        merged = np.full_like(unmerged, PAD)
        merged[starts] = exact_ids
        widths = np.where(
            exact_ids == PAD, 2 ** np.ceil(np.log2(lengths)).astype(np.int64), 0
        )
        for width in np.unique(widths[widths > 0]):
            bucket = np.flatnonzero(widths == width)
            if width > MAX_MATRIX_WIDTH:
                for start, end in zip(starts[bucket], starts[bucket] + lengths[bucket]):
                    merged[start:end] = self.merge_long_piece(unmerged[start:end])
                continue
            is_filled = np.arange(width) < lengths[bucket, None]
            positions = (starts[bucket, None] + np.arange(width))[is_filled]
            matrix = np.full(is_filled.shape, PAD, np.int32)
            matrix[is_filled] = unmerged[positions]
            merged[positions] = self.merge_rows(matrix)[is_filled]

        cumulative_counts = np.append(0, np.cumsum(merged != PAD))
        offsets = cumulative_counts[np.append(starts, len(merged))]
        return pa.ListArray.from_arrays(offsets, merged[merged != PAD])

    def merge_rows(self, matrix: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row until none remain, and pad the result to the input width."""
        # Pad both sides so that every token has two neighbours.
        ids = np.pad(matrix, ((0, 0), (1, 1)), constant_values=PAD)
        result = np.full_like(ids, PAD)
        ranks = self.pair_ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(
            len(ids), -1
        )
        input_rows = np.arange(len(ids))
        while True:
            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            is_active = min_ranks != NO_MERGE
            result[input_rows[~is_active], : ids.shape[1]] = ids[~is_active]
            if not is_active.any():
                return result[:, 1:-1]

            # Drop the left token of each merged pair and overwrite the right with the merged token.
            keep_mask = (np.arange(ids.shape[1]) != pos[:, None]) & is_active[:, None]
            input_rows = input_rows[is_active]
            pos = pos[is_active]
            min_ranks = min_ranks[is_active]
            ids = ids[keep_mask].reshape(len(pos), -1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(pos), -1)
            rows = np.arange(len(pos))
            ids[rows, pos] = min_ranks
            ranks[rows, pos - 1] = self.pair_ranks(ids[rows, pos - 1], min_ranks)
            ranks[rows, pos] = self.pair_ranks(min_ranks, ids[rows, pos + 1])

    def merge_long_piece(self, ids: np.ndarray) -> list[int]:
        """Merge one piece like `merge_rows`, but using a heap. Removed tokens become `PAD`."""
        ranks = self.pair_ranks(ids[:-1], ids[1:]).tolist()
        heap = [
            (rank, start, start + 2)
            for start, rank in enumerate(ranks)
            if rank != NO_MERGE
        ]
        heapq.heapify(heap)
        piece = b"".join(self.tokens.take(ids).to_pylist())
        merged = ids.tolist()
        # Map each token's start byte offset to its end offset, and vice versa.
        end_of = list(range(1, len(piece) + 2))
        start_of = list(range(-1, len(piece)))
        while heap:
            rank, start, end = heapq.heappop(heap)
            middle = end_of[start]
            if merged[start] == PAD or end_of[middle] != end:
                continue
            merged[start], merged[middle], end_of[start], start_of[end] = (
                rank,
                PAD,
                end,
                start,
            )
            for lo, hi in ((start_of[start], end), (start, end_of[end])):
                if lo >= 0 and hi <= len(piece) and piece[lo:hi] in self.ranks:
                    heapq.heappush(heap, (self.ranks[piece[lo:hi]], lo, hi))
        return merged

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank (the merged token id) of each pair of ids, or `NO_MERGE`."""
        pairs = left.astype(np.int64) << 32 | right
        slots = self.first_slots(pairs)
        pending = np.arange(len(pairs))
        while pending.size:
            stored_pairs = self.slot_pairs[slots[pending]]
            pending = pending[
                (stored_pairs != pairs[pending]) & (stored_pairs != EMPTY_SLOT)
            ]
            slots[pending] = (slots[pending] + 1) % len(self.slot_pairs)
        return self.slot_ranks[slots]

    def first_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            (pairs.view(np.uint64) * HASH_MULTIPLIER) >> np.uint64(64 - self.slot_bits)
        ).view(np.int64)
