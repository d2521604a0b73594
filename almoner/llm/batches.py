"""Executor-side helpers for memory-bounded batching, tokenization and integer compression."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of text beyond their first row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        slice_ids = np.cumsum(sizes, dtype=np.int64) // max_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def coalesce_and_slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like `slice_batches`, but also coalesce small batches to roughly ``max_bytes``."""
    parts, n_bytes = [], 0
    for part in slice_batches(batches, max_bytes // 8):
        parts.append(part)
        n_bytes += part.nbytes
        if n_bytes >= max_bytes:
            yield pa.concat_batches(parts)
            parts, n_bytes = [], 0
    if parts:
        yield pa.concat_batches(parts)


def tokenize_texts(
    texts: pa.Array, term_chars: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the term ID and row index of every occurrence.

    A term is a run of ``term_chars`` and non-ASCII characters. Only A-Z are lowercased.
    """
    table = bytes(
        n if n > 127 or chr(n) in term_chars else ord(" ") for n in range(256)
    ).lower()
    validity, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(table) if data else b"")
    buffers = [validity, offsets, normalized]
    texts = pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)

    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_term = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_term).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_term)
    return (
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        row_indices.to_numpy(),
    )


def spans_to_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices covered by the spans."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers one byte plane at a time, since each plane has its own distribution."""
    planes = (
        values.astype(f"<i{values.itemsize}").view(np.uint8).reshape(len(values), -1).T
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        stream.compress(plane.copy()) + stream.flush(flush_mode) for plane in planes
    ]
    return b"".join([bytes([len(planes)]), *blocks, stream.flush()])


def decompress_ints(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return np.stack(planes, axis=1).view(f"<i{len(planes)}").ravel()
