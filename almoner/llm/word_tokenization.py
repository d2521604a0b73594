"""Streaming document encoder and decoder for a BPE vocabulary with end-of-word suffixes.

    characters -> special tokens -> NFC, lowercase -> pieces -> bytes -> merges -> ids

Each stage buffers only what later input can still change. For the merge stage, that is a bounded
number of bytes: new input can affect earlier tokens only through a chain of merges of increasing
rank, so the longest such chain in the merge list is a sufficient lookahead (Berglund and van der
Merwe, "Formalizing BPE Tokenization", 2023). Tokens that end before the lookahead are final and
are emitted. Encoder memory is therefore the same for a 1 GB word as for a 1 KB word.

The ids and decoded text match the ``tokenizers`` library's output for the same vocabulary file.
There is no shuffle, and only the vocabulary is sent to the tasks.
"""

import codecs
import json
import os
import re
import struct
import unicodedata
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.skew import repartition_if_few_splits
from almoner.llm.batches import slice_batches
from almoner.llm.characters import (
    Splitter,
    compile_char_class,
    get_assigned_plane_chars,
    tokenizers_members,
)

# The public vocabulary, and its normalizers and pre-tokenization regex that the encoder implements.
VOCABULARY_FILE = "word_bpe_49k.json"
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# SPLIT_PATTERN needs at most two characters of lookahead to determine a piece boundary.
PATTERN_LOOKAHEAD = 2

# Bytes that map to their own code point in token strings. The rest map to code points from 256 up.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

SLICE_BYTES = 2**20
CHUNK_CHARS = 2**14
CHUNK_IDS = 2**14

# Entry limit for each of the short-word and piece caches, which use about 130 MB in total.
WORD_CACHE_SIZE = 2**19
SHORT_WORD_CHARS = 40

NO_MERGE = 2**30 - 1


def streamed_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Stream-encode and decode the ``documents`` table, and return checksums to audit both steps.

    ``ids_sha256`` is the hash of the packed ids, and ``decoded_sha256`` is the hash of the
    space-separated token strings.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    vocabulary = load_vocabulary(tokenizer_dir)
    return stream_encode(
        repartition_if_few_splits(documents), vocabulary, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stream_encode(
    documents: DataFrame, vocabulary: "WordVocabulary", round_trip: bool = False
) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id``, ``packed_ids`` and ``n_tokens``.

    The ids are packed as little-endian 32-bit integers, the layout that training data loaders
    memory-map. No special tokens are added, but those present in the text are encoded. With
    ``round_trip``, the same task also produces ``decoded``, as `stream_decode` would.

    Rows are encoded independently, even with null or duplicate ids, and extra columns are ignored.
    Null, empty or blank text produces no tokens, and empty input returns no rows.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = StreamEncoder(vocabulary)
        decoder = StreamDecoder(vocabulary)
        for batch in slice_batches(batches, SLICE_BYTES):
            packed = [encoder.encode(text or "") for text in batch["text"].to_pylist()]
            columns = {
                "doc_id": batch["doc_id"],
                "packed_ids": pa.array(packed, pa.binary()),
            }
            if round_trip:
                columns["decoded"] = pa.array(map(decoder.decode, packed), pa.string())
            yield pa.record_batch(columns)

    schema = "doc_id bigint, packed_ids binary" + (
        ", decoded string" if round_trip else ""
    )
    return (
        documents.select(F.col("doc_id").cast("bigint"), "text")
        .mapInArrow(encode_batches, schema)
        .withColumn("n_tokens", F.floor(F.octet_length("packed_ids") / 4))
    )


def stream_decode(
    tokens: DataFrame, vocabulary: "WordVocabulary", as_words: bool = False
) -> DataFrame:
    """Decode ``packed_ids`` into a string ``decoded`` column, replacing it if it already exists.

    The vocabulary defines no decoder, so the default output is the space-separated token strings.
    ``as_words`` returns readable text instead: the tokens' bytes, with a space for each end-of-word
    suffix. Unknown ids and the trailing bytes of an incomplete id are skipped. Nulls stay null.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = StreamDecoder(vocabulary, as_words)
        for batch in batches:
            texts = [
                ids if ids is None else decoder.decode(ids) for ids in batch.to_pylist()
            ]
            yield pa.array(texts, pa.string())

    return tokens.withColumn("decoded", decode("packed_ids"))


def load_vocabulary(
    folder: str | None = None, file_name: str = VOCABULARY_FILE
) -> "WordVocabulary":
    """Load a ``tokenizers`` JSON file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    config = json.loads(
        Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_bytes()
    )
    model = config["model"]
    normalizer_steps = (config["normalizer"] or {}).get("normalizers", [])
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if (
        not model.get("end_of_word_suffix")
        or [step["type"] for step in normalizer_steps] != NORMALIZERS
        or pre_tokenizers[0].get("pattern") != {"Regex": SPLIT_PATTERN}
    ):
        raise ValueError(
            f"{file_name} is not a lower-case BPE vocabulary with word ends."
        )
    return WordVocabulary(
        model["vocab"],
        [
            tuple(pair.split(" ") if isinstance(pair, str) else pair)
            for pair in model["merges"]
        ],
        model["end_of_word_suffix"],
        {token["content"]: token["id"] for token in config["added_tokens"]},
        build_normalizer(),
        Splitter(SPLIT_PATTERN, tokenizers_members),
    )


def build_normalizer() -> "Normalizer":
    """Build a `Normalizer` that matches the ``tokenizers`` library.

    Probes the library for its lowercase mapping and for characters newer than its NFC tables.
    """
    from tokenizers import normalizers

    def normalize_all(step: normalizers.Normalizer, texts: list[str]) -> list[str]:
        return step.normalize_str("\n".join(texts)).split("\n")

    characters = list(get_assigned_plane_chars().replace("\n", ""))
    case_pairs = zip(characters, normalize_all(normalizers.Lowercase(), characters))

    # Placing a mark between marks of the highest and lowest combining class forces a reordering.
    affected = [
        c
        for c in characters
        if unicodedata.combining(c) or unicodedata.decomposition(c)
    ]
    probes = [f"a\u0345{character}\u0334" for character in affected]
    unknown = set()
    for character, probe, actual in zip(
        affected, probes, normalize_all(normalizers.NFD(), probes)
    ):
        if actual != unicodedata.normalize("NFD", probe):
            unknown |= {character, unicodedata.normalize("NFD", character)[-1]}
    return Normalizer({ord(c): lower for c, lower in case_pairs if lower != c}, unknown)


class Normalizer:
    """Applies NFC, skipping ``unknown`` characters, then the per-character ``lowercase`` map."""

    def __init__(self, lowercase: dict[int, str], unknown: set[str]):
        self.lowercase = lowercase
        self.unknown = re.compile(f"({compile_char_class(unknown).pattern})")

    def apply(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        if unicodedata.is_normalized("NFC", text):
            return text.translate(self.lowercase)
        parts = self.unknown.split(text)
        parts[::2] = [unicodedata.normalize("NFC", part) for part in parts[::2]]
        return "".join(parts).translate(self.lowercase)

    @staticmethod
    def last_safe_cut(text: str, end: int) -> int:
        """Return the last normalization boundary at or before ``end``, or 0 if there is none.

        A boundary is an index that holds neither a combining mark nor a trailing Hangul jamo.
        """
        for pos in range(end, 0, -1):
            is_jamo = "\u1160" <= text[pos] <= "\u11ff"
            if not is_jamo and not unicodedata.category(text[pos]).startswith("M"):
                return pos
        return 0


class WordVocabulary:
    """BPE vocabulary built from a token-to-id mapping and a list of ``merges`` in rank order.

    The last byte of a piece carries the end-of-word ``suffix``. ``lookahead`` is the number of
    trailing bytes of an incomplete piece whose tokens can still change.
    """

    def __init__(
        self,
        ids: dict[str, int],
        merges: list[tuple[str, str]],
        suffix: str,
        special_tokens: dict[str, int],
        normalizer: Normalizer,
        splitter: Splitter,
    ):
        self.specials = special_tokens
        self.normalizer = normalizer
        self.splitter = splitter
        non_printable = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(non_printable)}
        alphabet = sorted(char_to_byte, key=char_to_byte.get)
        self.byte_ids = [ids[char] for char in alphabet]
        self.last_byte_ids = [ids[char + suffix] for char in alphabet]
        self.pairs = [(ids[left], ids[right]) for left, right in merges]
        self.made = [ids[left + right] for left, right in merges]

        # Build each merged token's bytes from its parts, so a suffix is never mistaken for text.
        n_ids = max([*ids.values(), *special_tokens.values()]) + 1
        self.spellings = [b""] * n_ids
        self.contents = [b""] * n_ids
        for token, token_id in (ids | special_tokens).items():
            self.spellings[token_id] = b" " + token.encode()
        for byte in range(256):
            self.contents[self.byte_ids[byte]] = bytes([byte])
            self.contents[self.last_byte_ids[byte]] = bytes([byte]) + b" "
        for token, token_id in special_tokens.items():
            self.contents[token_id] = token.encode() + b" "
        for (left, right), merged_id in zip(self.pairs, self.made):
            if (
                not self.contents[left]
                or not self.contents[right]
                or self.contents[merged_id]
            ):
                raise ValueError(
                    "Each merge has to make a new token of two earlier ones."
                )
            self.contents[merged_id] = self.contents[left] + self.contents[right]
        self.lookahead = self.sufficient_lookahead()

        # Merge ranks, indexed by left token id and then by right token id.
        self.ranks = [{} for _ in range(n_ids)]
        for rank, (left, right) in enumerate(self.pairs):
            self.ranks[left][right] = rank

    def sufficient_lookahead(self) -> int:
        """Return an upper bound on the number of trailing bytes whose tokens new input can change.

        Initially only the last byte is unstable, since it may turn out to end its piece. A merge
        extends the unstable region one token to the left if its right part starts where that region
        starts. That part must then derive from the leftmost unstable token by merges to its right.
        """
        bounds = dict.fromkeys(self.byte_ids + self.last_byte_ids, 1)
        left_child = {}
        for (left, right), merged_id in zip(self.pairs, self.made):
            n_unstable, prefix = 0, right
            while prefix is not None:
                n_unstable = max(n_unstable, bounds.get(prefix, 0))
                prefix = left_child.get(prefix)
            bounds[left] = max(
                bounds.get(left, 0), len(self.contents[left]) + n_unstable
            )
            left_child[merged_id] = left
        return max(bounds.values())

    def merge(self, data: bytes, ends_piece: bool) -> list[int]:
        """Return the token ids of ``data`` by repeatedly merging the leftmost lowest-rank pair."""
        pair_ranks, merged_ids = self.ranks, self.made
        ids = list(map(self.byte_ids.__getitem__, data))
        if ends_piece:
            ids[-1] = self.last_byte_ids[data[-1]]
        # Append a sentinel that never merges, so that every token has a right neighbour.
        ids.append(None)
        rank_lookups = map(pair_ranks.__getitem__, ids[:-1])
        ranks = list(map(dict.get, rank_lookups, ids[1:], repeat(NO_MERGE)))
        while (rank := min(ranks)) != NO_MERGE:
            pos = ranks.index(rank)
            del ids[pos], ranks[pos]
            ids[pos] = token_id = merged_ids[rank]
            ranks[pos] = pair_ranks[token_id].get(ids[pos + 1], NO_MERGE)
            if pos:
                ranks[pos - 1] = pair_ranks[ids[pos - 1]].get(token_id, NO_MERGE)
        return ids[:-1]


class StreamEncoder:
    """Incrementally encodes text chunks of any size, emitting packed ids as soon as they are final.

    Three buffers persist between chunks: ``raw`` holds characters that may still form a special
    token or take a combining mark, ``normal`` holds normalized characters whose piece boundary is
    not yet known, and ``window`` holds the bytes of an incomplete piece. All three are bounded,
    except that NFC requires buffering an entire run of combining marks.
    """

    def __init__(self, vocabulary: WordVocabulary):
        self.vocabulary = vocabulary
        self.raw = ""
        self.normal = ""
        self.window = b""
        special_tokens = sorted(vocabulary.specials, key=len, reverse=True)
        self.specials = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self.longest_special = max(map(len, special_tokens), default=1)
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        starts = range(0, len(text), CHUNK_CHARS)
        return b"".join(
            [*(self.feed(text[i : i + CHUNK_CHARS]) for i in starts), self.finish()]
        )

    def feed(self, chunk: str) -> bytes:
        # Whitespace resets every stage, so a space-delimited word always encodes to the same ids.
        *words, tail = chunk.replace("\n", " ").split(" ")
        packed = []
        if words:
            packed.append(self.advance(words.pop(0), is_end=True))
            get_cached = self.words.get
            packed += [get_cached(word) or self.learn(word) for word in words]
        packed.append(self.advance(tail, is_end=False))
        return b"".join(packed)

    def finish(self) -> bytes:
        """Flush the buffers and return the remaining packed ids. The encoder can then be reused."""
        return self.advance("", is_end=True)

    def learn(self, word: str) -> bytes:
        """Return the packed ids of a complete word. Short words are merged directly and cached."""
        if len(word) > SHORT_WORD_CHARS or self.specials.search(word):
            return self.advance(word, is_end=True)
        if max(len(self.words), len(self.pieces)) >= WORD_CACHE_SIZE:
            self.words.clear()
            self.pieces.clear()
        vocabulary, packed = self.vocabulary, b""
        for piece in vocabulary.splitter.pieces(vocabulary.normalizer.apply(word)):
            if piece not in self.pieces:
                ids = vocabulary.merge(piece.encode(), ends_piece=True)
                self.pieces[piece] = struct.pack(f"<{len(ids)}I", *ids)
            packed += self.pieces[piece]
        self.words[word] = packed
        return packed

    def advance(self, text: str, is_end: bool) -> bytes:
        """Consume raw text that contains no spaces, and return the packed ids that are final."""
        normalizer, ids = self.vocabulary.normalizer, []
        *parts, raw = self.specials.split(self.raw + text)
        for segment, special_token in zip(parts[::2], parts[1::2]):
            ids += self.split(normalizer.apply(segment), is_end=True)
            ids.append(self.vocabulary.specials[special_token])
        end = (
            len(raw)
            if is_end
            else normalizer.last_safe_cut(raw, len(raw) - self.longest_special)
        )
        ids += self.split(normalizer.apply(raw[:end]), is_end)
        self.raw = raw[end:]
        return struct.pack(f"<{len(ids)}I", *ids)

    def split(self, text: str, is_end: bool) -> list[int]:
        """Pre-tokenize normalized text, and encode the pieces and piece prefixes that are final."""
        splitter, text, self.normal, ids = (
            self.vocabulary.splitter,
            self.normal + text,
            "",
            [],
        )
        if is_end:
            for piece in splitter.pieces(text):
                ids += self.push(piece.encode(), ends_piece=True)
            return ids
        for start, end in splitter.spans(text):
            if end + PATTERN_LOOKAHEAD > len(text):
                # Buffering the last three characters of a run is enough to resume the match.
                buffer_start = max(end - PATTERN_LOOKAHEAD - 1, start)
                self.normal = text[buffer_start:]
                return ids + self.push(
                    text[start:buffer_start].encode(), ends_piece=False
                )
            ids += self.push(text[start:end].encode(), ends_piece=True)
        return ids

    def push(self, data: bytes, ends_piece: bool) -> list[int]:
        """Buffer a piece's bytes, and return the ids of tokens that end before the lookahead.

        With ``ends_piece``, flush the whole window.
        """
        vocabulary, ids = self.vocabulary, []
        for start in range(0, len(data), vocabulary.lookahead):
            if len(self.window) >= 2 * vocabulary.lookahead:
                for token_id in vocabulary.merge(self.window, ends_piece=False):
                    size = len(vocabulary.contents[token_id])
                    if len(self.window) - size < vocabulary.lookahead:
                        break
                    ids.append(token_id)
                    self.window = self.window[size:]
            self.window += data[start : start + vocabulary.lookahead]
        if ends_piece:
            ids += vocabulary.merge(self.window, ends_piece=True)
            self.window = b""
        return ids


class StreamDecoder:
    """Incrementally decodes packed ids in chunks of any size, emitting text once it is complete.

    Between chunks, it buffers the bytes of any incomplete id or character and tracks whether output
    has started. Invalid UTF-8 is decoded as replacement characters.
    """

    def __init__(self, vocabulary: WordVocabulary, as_words: bool = False):
        table = vocabulary.contents if as_words else vocabulary.spellings
        self.table = pa.array([*table, b""], pa.binary())
        self.characters = codecs.getincrementaldecoder("utf-8")(errors="replace")
        self.as_words = as_words
        self.partial_id = b""
        self.has_begun = False

    def decode(self, packed: bytes) -> str:
        chunk_size = 4 * CHUNK_IDS
        texts = [
            self.feed(packed[i : i + chunk_size])
            for i in range(0, len(packed), chunk_size)
        ]
        return "".join([*texts, self.finish()])

    def feed(self, packed: bytes) -> str:
        packed = self.partial_id + packed
        n_ids = len(packed) // 4
        self.partial_id = packed[4 * n_ids :]
        ids = np.minimum(np.frombuffer(packed, "<u4", n_ids), len(self.table) - 1)
        _, offsets, data_buffer = self.table.take(ids).buffers()
        data = data_buffer.to_pybytes()[: np.frombuffer(offsets, np.int32)[n_ids]]
        if data and not self.has_begun:
            # Token strings are stored with a leading space, so strip it from the first one.
            data, self.has_begun = data if self.as_words else data[1:], True
        return self.characters.decode(data)

    def finish(self) -> str:
        """Flush any incomplete character and return the result. The decoder can then be reused."""
        self.partial_id, self.has_begun = b"", False
        return self.characters.decode(b"", final=True)
