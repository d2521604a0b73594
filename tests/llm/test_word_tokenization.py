import hashlib
import os
import random
import struct
from itertools import chain
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from almoner.llm import word_tokenization
from almoner.llm.word_tokenization import StreamDecoder, StreamEncoder, WordVocabulary
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import get_executed_plan, read_table

FRAGMENTS = [
    *"aeinrstlvdm'!. \n\t\x1c\xa01Σİ😀\u0301\u0323\u1100\u1161\u11a8\u1df6",
    *["'ll", "'re", "<|endoftext|>", "<|startof", "text|>", "</w>", "ing", "the"],
]


@pytest.fixture(scope="module")
def vocabulary():
    return word_tokenization.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    path = Path(os.environ["TOKENIZER_DIR"], word_tokenization.VOCABULARY_FILE)
    return Tokenizer.from_file(str(path))


def encode_with_library(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_streamed_token_digests_match_reference_tokenizer(spark, sample_dir, library):
    def build_expected_row(row):
        ids = encode_with_library(library, row["text"])
        decoded = library.decode(ids, skip_special_tokens=False).encode()
        digests = (
            hashlib.sha256(data).hexdigest() for data in (pack_token_ids(ids), decoded)
        )
        return row["doc_id"], len(ids), *digests

    digests_df = word_tokenization.streamed_token_digests(spark, sample_dir)
    assert digests_df.dtypes[1] == ("n_tokens", "bigint")
    assert sorted(digests_df.collect()) == sorted(
        map(build_expected_row, read_table(sample_dir, "documents"))
    )


def test_edge_case_rows_are_encoded_independently(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>B",
        "Hello, wörld " * 50_000,
        "ha" * 20_000,
        "one",
    ]
    rows = [*enumerate(texts), (0, "again"), (None, "no id")]
    documents_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "decoded", "n_tokens"
    )
    encoded_df = word_tokenization.stream_encode(documents_df, vocabulary)
    decoded_df = word_tokenization.stream_decode(
        add_conflicting_columns(encoded_df, "decoded"), vocabulary
    )

    assert "Exchange" not in get_executed_plan(decoded_df)
    for (doc_id, text), row in zip(rows, decoded_df.collect(), strict=True):
        ids = encode_with_library(library, text)
        expected_text = library.decode(ids, skip_special_tokens=False)
        assert row == (doc_id, pack_token_ids(ids), len(ids), expected_text)
    assert (
        word_tokenization.stream_encode(documents_df.limit(0), vocabulary).collect()
        == []
    )


def test_decode_handles_null_unknown_and_truncated_ids(spark, vocabulary, library):
    ids = encode_with_library(library, "Déjà 😀 vu")
    tokens_df = spark.createDataFrame(
        [(None,), (pack_token_ids([2**32 - 1, *ids]) + b"\1",)], ["packed_ids"]
    )
    decoded_df = word_tokenization.stream_decode(tokens_df, vocabulary, as_words=True)
    assert [row.decoded for row in decoded_df.collect()] == [None, "déjà 😀 vu "]


def test_encoding_is_independent_of_chunk_boundaries(vocabulary, library):
    rng = random.Random(0)
    encoder = StreamEncoder(vocabulary)
    for _ in range(3000):
        fragments = rng.sample(FRAGMENTS, rng.randint(1, 8))
        text, chunk_size = "".join(
            rng.choices(fragments, k=rng.randint(0, 60))
        ), rng.randint(1, 9)
        encoded_chunks = [
            encoder.feed(text[i : i + chunk_size])
            for i in range(0, len(text), chunk_size)
        ]
        assert b"".join(encoded_chunks) + encoder.finish() == pack_token_ids(
            encode_with_library(library, text)
        ), text


def test_code_points_match_reference_tokenizer(vocabulary, library):
    encoder = StreamEncoder(vocabulary)
    characters = list(map(chr, chain(range(0xD800), range(0xE000, 0x40000))))
    characters += map(chr, range(0x40000, 0x110000, 97))
    texts = [
        "".join(f"a{c}\u0334's{c}" for c in characters[i : i + 8])
        + " \U00011935\U00011930"
        for i in range(0, len(characters), 8)
    ]
    for text, encoding in zip(
        texts, library.encode_batch(texts, add_special_tokens=False)
    ):
        assert encoder.encode(text) == pack_token_ids(encoding.ids), ascii(text)


def test_long_word_is_encoded_incrementally_in_constant_memory(vocabulary, library):
    rng = random.Random(1)
    encoder = StreamEncoder(vocabulary)
    chunks = ["".join(rng.choices("etaoinshé", k=100)) for _ in range(300)]
    encoded_chunks = []
    for chunk in chunks:
        encoded_chunks.append(encoder.feed(chunk))
        assert len(encoder.raw + encoder.normal) < 20
        assert len(encoder.window) <= 3 * vocabulary.lookahead
    flushed = encoder.finish()
    assert b"".join(encoded_chunks) + flushed == pack_token_ids(
        encode_with_library(library, "".join(chunks))
    )
    assert len(flushed) <= 4 * (3 * vocabulary.lookahead + 40)


def with_merges(vocabulary, merges):
    alphabet = [
        vocabulary.spellings[token_id][1:].decode() for token_id in vocabulary.byte_ids
    ]
    tokens = [
        *alphabet,
        *(symbol + "</w>" for symbol in alphabet),
        *map("".join, merges),
    ]
    token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
    return WordVocabulary(
        token_to_id, merges, "</w>", {}, vocabulary.normalizer, vocabulary.splitter
    )


def test_lookahead_covers_entire_merge_chain(vocabulary):
    chained_vocabulary = with_merges(
        vocabulary, [("e", "f"), ("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")]
    )
    assert (
        chained_vocabulary.merge(b"abcde", False)[0]
        != chained_vocabulary.merge(b"abcdef", False)[0]
    )
    assert chained_vocabulary.lookahead == 6
    assert with_merges(vocabulary, [("a", "b"), ("b", "c"), ("c", "d")]).lookahead == 2
    with pytest.raises(ValueError, match="earlier"):
        with_merges(vocabulary, [("ab", "c"), ("a", "b")])


def test_lookahead_is_sufficient_for_random_merge_lists(vocabulary):
    rng = random.Random(2)
    for _ in range(150):
        tokens, merges = ["a", "b", "c", "a</w>"], []
        for _ in range(rng.randint(1, 12)):
            left = rng.choice(tokens)
            right = rng.choice(tokens)
            if "<" not in left and left + right not in tokens:
                tokens.append(left + right)
                merges.append((left, right))
        small_vocabulary = with_merges(vocabulary, merges)
        word = "".join(
            rng.choices([token for token in tokens if "<" not in token], k=200)
        )
        assert StreamEncoder(small_vocabulary).encode(word) == pack_token_ids(
            small_vocabulary.merge(word.encode(), True)
        )


def test_decoder_buffers_incomplete_utf8_sequences(vocabulary, library):
    decoder = StreamDecoder(vocabulary, as_words=True)
    packed_ids = pack_token_ids(encode_with_library(library, "𓀀é"))
    decoded_chunks = [
        decoder.feed(packed_ids[i : i + 1]) for i in range(len(packed_ids))
    ]
    assert (
        decoded_chunks[3] == "" and "".join(decoded_chunks) + decoder.finish() == "𓀀é "
    )
    assert decoder.decode(packed_ids[:4]) == "\N{REPLACEMENT CHARACTER}"


def test_load_vocabulary_rejects_unsupported_format():
    with pytest.raises(ValueError, match="word ends"):
        word_tokenization.load_vocabulary(file_name="byte_bpe_50k.json")
