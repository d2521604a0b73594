import hashlib
import random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm import tokenization
from almoner.llm.tokenization import BytePairCodec, decode_documents, encode_documents
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_rows, get_executed_plan, read_table

EDGE_CASE_CHARACTERS = "aenst' \n\t\x00\x1c\x85\xa0é日ю😀09.!-"


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.load()


@pytest.fixture(scope="module")
def encode_by_library(codec):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=tokenization.SPLIT_PATTERN,
        mergeable_ranks=codec.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_token_digests_match_tiktoken(spark, sample_dir, encode_by_library):
    def build_expected_row(document):
        ids = encode_by_library(document["text"])
        return {
            "doc_id": document["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(
                (document["text"] or "").encode()
            ).hexdigest(),
        }

    result_df = tokenization.token_digests(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "string",
        "string",
    ]
    assert_rows(result_df, map(build_expected_row, read_table(sample_dir, "documents")))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(EDGE_CASE_CHARACTERS) | st.text(st.characters(codec="cp1252"))))
def test_arbitrary_texts_match_tiktoken_and_round_trip(codec, encode_by_library, texts):
    token_ids = codec.encode(texts)
    assert token_ids.to_pylist() == [encode_by_library(text) for text in texts]
    assert codec.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("length", [7, 4096, 4097, 20_001])
def test_long_pieces_merge_leftmost_first(codec, encode_by_library, length):
    texts = [
        "a" * length,
        "." * length,
        "".join(random.Random(5).choices("theinor", k=length)),
    ]
    assert codec.encode(texts).to_pylist() == [
        encode_by_library(text) for text in texts
    ]


def test_edge_case_rows_round_trip_without_shuffle(spark, codec, encode_by_library):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "many words " * 10**5]
    rows = [*enumerate(texts), (None, "a"), (3, "one")]
    documents_df = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "token_ids"
    )
    decoded_df = decode_documents(encode_documents(documents_df, codec), codec)
    assert "Exchange" not in get_executed_plan(decoded_df)
    assert decoded_df.drop("n_tokens").collect() == [
        (doc_id, encode_by_library(text), (text or "").encode())
        for doc_id, text in rows
    ]
    assert encode_documents(documents_df.limit(0), codec).collect() == []


def test_out_of_vocabulary_ids_decode_to_null(spark, codec):
    rows = [([codec.ranks[b"a"]],), (None,), ([],), ([1, None],), ([-1],), ([10**6],)]
    tokens_df = spark.createDataFrame(rows, "token_ids array<int>").coalesce(1)
    decoded = [row.decoded for row in decode_documents(tokens_df, codec).collect()]
    assert decoded == [b"a", None, b"", None, None, None]


def test_code_point_classification_matches_tiktoken(codec, encode_by_library):
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    for start in range(0, len(code_points), 2**14):
        text = "".join(
            f"a{c}1{c}'s {c} " for c in map(chr, code_points[start : start + 2**14])
        )
        assert codec.encode([text]).values.to_pylist() == encode_by_library(text), hex(
            code_points[start]
        )
