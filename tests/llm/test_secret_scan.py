"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter
from itertools import pairwise

import pytest

from almoner.llm.secret_scan import find_secrets, secret_spans, train_markov_chains
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_rows, get_executed_plan, read_table

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
SAMPLE_SCHEMA = "token string, is_random boolean"
WORDS = (
    "account address buffer cache client column config connection customer default delete error "
    "factory filter handler header index invoice length listener manager message number order "
    "parser payment query reader record report request result server session stream table update"
).split()


def reference_secret_spans(text):
    spans = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_chars) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def generate_labelled_tokens(seed, n_per_class):
    rng = random.Random(seed)
    for _ in range(n_per_class):
        words = rng.sample(WORDS, 4)
        yield rng.choice(["_".join(words), "".join(map(str.title, words))]), False
        characters = rng.choices(
            string.ascii_letters + string.digits, k=rng.randint(20, 40)
        )
        yield "".join(characters), True


@pytest.fixture(scope="module")
def chains(spark):
    samples = [
        *generate_labelled_tokens(0, 1000),
        (None, True),
        ("unlabelled", None),
        ("", False),
    ]
    return train_markov_chains(spark.createDataFrame(samples, SAMPLE_SCHEMA))


def test_job_detects_known_patterns_and_ignores_prose(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_table(sample_dir, "documents")}
    result = secret_spans(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + ["string"] * 2
    assert "Python" not in get_executed_plan(
        result
    ) and "Exchange" not in get_executed_plan(result)

    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected = [
            ":".join(map(str, span))
            for span in reference_secret_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            ",".join(expected).count(kind) for kind, *_ in SECRET_PATTERNS
        )
        assert [
            span for span in row.spans.split(",") if span and "random" not in span
        ] == expected
        assert expected or not row.spans
    assert (
        sum(row.spans.count("random") for row in rows)
        >= sum(row.n_hex for row in rows)
        > 0
    )


def test_span_offsets_are_in_code_points(spark, chains):
    rng = random.Random(3)
    parts = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        "=",
        ": ",
        '"',
        "AKIA",
        "😀",
        " ",
        "\n",
        "x",
    ]
    parts += ["0123456789abcdef", "QWERTY12", "token="]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(200)] + EDGE_CASE_TEXTS
    texts += ["token=token: abcdefg", "é secret=abcdef " * 5000, "a1" * 100_000]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0])]
    documents = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "spans", "steps_0"
    )

    result = find_secrets(documents, chains).collect()
    assert [
        (row.doc_id, [s for s in row.spans if s.kind != "random"]) for row in result
    ] == [(doc_id, reference_secret_spans(text)) for doc_id, text in rows]


def test_assignment_span_starts_at_key_name(spark, chains):
    texts = ['😀 Token = "abcdef"', "password=abcde", "api_key:" + "0a" * 12]
    result = find_secrets(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA), chains
    ).collect()
    assert [
        [span for span in row.spans if span.kind != "random"] for row in result
    ] == [
        [("assign", 2, 17)],
        [],
        [("assign", 0, 32), ("hex", 8, 32)],
    ]


def test_markov_chains_distinguish_held_out_keys_from_identifiers(spark, chains):
    tokens = [*generate_labelled_tokens(1, 200), ("1234567890123456789", False)]
    rows = [(i, f"é ({token})") for i, (token, _) in enumerate(tokens)]
    result = find_secrets(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), chains
    ).collect()
    is_correct = [
        row.spans == ([("random", 3, 3 + len(token))] if is_random else [])
        for row, (token, is_random) in zip(result, tokens)
    ]
    assert sum(is_correct) >= 0.99 * len(tokens) and is_correct[-1]


def test_log_likelihood_ratios_and_random_spans_match_reference(spark, chains):
    alphabet = string.ascii_letters + string.digits + "+/_-"
    samples = generate_labelled_tokens(0, 1000)
    counts = Counter(
        (is_random, *pair) for token, is_random in samples for pair in pairwise(token)
    )

    def transition_prob(is_random, first, second):
        total = sum(counts[is_random, first, char] for char in alphabet)
        empirical_prob = (
            counts[is_random, first, second] / total if total else 1 / len(alphabet)
        )
        return 0.95 * empirical_prob + 0.05 / len(alphabet)

    pairs = [(first, second) for first in alphabet for second in alphabet]
    log_ratios = {
        p: math.log2(transition_prob(True, *p) / transition_prob(False, *p))
        for p in pairs
    }
    actual = {
        (first, second): chains[ord(first) * 128 + ord(second)]
        for first, second in pairs
    }
    assert actual == pytest.approx(log_ratios, abs=1e-4)

    def reference_random_spans(text):
        for match in re.finditer("([A-Za-z0-9+/_-]{16,})={0,2}", text):
            bits = sum(map(log_ratios.get, pairwise(match[1])))
            if re.search("[A-Za-z]", match[1]) and bits >= len(match[1]) - 1:
                yield "random", *match.span()

    rng = random.Random(5)
    parts = [token[:12] for token, _ in generate_labelled_tokens(2, 50)] + [
        " ",
        "=",
        "😀",
        "/",
    ] * 10
    texts = ["".join(rng.choices(parts, k=30)) for _ in range(200)]
    result = find_secrets(
        spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA), chains, ()
    )
    assert [row.spans for row in result.collect()] == [
        list(reference_random_spans(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "samples", [[], [("abc", True), ("пароль", False), (None, False)]]
)
def test_training_rejects_samples_missing_a_class(spark, samples):
    with pytest.raises(ValueError, match="both random and ordinary"):
        train_markov_chains(spark.createDataFrame(samples, SAMPLE_SCHEMA))


@pytest.mark.parametrize("is_labelled", [True, False])
def test_detects_keys_in_corpus_without_ascii_prose(spark, tmp_path, is_labelled):
    keys = [token for token, is_random in generate_labelled_tokens(3, 100) if is_random]
    rows = enumerate([f"ключ {key} и всё" for key in keys] + EDGE_CASE_TEXTS)
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    samples = spark.createDataFrame(generate_labelled_tokens(0, 300), SAMPLE_SCHEMA)
    samples.write.parquet(f"{tmp_path}/samples")

    result = secret_spans(
        spark, str(tmp_path), f"{tmp_path}/samples" if is_labelled else None
    )
    assert 95 <= sum("random:5:" in row.spans for row in result.collect()) <= 100


def test_empty_input_returns_no_rows(spark, chains):
    assert_rows(find_secrets(spark.createDataFrame([], DOCUMENT_SCHEMA), chains), [])
