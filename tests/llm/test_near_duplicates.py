import random
import re
from itertools import combinations

import numpy as np
import pytest

from almoner.llm import near_duplicates, sql
from almoner.llm.near_duplicates import (
    SignatureScheme,
    find_near_duplicates,
    hash_shingles,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_words,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows


def reference_connected_components(texts, threshold_percent):
    shingle_sets = []
    for text in texts:
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        )
        starts = range(max(len(words) - 4, 1)) if words else []
        shingle_sets.append({tuple(words[start : start + 5]) for start in starts})
    labels = list(range(len(texts)))
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            min_label, max_label = sorted([labels[left_id], labels[right_id]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        {
            "doc_id": i,
            "n_shingles": len(shingle_sets[i]),
            "component_id": label,
            "kept": label == i,
        }
        for i, label in enumerate(labels)
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = generate_random_words(rng, 1, "xyz")[0]
    return words


def test_job_matches_sql(spark, sample_dir):
    components = near_duplicates.near_duplicate_components(spark, sample_dir)
    assert [dtype for _, dtype in components.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    assert_matches_sql(components, sql.NEAR_DUPLICATE_COMPONENTS, sample_dir)


def test_clusters_chains_and_edge_cases_match_brute_force(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(near_duplicates, "LINKS_PER_TASK", 150)
    rng = random.Random(1)
    base_doc = generate_random_words(rng, 120)
    long_doc = generate_random_words(rng, 30_000)
    # A cluster with pairs above and below the threshold, and a chain whose ends match only transitively.
    word_lists = [
        apply_random_edits(rng, base_doc, rng.randint(1, 3)) for _ in range(80)
    ]
    word_lists += [apply_random_edits(rng, words, 1) for words in word_lists[:40]]
    chain_words = generate_random_words(rng, 160)
    word_lists += [chain_words[start : start + 100] for start in range(0, 60, 5)]
    # Sharing 17 of 20 shingles meets the 85% Jaccard threshold exactly; 16 falls below it.
    for n_shared in (17, 16):
        words = generate_random_words(rng, 24)
        word_lists += [words, words[: n_shared + 4]]
    word_lists += [
        long_doc,
        long_doc[:-100],
        long_doc[:15_000],
        ["A", "b"],
        ["a", "B"],
        ["É"],
        ["é"],
    ]
    texts = (
        [" ".join(words) for words in word_lists]
        + EDGE_CASE_TEXTS * 2
        + ["a copy"] * 70
    )
    rng.shuffle(texts)

    duplicate_id = texts.index(" ".join(long_doc))
    rows = [*enumerate(texts), (0, texts[0]), (None, "a copy"), (duplicate_id, None)]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    documents = add_conflicting_columns(
        documents, "digest", "kept", "salt", "page", "words"
    )
    expected = reference_connected_components(texts, 85)
    expected += [
        expected[0],
        {"doc_id": None, "n_shingles": 1, "component_id": None, "kept": True},
    ]
    expected.append(
        {
            "doc_id": duplicate_id,
            "n_shingles": 0,
            "component_id": duplicate_id,
            "kept": True,
        }
    )
    assert_rows(find_near_duplicates(documents, 0.85), expected)


def generate_template_pages(rng, n_pages):
    """Generate pages that share a 100-word template but differ too much to be near-duplicates."""
    template = generate_random_words(rng, 100)
    return [
        template + generate_random_words(rng, rng.randint(12, 30))
        for _ in range(n_pages)
    ]


def test_sparse_clusters_match_brute_force(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 16)
    monkeypatch.setattr(near_duplicates, "MAX_OPEN_BLOCKS", 1)
    rng = random.Random(2)
    word_lists = generate_template_pages(rng, 200)
    word_lists += [
        apply_random_edits(rng, words, rng.randint(1, 3)) for words in word_lists[:60]
    ]
    # Pages that are almost entirely template text match only the shorter pages.
    word_lists += [
        words[:102] + generate_random_words(rng, 2) for words in word_lists[:3]
    ]
    base_doc = generate_random_words(rng, 120)
    word_lists += [
        apply_random_edits(rng, base_doc, rng.randint(1, 3)) for _ in range(80)
    ]
    texts = [" ".join(words) for words in word_lists] + EDGE_CASE_TEXTS
    rng.shuffle(texts)

    documents = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    assert_rows(
        find_near_duplicates(documents, 0.85), reference_connected_components(texts, 85)
    )


def test_rare_shingle_buckets_ignore_templates_and_include_pairs_at_threshold(spark):
    rng = random.Random(3)
    word_lists = generate_template_pages(rng, 50)
    words = generate_random_words(rng, 24)
    word_lists += [word_lists[7] + ["more"], words, words[:21]]
    shingle_sets = [
        hash_shingles(" ".join(word_list), 5).view(np.int64).tolist()
        for word_list in word_lists
    ]
    shingles_df = spark.createDataFrame(
        list(enumerate(shingle_sets)), "doc_id bigint, values array<bigint>"
    )

    bucket_members = near_duplicates.build_rare_shingle_buckets(
        shingles_df, 0.85, n_tasks=2
    )
    actual = sorted(map(tuple, bucket_members.select("group", "doc_id").collect()))
    assert actual == [(7, 7), (7, 50), (51, 51), (51, 52)]


def test_drop_near_duplicates_handles_duplicate_and_null_ids(spark, as_if_large):
    kept_rows = [(1, "first text"), (2, "first text"), (2, "second text"), (4, None)]
    kept_rows += [(None, "first text")] * 2
    rows = kept_rows + [(1, "first text")] * 3 + [(3, "second text")] * 2
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    expected = [dict(zip(documents.columns, row)) for row in kept_rows]
    assert_rows(near_duplicates.drop_near_duplicates(documents), expected)


@pytest.mark.parametrize("chunk_errors", [0, 1, 2])
def test_signatures_within_max_distance_share_bucket_key(chunk_errors):
    scheme = SignatureScheme.for_threshold(0.8, chunk_errors)
    signature = scheme.sign([hash_shingles("some text to sign", 2)])[0]

    def compare_at_distance(distance):
        # Distributing the differences evenly across chunks is the worst case.
        perturbed = signature.copy()
        for i in range(distance):
            perturbed[i % scheme.n_chunks] ^= 1 << scheme.hash_bits * (
                i // scheme.n_chunks
            )
        shares_key = any(
            ((signature & mask) == (perturbed & mask)).any() for mask in scheme.masks
        )
        return shares_key, scheme.are_close([signature], [perturbed])[0, 0]

    assert compare_at_distance(scheme.max_distance) == (True, True)
    assert compare_at_distance(scheme.max_distance + 1) == (False, False)


def test_pairs_at_threshold_have_close_signatures():
    scheme = SignatureScheme.for_threshold(0.85)
    shingle_sets = list(
        np.random.default_rng(0).integers(0, 2**64, (5000, 20), np.uint64)
    )
    pairs = zip(
        scheme.sign(shingle_sets),
        scheme.sign([shingles[:17] for shingles in shingle_sets]),
    )
    assert all(scheme.are_close([left], [right])[0, 0] for left, right in pairs)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicates(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []
    )
