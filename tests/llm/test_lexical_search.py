import math
import random
import re
from collections import Counter

import pytest

from almoner.llm import lexical_search, sql
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_words,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql


def extract_terms(text):
    return [
        term.encode().lower()
        for term in re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")
    ]


def reference_ranking(documents, queries, k):
    doc_tfs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in documents
        if doc_id is not None
    ]
    n_documents = sum(bool(tfs) for _, tfs in doc_tfs)
    n_terms = sum(tfs.total() for _, tfs in doc_tfs)
    doc_freqs = Counter(term for _, tfs in doc_tfs for term in tfs)
    query_terms = {}
    for item_id, text in set(queries):
        query_terms.setdefault(item_id, []).extend(extract_terms(text))

    def bm25_score(tfs, terms):
        length_norm = 75 + 25 * tfs.total() * n_documents // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tfs[term] // (1000 * tfs[term] + 12 * length_norm))
            for term in terms
        )

    for item_id, terms in query_terms.items():
        top_k = sorted((-bm25_score(tfs, terms), doc_id) for doc_id, tfs in doc_tfs)[:k]
        yield from (
            (item_id, i + 1, doc_id, -neg_score)
            for i, (neg_score, doc_id) in enumerate(top_k)
            if neg_score
        )


def search(spark, documents, queries, k):
    documents_df = add_conflicting_columns(
        spark.createDataFrame(documents, DOCUMENT_SCHEMA), "terms", "score"
    )
    queries_df = spark.createDataFrame(queries, "item_id string, text string")
    queries_df = add_conflicting_columns(queries_df, "term", "count")
    return lexical_search.search_index(
        lexical_search.build_index(documents_df), queries_df, k
    ).collect()


def test_job_matches_sql(spark, sample_dir):
    ranked = lexical_search.ranked_documents(spark, sample_dir)
    assert [dtype for _, dtype in ranked.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_matches_sql(ranked, sql.RANKED_DOCUMENTS, sample_dir)


@pytest.mark.parametrize("k, block_bytes", [(1, 2**20), (7, 900)])
def test_edge_cases_and_ties_match_brute_force(
    spark, as_if_large, monkeypatch, k, block_bytes
):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(k)
    words = generate_random_words(rng, 25)
    texts = [
        " ".join(rng.choices(words, range(1, 26), k=rng.randint(1, 6)))
        for _ in range(600)
    ]
    texts += [*EDGE_CASE_TEXTS, "ONE-one_ÉÉN", " ".join(words * 20_000), *["one"] * 30]
    rng.shuffle(texts)
    documents = [
        *enumerate(texts, -50),
        (None, "one one"),
        (3, "one two"),
        (3, "one two"),
    ]
    queries = [
        (str(i), " ".join(rng.choices(words, k=rng.randint(1, 9)))) for i in range(30)
    ]
    queries += [
        *((f"odd {i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        queries[0],
        ("1", "one"),
    ]
    queries += [(None, "One, one!"), ("long", " ".join(words * 50))]
    assert Counter(map(tuple, search(spark, documents, queries, k))) == Counter(
        reference_ranking(documents, queries, k)
    )


@pytest.mark.parametrize(
    "documents, queries", [([], [("a", "one")]), ([(1, "one")], [])]
)
def test_empty_input_returns_no_rows(spark, documents, queries):
    assert search(spark, documents, queries, 3) == []


def test_top_k_on_reopened_index_terminates_early(spark, tmp_path):
    texts = ["red fox " * 9] * 3 + ["red dog cat", "fox dog cat"] * 2000
    documents = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA).coalesce(
        1
    )
    lexical_search.build_index(documents, f"{tmp_path}/index")
    index = lexical_search.open_index(spark, f"{tmp_path}/index")
    (shard,) = index.shards.toArrow().to_batches()

    terms = shard["terms"].flatten()[:2]
    impact_lists = lexical_search.ImpactLists(
        shard, terms, index.n_documents, index.n_terms
    )
    doc_ids, _ = impact_lists.top_k(
        impact_lists.list_nos, impact_lists.list_nos * 0 + 1, 3
    )
    assert terms.to_pylist() == ["red", "fox"] and list(doc_ids) == [0, 1, 2]
    assert impact_lists.n_read < 100 and len(impact_lists.docs) > 4000
