import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from almoner.llm import divergence, sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_random_words,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql

SCHEMA = "lang string, source string, text string"


def reference_divergence_audit(documents, top_terms):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in documents:
        tokens = re.findall("[A-Za-z\x80-\U0010ffff]+", text or "")
        terms = [term.encode().lower().decode() for term in tokens]
        term_counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3
        ]

        def compute_smoothed_shares(counts):
            total = sum(counts[term] + 1 for term in vocabulary)
            return {
                term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary
            }

        overall_shares = compute_smoothed_shares(
            sum(counts_by_source.values(), Counter())
        )
        for source, counts in counts_by_source.items():
            shares = compute_smoothed_shares(counts)
            pair_divergences = {
                other_source: sum(
                    (shares[term] - q) ** 2 // q
                    for term, q in compute_smoothed_shares(other_counts).items()
                )
                for other_source, other_counts in counts_by_source.items()
                if other_source != source
            }
            overrepresented = {
                t: q for t, q in overall_shares.items() if counts[t] and shares[t] > q
            }
            terms = {
                term: (shares[term] - q) ** 2 // q
                for term, q in overrepresented.items()
            }
            for part, values, limit in (
                ("pair", pair_divergences, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    values, key=lambda item: (-values[item], item.encode())
                )[:limit]
                for rank, item in enumerate(ranked, 1):
                    yield lang, source, part, item, values[item], rank


def test_source_divergence_matches_sql(spark, sample_dir):
    audit = divergence.source_divergence(spark, sample_dir)
    assert audit.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_matches_sql(audit, sql.SOURCE_DIVERGENCE, sample_dir)


def test_edge_cases_and_ties_match_reference(spark, as_if_large):
    rng = random.Random(0)
    words = [*generate_random_words(rng, 300), "Éa", "éa", "\uffff", "😀", "A1b"]
    sources = ["hot"] * 5 + ["a", "b", "\uffff", "😀", "", None]
    documents = [
        (
            rng.choice(["x", "y", None]),
            rng.choice(sources),
            " ".join(rng.choices(words, k=12)),
        )
        for _ in range(400)
    ]
    documents += [("x", "odd", text) for text in EDGE_CASE_TEXTS * 3] + [
        ("x", "wordless", "1 2")
    ]
    documents += [
        ("x", "long", " ".join(words[:3] * 100_000)),
        ("alone", "a", "one"),
    ] * 3
    documents += [("no terms", "a", None), ("no terms", "b", "once"), *documents[:20]]

    df = add_conflicting_columns(
        spark.createDataFrame(documents, SCHEMA), "term", "count", "item"
    )
    audit = divergence.compute_source_divergence(df, top_terms=5)
    assert sorted(audit.collect()) == sorted(reference_divergence_audit(documents, 5))


@pytest.mark.parametrize("documents", [[], [("x", "a", None)]])
def test_returns_no_rows_without_source_pairs_or_terms(spark, documents):
    assert (
        divergence.compute_source_divergence(
            spark.createDataFrame(documents, SCHEMA)
        ).collect()
        == []
    )


def test_smoothed_share_is_exact_for_large_counts(spark):
    count, total = 7 * 10**17, 9 * 10**18
    share = (
        spark.range(1)
        .select(divergence.smoothed_share(F.lit(count), F.lit(total)))
        .first()[0]
    )
    assert share == 1 + 10**9 * (count + 1) // total


def test_fp_tree_shares_prefixes_and_yields_each_ancestor_pair_once():
    paths = [[0, 1, 2], [0, 1, 3], [0, 1], [1, 2]]
    lengths = np.array(list(map(len, paths)))
    tree = divergence.build_fp_tree(
        np.concatenate(paths), lengths, np.array([1, 10, 100, 1000])
    )
    pairs = [
        (tree.items[ancestor], tree.items[node], tree.weights[node])
        for nodes, ancestors in divergence.iter_ancestor_pairs(tree)
        for node, ancestor in zip(nodes, ancestors)
    ]
    assert len(tree.items) == 6
    assert sorted(pairs) == [
        (0, 1, 111),
        (0, 2, 1),
        (0, 3, 10),
        (1, 2, 1),
        (1, 2, 1000),
        (1, 3, 10),
    ]
