import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from almoner.llm import ngram_blocks, quality
from almoner.llm.quality import score_perplexity, train_trigram_model
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_random_words,
    add_conflicting_columns,
)
from tests.support import read_table


def extract_trigrams(text):
    words = (text or "").lower().encode().split()
    padded = [None, None, *words, None] if words else []
    return list(zip(padded, padded[1:], padded[2:]))


def reference_kneser_ney(texts):
    """Return a function computing P(w | context) by textbook Kneser-Ney recursion on unhashed words."""
    counts = {
        3: Counter(trigram for text in texts for trigram in extract_trigrams(text))
    }
    for order in (2, 1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])
    counts_by_context = defaultdict(dict)
    discounts = {}
    for order, ngram_counts in counts.items():
        n = Counter(ngram_counts.values())
        for c in (1, 2, 3):
            is_estimable = all(n[frequency] for frequency in (1, 2, 3, 4))
            estimate = (
                is_estimable
                and c - (c + 1) * n[1] / (n[1] + 2 * n[2]) * n[c + 1] / n[c]
            )
            discounts[order, c] = estimate if estimate > 0 else c / 2
        for ngram, count in ngram_counts.items():
            counts_by_context[ngram[:-1]][ngram[-1]] = count

    def probability(ngram):
        if not ngram:
            return 1 / (len(counts[1]) + 1)
        word_counts = counts_by_context.get(ngram[:-1])
        lower_order_prob = probability(ngram[1:])
        if not word_counts:
            return lower_order_prob
        word_discounts = {
            word: discounts[len(ngram), min(count, 3)]
            for word, count in word_counts.items()
        }
        discounted_count = word_counts.get(ngram[-1], 0) - word_discounts.get(
            ngram[-1], 0
        )
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / sum(word_counts.values())

    return probability


def reference_perplexities(training_texts, texts):
    probability = reference_kneser_ney(training_texts)
    perplexities = {}
    for doc_id, text in enumerate(texts):
        if trigrams := Counter(extract_trigrams(text)):
            bits = -sum(
                count * math.log2(probability(trigram))
                for trigram, count in trigrams.items()
            )
            perplexities[doc_id] = 2 ** (bits / trigrams.total())
    return perplexities


@pytest.mark.parametrize("fanout", [128, 3], ids=["direct", "relayed"])
def test_sharded_perplexities_match_reference(spark, as_if_large, monkeypatch, fanout):
    monkeypatch.setattr(ngram_blocks, "FANOUT", fanout)
    monkeypatch.setattr(ngram_blocks, "RELAY_NGRAMS", 500)
    rng = random.Random(6)
    vocabulary = generate_random_words(rng, 300)
    weights = [1 / rank for rank in range(1, 301)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 60)))
        for _ in range(150)
    ]
    training_texts = texts[:100] + texts[:5] + EDGE_CASE_TEXTS[:4]
    texts += [*EDGE_CASE_TEXTS, "Buy NOW " * 20_000, texts[0].upper()]

    model = train_trigram_model(
        spark.createDataFrame(zip(training_texts), "text string"), min_shards=16
    )
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1])]
    documents = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "shard", "counts"
    )
    scores = score_perplexity(documents, model, n_passes=2).collect()

    expected = reference_perplexities(training_texts, texts)
    assert len(scores) == len(expected)
    assert dict(scores) == pytest.approx(expected, rel=1e-6)

    packed_blocks = model.counts.filter(
        model.counts["kind"] == ngram_blocks.TRIGRAMS
    ).collect()
    blocks = [ngram_blocks.unpack_block(row.asDict()) for row in packed_blocks]
    n_bigrams = sum(
        len(ngram_blocks.find_run_starts(block.ngrams[:2])) for block in blocks
    )
    assert n_bigrams == len(
        {trigram[1:] for text in training_texts for trigram in extract_trigrams(text)}
    )
    assert max(model.layout.spreads.values()) > 4


def test_shard_layout_is_exact_without_tasks_emitting_full_vocabulary(
    spark, monkeypatch
):
    # Synthetic texts. "uneven" is frequent overall, but rare in every text except the first two.
    texts = [
        " ".join(
            ["the"] * 100
            + ["uneven"] * (60 if doc_id < 2 else 2)
            + [f"w{i}" for i in range(400)]
        )
        for doc_id in range(16)
    ]
    texts_df = spark.createDataFrame(
        zip([*texts, None, ""]), "text string"
    ).repartition(16)
    map_in_arrow = type(texts_df).mapInArrow
    outputs = []

    def spy_map_in_arrow(df, *args):
        outputs.append(map_in_arrow(df, *args))
        return outputs[-1]

    monkeypatch.setattr(type(texts_df), "mapInArrow", spy_map_in_arrow)
    layout = quality.plan_shard_layout(texts_df, min_shards=16)

    counts = Counter(w for text in texts for _, _, w in extract_trigrams(text))
    shards_per_word = {
        w.decode(): 64 * counts[w] // (counts.total() + 1) + 1
        for w in (b"the", b"uneven")
    }
    assert (
        layout == quality.ShardLayout(16, shards_per_word)
        and shards_per_word["uneven"] == 2
    )
    assert sum(df.count() for df in outputs) < 100


@pytest.mark.parametrize("n_shards", [1, 64, 6400, 64_000, 10**7])
def test_blocks_per_task_are_bounded_for_any_shard_count(n_shards):
    words = pa.array(generate_random_words(random.Random(0), 1000))
    ngrams = np.random.default_rng(0).integers(0, 1000, (3, 50_000))
    block = ngram_blocks.Block(words, ngrams, ngrams[:1])
    (partitioned_batch,) = quality.ShardLayout(n_shards, {}).deal(
        block, ngram_blocks.REQUESTS
    )
    assert partitioned_batch.num_rows <= ngram_blocks.FANOUT
    assert len(ngram_blocks.compute_range_sizes(n_shards)) <= 1 + math.log(
        n_shards, ngram_blocks.FANOUT
    )


@pytest.mark.parametrize("n_words", [1, 50, 2**22, 2**31 - 1])
def test_ngram_sort_is_stable_for_any_vocabulary_size(n_words):
    ngrams = np.random.default_rng(0).choice([0, n_words // 2, n_words - 1], (3, 5000))
    assert (
        ngram_blocks.argsort_ngrams(ngrams.astype(np.int32)) == np.lexsort(ngrams[::-1])
    ).all()


def test_hash_collisions_do_not_merge_word_counts(spark):
    # Synthetic words whose XXH3 hashes collide modulo 2**21 - 1: word1300 and word2670 (both
    # in the training set), and word3009 and word3753 (only word3009 is in the training set).
    training_texts = ["a word1300 b", "c word1300 b", "d word2670 e", "a word3009 e"]
    texts = [
        "a word3753 e",
        "a unseen e",
        "a word3009 e",
        "a word1300 b",
        "a word2670 b",
    ]

    model = train_trigram_model(
        spark.createDataFrame(zip(training_texts), "text string")
    )
    documents = spark.createDataFrame(enumerate(texts), DOCUMENT_SCHEMA)
    scores = dict(score_perplexity(documents, model, n_passes=1).collect())

    assert scores[0] == scores[1] > scores[2]
    assert scores[3] < scores[4]
    assert scores == pytest.approx(
        reference_perplexities(training_texts, texts), rel=1e-6
    )


def test_job_keeps_high_quality_and_drops_low_quality_documents(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row
        for row in quality.perplexity_quality(spark, sample_dir).collect()
    }
    assert sorted(rows_by_id) == sorted(
        row["doc_id"] for row in read_table(sample_dir, "documents")
    )
    kept_flags = defaultdict(list)
    for label in read_table(sample_dir, "labels"):
        if rows_by_id[label["doc_id"]].perplexity:
            kept_flags[label["quality"]].append(rows_by_id[label["doc_id"]].kept)
    assert sum(kept_flags[1]) > 0.98 * len(kept_flags[1]) and sum(
        kept_flags[0]
    ) < 0.5 * len(kept_flags[0])


def test_perplexity_threshold_excludes_training_scores(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = generate_random_words(rng, 200)
    texts = [" ".join(rng.choices(vocabulary, k=50)) for _ in range(200)]
    rows = [(i, text, "aa") for i, text in enumerate(texts)] + [(None, texts[0], "aa")]
    labels = [(i, 1, 0) for i in [0, *range(192)]] + [
        (190, 0, 0),
        (191, 1, 1),
        (None, 1, 0),
    ]
    documents = spark.createDataFrame(rows, ["doc_id", "text", "lang"])
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame(labels, ["doc_id", "quality", "toxic"])
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    result = quality.perplexity_quality(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in result if row.role != "other") == list(
        range(190)
    )
    assert [(row.perplexity, row.kept) for row in result if row.doc_id is None] == [
        (None, False)
    ]
    # All texts share one distribution, so the few outside the trusted set must not all be dropped.
    assert sum(row.kept for row in result if row.role == "other") >= 7
    max_train_perplexity = max(
        row.perplexity for row in result if row.role == "trained"
    )
    assert max_train_perplexity < min(
        row.perplexity for row in result if row.role == "held_out"
    )
    assert max_train_perplexity < result[0].max_perplexity


def test_held_out_scores_replace_training_scores_in_quantile(spark):
    rows = [("aa", 2.0, "trained")] * 6 + [
        ("aa", 8.0, "held_out"),
        ("aa", 16.0, "held_out"),
    ]
    rows += [("aa", 32.0, "other"), ("aa", 64.0, "other"), ("bb", 2.0, "trained")]
    df = spark.createDataFrame(rows, ["lang", "perplexity", "role"])
    result = quality.keep_best_by_language(
        df.withColumn("doc_id", df.role), 0.8, df.role
    )
    thresholds = {row.lang: row.max_perplexity for row in result.collect()}
    assert (
        thresholds == {"aa": 16, "bb": None} and result.filter("NOT kept").count() == 2
    )


def test_quantile_is_computed_per_language(spark):
    scores = [(i, "aa", 2.0**i) for i in range(1, 5)] + [
        (i, None, 2.0**i) for i in range(5, 9)
    ]
    scores += [
        (9, "bb", 4.0),
        (9, "bb", 4.0),
        (10, "bb", 4.0),
        (11, "aa", None),
        (12, "cc", None),
    ]
    df = spark.createDataFrame(scores, "doc_id bigint, lang string, perplexity double")
    result = quality.keep_best_by_language(
        add_conflicting_columns(df, "step"), 0.5
    ).collect()
    assert sorted(row.doc_id for row in result if row.kept) == [1, 2, 5, 6, 9, 9, 10]
    thresholds = {row.lang: row.max_perplexity for row in result}
    assert len(result) == len(scores) and thresholds == {
        "aa": 4,
        None: 64,
        "bb": 4,
        "cc": None,
    }


def test_empty_training_set_yields_uniform_model(spark):
    empty_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    model = train_trigram_model(empty_df)
    documents = spark.createDataFrame([(1, "any words")], DOCUMENT_SCHEMA)
    assert score_perplexity(documents, model, n_passes=1).collect() == [(1, 1.0)]
    assert score_perplexity(empty_df, model, n_passes=1).collect() == []
