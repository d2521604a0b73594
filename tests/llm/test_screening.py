import random

import pytest
from pyspark.sql import functions as F

from almoner.llm import screening, sql
from almoner.llm.screening import find_benchmark_passages
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_matches_sql, get_executed_plan

# The questions and answers are synthetic test data.
ITEM_SCHEMA = "item_id bigint, question string, answer string"
ITEMS = [
    (10, "Which river runs through the old town?", "The Blaué"),
    (10, "Which river runs through the old town?", "The Blaué"),
    (9, "It runs through the old mill", None),
    (None, "...", "nameless"),
]


def test_contamination_job_matches_sql(spark, sample_dir):
    result = screening.benchmark_contamination(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == ["bigint"] * 4 + [
        "string",
        "boolean",
    ]
    assert_matches_sql(result, sql.BENCHMARK_CONTAMINATION, sample_dir)


@pytest.mark.parametrize("max_windows", [1000, 4])
def test_passage_offsets_refer_to_original_text(spark, max_windows):
    leaked_text = (
        "😀 So: WHICH river -- runs\nthrough the old mill? the  Blaué! Not the BLAUÉ."
    )
    texts = [
        leaked_text,
        "word " * 200_000 + "Nameless",
        "sandwhich river runs through",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, "nameless nameless"), (0, leaked_text)]
    documents = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "passages", "x"
    )
    benchmark = spark.createDataFrame(ITEMS, ITEM_SCHEMA)

    result = find_benchmark_passages(
        documents, benchmark, ["question", "answer"], 4, max_windows
    )
    assert result.columns == [*documents.columns, "n_words", "n_hit"]
    actual = [
        (
            row.n_words,
            row.n_hit,
            [(p.item_id, row.text[p.start : p.end]) for p in row.passages],
        )
        for row in result.orderBy("doc_id").collect()
    ]
    expected_passages = [
        ("10", "WHICH river -- runs\nthrough the old"),
        ("9", "runs\nthrough the old mill"),
        ("10", "the  Blaué"),
    ]
    assert actual == [
        (2, 2, [(None, "nameless nameless")]),
        *[(14, 9, expected_passages)] * 2,
        (200_001, 1, [(None, "Nameless")]),
        *[(n_words, 0, []) for n_words in (4, 0, 0, 0, 1, 2, 3, 1)],
    ]


def test_filtering_on_hits_evaluates_udf_once_without_shuffle(spark):
    documents = spark.createDataFrame([(1, "some text")], DOCUMENT_SCHEMA)
    result = find_benchmark_passages(
        documents, spark.createDataFrame([], ITEM_SCHEMA), ["answer"]
    )
    clean_df = result.filter(result["n_hit"] == 0)
    assert get_executed_plan(clean_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(clean_df)
    assert clean_df.collect() == [(1, "some text", [], 2, 0)]


@pytest.mark.parametrize(
    "window_words, max_windows", [(1, 999), (5, 999), (10, 999), (6, 70)]
)
def test_random_texts_match_brute_force(spark, as_if_large, window_words, max_windows):
    rng = random.Random(window_words)
    items = [(i % 17, rng.choices("abc", k=rng.randint(3, 25))) for i in range(20)]
    word_lists = [rng.choices("abcd", k=rng.randint(0, 40)) for _ in range(100)]
    word_lists += [
        rng.choices("abd", k=i % 3) + item[i % 4 :]
        for i, (_, item) in enumerate(items * 2)
    ]

    def reference_hits(words):
        hits = {
            (str(item_id), doc_start + offset)
            for item_id, item in items
            for width in [min(window_words, len(item))]
            for item_start in range(len(item) - width + 1)
            for doc_start in range(len(words))
            if words[doc_start : doc_start + width]
            == item[item_start : item_start + width]
            for offset in range(width)
        }
        return hits, len({position for _, position in hits})

    documents = spark.createDataFrame(
        enumerate(map(" ".join, word_lists)), DOCUMENT_SCHEMA
    )
    benchmark = [(item_id, ", ".join(words).upper()) for item_id, words in items]
    benchmark = spark.createDataFrame(benchmark, ["item_id", "text"])
    result = find_benchmark_passages(
        documents, benchmark, ["text"], window_words, max_windows
    )
    actual = [
        (
            {
                (p.item_id, i)
                for p in row.passages
                for i in range(p.first_word, p.end_word)
            },
            row.n_hit,
        )
        for row in result.orderBy("doc_id").collect()
    ]
    assert actual == list(map(reference_hits, word_lists))


def test_million_windows_require_single_scan(spark):
    word = F.format_string("w%d", F.pmod(F.xxhash64("id"), 50_000))
    grouped_by_item = spark.range(1_010_000).groupBy(
        F.floor(F.col("id") / 1010).alias("item_id")
    )
    benchmark = grouped_by_item.agg(
        F.array_join(F.collect_list(word), " ").alias("text")
    ).cache()
    leaked_text = " ".join(
        benchmark.filter("item_id = 999").first().text.split()[500:512]
    )
    documents = spark.createDataFrame(
        [(1, f"before {leaked_text} after")], DOCUMENT_SCHEMA
    )

    result = find_benchmark_passages(documents, benchmark)
    benchmark.unpersist()
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Union" not in get_executed_plan(result)
    assert result.select("n_hit", "passages.item_id").collect() == [(12, ["999"])]


def test_empty_input_returns_no_rows(spark):
    documents = spark.createDataFrame([], DOCUMENT_SCHEMA)
    benchmark = spark.createDataFrame(ITEMS, ITEM_SCHEMA)
    assert find_benchmark_passages(documents, benchmark, ["question"]).collect() == []
