import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from almoner.llm import language
from almoner.llm.language import (
    identify_languages,
    language_predictions,
    train_language_model,
)
from tests.llm.corpus import generate_random_words, add_conflicting_columns
from tests.support import read_table

SCHEMA = "doc_id bigint, text string, lang string"
ALPHABETS = {"aa": "abcde", "bb": "cdefg", "ru": "абвгд"}


def generate_labelled_rows(seed, rows_per_language):
    rng = random.Random(seed)
    labels = list(ALPHABETS) * rows_per_language
    return [
        (n, " ".join(generate_random_words(rng, 4, ALPHABETS[lang])), lang)
        for n, lang in enumerate(labels)
    ]


def reference_kernel_matrix(left_texts, right_texts):
    def extract_ngrams(text):
        padded = f" {text} "
        return {padded[i : i + n] for n in range(1, 5) for i in range(len(padded))} - {
            " "
        }

    def cosine_similarity(left, right):
        return len(left & right) / (len(left) * len(right)) ** 0.5

    return np.array(
        [
            [
                cosine_similarity(extract_ngrams(a), extract_ngrams(b))
                for b in right_texts
            ]
            for a in left_texts
        ]
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    predictions = language_predictions(spark, sample_dir)
    assert [dtype for _, dtype in predictions.dtypes] == [
        "bigint",
        "boolean",
        "string",
        "double",
    ]
    rows = sorted(predictions.collect())
    labels = {row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")}
    assert [row.doc_id for row in rows] == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    test_rows = [
        row
        for row in rows
        if row.held_out and labels[row.doc_id] and row.lang_pred != "und"
    ]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in test_rows]) > 0.98

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .withColumn("lang", F.when(is_held_out, "xx").otherwise(F.col("lang")))
        .write.parquet(f"{tmp_path}/documents.parquet")
    )
    assert sorted(language_predictions(spark, str(tmp_path)).collect()) == rows


@pytest.mark.parametrize("max_weights", [language.MAX_WEIGHTS, 0])
def test_matches_exact_kernel_ridge_regression_when_all_rows_are_landmarks(
    spark, monkeypatch, max_weights
):
    monkeypatch.setattr(language, "MAX_WEIGHTS", max_weights)
    train_rows = generate_labelled_rows(0, 6)
    test_rows = generate_labelled_rows(1, 4)
    model = train_language_model(spark.createDataFrame(train_rows, SCHEMA), ridge=0.5)
    predictions = identify_languages(
        spark.createDataFrame(test_rows, SCHEMA), model
    ).collect()

    texts = [text for _, text, _ in train_rows]
    targets = [[lang == label for label in ALPHABETS] for _, _, lang in train_rows]
    dual_coef = np.linalg.solve(
        reference_kernel_matrix(texts, texts) + 0.5 * np.eye(len(texts)), targets
    )
    scores = (
        reference_kernel_matrix([text for _, text, _ in test_rows], texts) @ dual_coef
    )
    assert [row.lang_pred for row in predictions] == [
        list(ALPHABETS)[n] for n in scores.argmax(1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        scores.max(1).clip(0, 1), abs=1e-5
    )


def test_handles_edge_cases_and_rare_languages(spark):
    rows = generate_labelled_rows(2, 100) + [(1, "abc", "aa")] * 300
    rows += [
        (None, "αβγ δεζ", "el"),
        (2, None, "xx"),
        (3, "123", "xx"),
        (4, "abc", None),
    ]
    train_df = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "count", "rank"
    )
    model = train_language_model(
        train_df, documents_per_language=40, landmarks_per_language=8
    )
    assert model.languages == ["aa", "bb", "el", "ru"]

    texts = [None, "", "12 ?", "αβγ δεζ", "- " * 200_000 + rows[2][1], "日本語"]
    documents = add_conflicting_columns(
        spark.createDataFrame(zip(texts), "text string"), "score"
    )
    predictions = identify_languages(documents, model).collect()
    assert [row.lang_pred for row in predictions[:5]] == [
        "und",
        "und",
        "und",
        "el",
        "ru",
    ]
    assert [row.score for row in predictions[:3]] == [0, 0, 0] and predictions[
        5
    ].score < 0.1


def test_text_with_only_unseen_ngrams_scores_zero_at_any_length(spark):
    model = train_language_model(
        spark.createDataFrame(generate_labelled_rows(3, 30), SCHEMA)
    )
    rng = random.Random(0)
    texts = [
        "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(n))
        for n in (200, 400_000)
    ]
    predictions = identify_languages(
        spark.createDataFrame(zip(texts), "text string"), model
    )
    assert predictions.select("lang_pred", "score").collect() == [("aa", 0)] * 2


def test_caps_landmark_count_and_length_and_breaks_ties_alphabetically(
    spark, monkeypatch
):
    monkeypatch.setattr(language, "MAX_WEIGHTS", 0)
    long_text = " ".join(generate_random_words(random.Random(1), 50_000, "αβγδεζηθ"))
    rows = generate_labelled_rows(4, 10) + [
        (100, long_text, "el"),
        (101, "xyz", "y2"),
        (102, "xyz", "y1"),
    ]
    model = train_language_model(
        spark.createDataFrame(rows, SCHEMA), max_landmarks=13, landmark_chars=50
    )
    assert (
        len(model.landmarks) == 4 * 2 + 2 and max(map(len, model.landmarks)) <= 4 * 52
    )

    documents = spark.createDataFrame([(long_text,), ("xyz",)], "text string")
    assert [
        row.lang_pred for row in identify_languages(documents, model).collect()
    ] == ["el", "y1"]


def test_empty_model_predicts_undetermined(spark):
    model = train_language_model(spark.createDataFrame([], SCHEMA))
    documents = spark.createDataFrame([("text",)], "text string")
    assert identify_languages(documents, model).collect() == [("text", "und", 0)]
    assert identify_languages(documents.limit(0), model).collect() == []
