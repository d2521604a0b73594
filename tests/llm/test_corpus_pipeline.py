import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import generate_random_words, add_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def write_inputs(spark, data_dir, rows, benchmark_items):
    documents = add_conflicting_columns(
        spark.createDataFrame(rows, SCHEMA), "score", "doc", "n_hit"
    )
    documents.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.createDataFrame(benchmark_items, "item_id bigint, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return documents


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(7)
    prose = [" ".join(generate_random_words(rng, 150)) for _ in range(30)]
    question = " ".join(generate_random_words(rng, 12))
    texts = dict(enumerate(prose[:20]))
    texts |= {20: None, 21: "", 22: "123 456", 23: "これは日本語の文章です"}
    texts |= {24: prose[0], 25: f"{prose[1]}!\n{prose[25]}"}
    texts |= {
        26: f"{prose[2]} and two more words",
        27: f"{prose[27]} {question.upper()}",
    }
    rows = [
        (n, text, "aa" if n < 19 else None, None, len(text or ""))
        for n, text in texts.items()
    ]
    documents = write_inputs(spark, tmp_path, rows, [(1, question), (2, None)])

    original_conf = spark.conf.getAll
    tokens = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert spark.conf.getAll == original_conf

    clean_ids = set(range(20))
    extra_ids_by_stage = [{24, 25, 26, 27}, {25, 26, 27}, {25, 27}, {25}]
    for (name, _), extra_ids in zip(corpus_pipeline.STAGES, extra_ids_by_stage):
        stage_output = spark.read.parquet(f"{tmp_path}/out/{name}")
        output_rows = stage_output.collect()
        assert stage_output.dtypes == documents.dtypes
        assert sorted(row.doc_id for row in output_rows) == sorted(
            clean_ids | extra_ids
        )
        assert all(
            (row.lang, row.n_chars) == ("aa", len(row.text)) for row in output_rows
        )

    encoded = tokens.collect()
    assert {row.doc_id: row.text for row in encoded} == {
        n: prose[n] for n in clean_ids | {25}
    }
    assert all(row.n_tokens == len(row.token_ids) > 150 for row in encoded)


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("language_id", [20, 21, 22]),
        ("line_dedup", [20, 21, 22, 25]),
        ("near_dedup", [0, 25]),
        ("decontamination", [23]),
        ("tokenization", []),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(spark, tmp_path, name, dropped):
    rng = random.Random(8)
    prose = [" ".join(generate_random_words(rng, 150)) for _ in range(22)]
    question = " ".join(generate_random_words(rng, 10))
    long_contaminated_text = " ".join([*prose[21].split() * 700, question])
    rows = [(n, prose[n], "aa", "web", len(prose[n])) for n in [0, *range(20)]]
    edge_case_texts = [None, "", " \n\t", long_contaminated_text, prose[20], prose[20]]
    rows += [
        (n, text, None, None, None) for n, text in enumerate(edge_case_texts, start=20)
    ]
    rows += [(None, prose[1], "aa", None, None)] * 2
    documents = write_inputs(
        spark, tmp_path, rows, [(1, question), (None, None), (2, "?")]
    )
    conflicting_cols = [
        "lang_pred",
        "n_lines_kept",
        "numbers",
        "kept",
        "hash",
        "passages",
        "token_ids",
    ]
    documents = add_conflicting_columns(documents, *conflicting_cols)

    result = dict(corpus_pipeline.STAGES)[name](spark, documents, str(tmp_path))

    texts = {doc_id: text or "" for doc_id, text, *_ in rows}
    expected = Counter((doc_id, texts[doc_id]) for doc_id, *_ in rows)
    expected -= Counter((doc_id, texts[doc_id]) for doc_id in dropped)
    output_rows = result.collect()
    assert Counter((row.doc_id, row.text or "") for row in output_rows) == expected
    if name != "tokenization":
        assert result.dtypes == documents.dtypes
        assert {row[column] for row in output_rows for column in conflicting_cols} == {
            "true",
            "false",
        }


def test_drops_near_duplicates_after_line_dedup_removes_shared_lines(spark, tmp_path):
    rng = random.Random(9)
    originals = [
        [" ".join(generate_random_words(rng, 40)) for _ in range(8)] for _ in range(20)
    ]
    near_duplicates = [
        [f"{lines[0]} new words", f"new words {lines[1]}", *lines[2:]]
        for lines in originals
    ]
    rows = [
        (n, "\n".join(lines), "aa", None, None)
        for n, lines in enumerate(originals + near_duplicates)
    ]
    documents = write_inputs(spark, tmp_path, rows, [])

    line_deduped = corpus_pipeline.drop_repeated_lines(
        spark, documents, str(tmp_path)
    ).checkpoint()
    assert line_deduped.count() == 40
    modified_text = F.when(F.col("doc_id") == 39, "another text").otherwise(
        F.col("text")
    )
    result = corpus_pipeline.keep_one_of_each_group(
        spark,
        line_deduped.withColumn("text", modified_text).filter("doc_id > 0"),
        str(tmp_path),
    )
    assert sorted(row.doc_id for row in result.collect()) == [*range(1, 21), 39]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    write_inputs(spark, tmp_path, [(1, "text", None, None, None)], [])
    started_stages = []

    def make_stage(name):
        def run_stage(spark, docs, sf_dir):
            started_stages.append(name)
            should_fail = started_stages == ["a", "b"]
            suffix = (
                F.raise_error("stop made up for the test")
                if should_fail
                else F.lit(name)
            )
            return docs.withColumn("text", F.concat("text", suffix))

        return name, run_stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage(name) for name in "abc"])
    with pytest.raises(Exception, match="made up"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").first().text
        == "textabc"
    )
    assert started_stages == ["a", "b", "b", "c"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_inputs(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
