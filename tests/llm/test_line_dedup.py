import random
import re
from os.path import commonprefix

import pytest

from almoner.llm import line_dedup
from almoner.llm.line_dedup import deduplicated_lines, deduplicate_lines
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import assert_rows, get_executed_plan, read_table


def are_one_edit_apart(left, right):
    shorter, longer = sorted([left, right], key=len)
    prefix_len = len(commonprefix([shorter, longer]))
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


def reference_line_dedup(documents, min_edited_chars=10):
    seen_by_length = {}
    for doc_id, text in sorted(documents):
        kept_lines, n_kept, n_removed = [], 0, 0
        for raw_line in (text or "").split("\n"):
            line = raw_line.strip(" \t\r")
            is_duplicate = line in seen_by_length.get(len(line), ()) or any(
                are_one_edit_apart(line, seen_line)
                for length in range(len(line) - 1, len(line) + 2)
                if line and max(length, len(line)) >= min_edited_chars
                for seen_line in seen_by_length.get(length, ())
            )
            if line:
                seen_by_length.setdefault(len(line), set()).add(line)
                n_kept = n_kept + (not is_duplicate)
                n_removed = n_removed + is_duplicate
            if not is_duplicate:
                kept_lines.append(raw_line)
        yield {
            "doc_id": doc_id,
            "text": text and "\n".join(kept_lines),
            "n_lines_kept": n_kept,
            "n_lines_removed": n_removed,
        }


def test_job_matches_brute_force_without_python_udfs(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")
    ]
    result = deduplicated_lines(spark, sample_dir)
    assert "Python" not in get_executed_plan(result)
    assert_rows(result, reference_line_dedup(documents))


def test_detects_single_edits_at_every_position(spark, as_if_large):
    rng = random.Random(2)
    lines = ["".join(rng.choices("ab", k=rng.randint(8, 12))) for _ in range(600)]
    for length in (9, 10, 11, 40, 41, 1024, 1025, 20_000):
        split_points = [
            length * i // n_parts for n_parts in (2, 3, 9) for i in range(1, n_parts)
        ]
        positions = {
            0,
            length - 1,
            length,
            *split_points,
            *(point - 1 for point in split_points),
        }
        for position in range(length + 1) if length < 50 else positions:
            for n_deleted, inserted in [
                (1, ""),
                (1, "😀"),
                (0, "é"),
                (2, ""),
                (2, "xy"),
            ]:
                line = "".join(rng.choices("abcdefghé", k=length))
                lines += [
                    line,
                    line[:position] + inserted + line[position + n_deleted :],
                ]
    lines += ["The footer of every page."] * 900 + [
        "  The footer of every page.\r",
        "",
        " ",
    ] * 9
    lines += [
        f"A long start that many lines have in common: {i * 37:04d}" for i in range(200)
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    documents = list(enumerate(texts + EDGE_CASE_TEXTS * 2, start=-5))

    result = deduplicate_lines(spark.createDataFrame(documents, DOCUMENT_SCHEMA))
    assert_rows(result, reference_line_dedup(documents))


def test_preserves_null_ids_duplicate_ids_and_extra_columns(spark):
    text = "the first line\n\nthe first lime\nthe first time\ncat\ncar"
    rows = [(1, text), (1, text), (2, "cat\nnew"), (None, "cat\ncat")]
    extra_columns = ["numbers", "kept_id", "line", "n_lines_kept"]
    documents = add_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), *extra_columns
    )

    result = deduplicate_lines(documents)
    assert result.columns == [*documents.columns, "n_lines_removed"]
    assert result.orderBy("doc_id").collect() == [
        (None, "cat\ncat", "true", "true", "true", 2, 0),
        *[(1, "the first line\n\ncat\ncar", "false", "false", "false", 3, 2)] * 2,
        (2, "new", "false", "false", "false", 1, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(spark.createDataFrame([], DOCUMENT_SCHEMA)).collect() == []


def test_line_counts_are_per_row_for_duplicate_ids(spark):
    rows = [(1, "one\ntwo\nthree"), (1, "one"), (1, None), (2, "two\nfour")]
    result = deduplicate_lines(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    counts = {
        row.text: (row.n_lines_kept, row.n_lines_removed) for row in result.collect()
    }
    assert counts == {
        "one\ntwo\nthree": (3, 0),
        "one": (1, 0),
        None: (0, 0),
        "four": (1, 1),
    }


def test_lower_min_edited_chars_enables_fuzzy_matching_of_short_lines(spark):
    rows = [(1, "a\ncat\nxyz"), (2, "b\ncut\ncats\nxyzzy")]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    assert (
        sorted(deduplicate_lines(documents).select("doc_id", "text").collect()) == rows
    )
    deduplicated = deduplicate_lines(documents, min_edited_chars=1).select(
        "doc_id", "text"
    )
    assert sorted(deduplicated.collect()) == [(1, "a\ncat\nxyz"), (2, "xyzzy")]


@pytest.mark.parametrize(
    "limit, join", [(2**20, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_join_strategy_depends_on_hash_table_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(line_dedup, "LINES_PER_HASH_TABLE", limit)
    documents = [
        (i, f"A shared heading\n{i}\nA shared footer {i % 3}") for i in range(40)
    ]
    result = deduplicate_lines(spark.createDataFrame(documents, DOCUMENT_SCHEMA))
    assert re.search(rf"{join} \[doc_id#\w+\], \[kept_id#", get_executed_plan(result))
    assert_rows(result, reference_line_dedup(documents))
