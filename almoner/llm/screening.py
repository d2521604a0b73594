"""Detect benchmark questions and answers that have leaked into a corpus, using Aho-Corasick.

Each word is encoded as one symbol. The automaton indexes anchors instead of full windows: half-window
substrings, spaced so that every window of an item contains one. When an anchor matches, the few
candidate windows around it are looked up in a sorted array. This is exact and uses a fifth of the
memory. The automaton is built on the driver from a bounded number of windows, and each text is
scanned once within its partition, without a shuffle.
"""

import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from almoner.functions.skew import (
    fits_broadcast,
    split_by_bloom_filter,
    repartition_if_few_splits,
)
from almoner.workspace import ensure_checkpoint_dir

# A word is a run of ASCII letters, digits and non-ASCII characters. The translation table applies the
# same rule to UTF-8 bytes: it lowercases A-Z and maps every separator to a space.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
NORMALIZATION_TABLE = bytes(
    n if n > 127 or chr(n).isalnum() else ord(" ") for n in range(256)
).lower()

# Each word is encoded as one symbol. Words outside the benchmark vocabulary all map to this one.
UNKNOWN_WORD_SYMBOL = "\x01"

SCAN_SCHEMA = (
    "n_words bigint, "
    "passages array<struct<first_word: int, end_word: int, start: int, end: int, item_id: string>>"
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap of each row of ``documents`` with ``benchmark``, both in ``data_dir``.

    ``n_hit`` of a document's ``n_words`` are covered by ten-word windows from ``n_items`` items.
    ``items_sha256`` is the digest of those items' ids, sorted as strings and joined by commas.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")

    item_ids = F.sort_array(F.array_distinct(F.array_compact("passages.item_id")))
    return find_benchmark_passages(
        repartition_if_few_splits(documents), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size(item_ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window_words: int = 10,
    max_windows: int = 2_000_000,
) -> DataFrame:
    """Add or replace the ``n_words``, ``passages`` and ``n_hit`` columns of ``documents``.

    A window is ``window_words`` consecutive words from one of an item's ``item_columns``, such as its
    question or answer, or the whole value if it is shorter. Matching ignores case and punctuation.
    Windows of the same item that overlap or are adjacent in ``text`` are merged into a passage, which
    holds the ``item_id``, the word range, and the ``start`` and exclusive ``end`` offsets in code
    points of the original text. ``n_hit`` counts the words covered by any passage.

    Each automaton holds up to ``max_windows`` windows, at about 100 bytes each. Larger benchmarks
    need additional scans, which checkpoint only their hits and produce the same result.

    Rows are scanned independently, regardless of id or length, and empty input returns no rows. Null
    text in either table has no words. Duplicate items count once, items with a null id are matched
    like any other, and an empty benchmark matches nothing.
    """
    sc = documents.sparkSession.sparkContext
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*item_columns)).alias("text")
    )
    automata = build_automata(items.toLocalIterator(), window_words, max_windows)
    first_automaton_bc = sc.broadcast(next(automata))
    hit_dfs = []
    prior_passages = None
    for automaton in automata:
        ensure_checkpoint_dir(documents.sparkSession)
        automaton_bc = sc.broadcast(automaton)
        passage = F.explode(scan_text(F.col("text"), automaton_bc)["passages"])
        hits = documents.select(
            F.sha2("text", 256).alias("digest"), passage.alias("passage")
        )
        hit_dfs.append(hits.distinct().checkpoint())
        automaton_bc.unpersist()
    if hit_dfs:
        documents = join_passage_hits(documents, reduce(DataFrame.unionByName, hit_dfs))
        prior_passages = F.col("passages")

    scanned = documents.withColumn(
        "passages", scan_text(F.col("text"), first_automaton_bc, prior_passages)
    ).withColumns(
        {"n_words": F.col("passages.n_words"), "passages": F.col("passages.passages")}
    )

    def accumulate_coverage(acc: Column, passage: Column) -> Column:
        max_end = F.greatest(acc["reach"], passage["end_word"])
        n_new = max_end - F.greatest(acc["reach"], passage["first_word"])
        return F.struct((acc["n_hit"] + n_new).alias("n_hit"), max_end.alias("reach"))

    initial = F.struct(F.lit(0).cast("bigint").alias("n_hit"), F.lit(0).alias("reach"))
    return scanned.withColumn(
        "n_hit", F.aggregate("passages", initial, accumulate_coverage)["n_hit"]
    )


def join_passage_hits(documents: DataFrame, hits: DataFrame) -> DataFrame:
    """Set ``passages`` by joining ``hits`` on the text digest.

    Rows ruled out by the Bloom filter bypass the join and are not shuffled.
    """
    hits_by_digest = (
        hits.groupBy("digest")
        .agg(F.collect_list("passage").alias("known"))
        .checkpoint()
    )
    keyed = documents.select(
        F.struct("*").alias("row"), F.sha2("text", 256).alias("digest")
    )
    candidates, unmatched = split_by_bloom_filter(keyed, hits_by_digest, "digest")
    passages = F.coalesce("known", F.array())
    return (
        candidates.join(
            (
                F.broadcast(hits_by_digest)
                if fits_broadcast(hits_by_digest)
                else hits_by_digest
            ),
            "digest",
            "left",
        )
        .unionByName(unmatched, allowMissingColumns=True)
        .select(F.col("row").withField("passages", passages).alias("row"))
        .select("row.*")
    )


def split_normalized_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMALIZATION_TABLE).split()


def build_automata(
    items: Iterable[tuple[str | None, str | None]], window_words: int, max_windows: int
) -> Iterator[tuple]:
    """Yield one or more `compile_windows` results that together cover all the items' windows.

    Encoding each word as one code point makes the automaton several times smaller, restricts matches
    to whole words, and makes each match position a word index.
    """
    first_symbol = ord(UNKNOWN_WORD_SYMBOL) + 1
    max_symbols = sys.maxunicode - first_symbol - window_words
    symbols, segments, n_windows = {}, [], 0
    for item_id, text in items:
        words, offset = split_normalized_words(text), 0
        while (
            n_remaining := max(len(words) - window_words + 1, min(len(words), 1))
            - offset
        ):
            n_to_add = min(
                n_remaining, max_windows - n_windows, max_symbols - len(symbols)
            )
            if n_to_add <= 0:
                yield compile_windows(symbols, segments, window_words)
                symbols, segments, n_windows = {}, [], 0
                continue
            encoded = "".join(
                symbols.setdefault(word, chr(first_symbol + len(symbols)))
                for word in words[offset : offset + n_to_add + window_words - 1]
            )
            segments.append((item_id, encoded))
            offset, n_windows = offset + n_to_add, n_windows + n_to_add
    yield compile_windows(symbols, segments, window_words)


def anchor_spacing(window_words: int) -> tuple[int, int]:
    """Return the anchor length and the stride between anchors, both in words."""
    anchor_words = (window_words + 1) // 2
    return anchor_words, window_words - anchor_words + 1


def compile_windows(
    symbols: dict[bytes, str], segments: list[tuple[str | None, str]], window_words: int
) -> tuple:
    """Return the symbol table, the anchor automaton, the sorted windows and each window's item id.

    An item shorter than a window is used whole as both its anchor and its window.
    """
    anchor_words, stride = anchor_spacing(window_words)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    windows, item_indices, index_by_id = (
        [np.empty((0, window_words), np.uint32)],
        [],
        {},
    )
    for item_id, encoded in segments:
        if len(encoded) < window_words:
            automaton.add_word(encoded)
        else:
            for start in range(0, len(encoded) - anchor_words + 1, stride):
                automaton.add_word(encoded[start : start + anchor_words])
        code_points = np.array([encoded], f"U{max(len(encoded), window_words)}").view(
            np.uint32
        )
        windows.append(sliding_window_view(code_points, window_words))
        item_indices.append(index_by_id.setdefault(item_id, len(index_by_id)))
    automaton.make_automaton()

    item_indices = np.repeat(
        np.array(item_indices, np.int32), [len(chunk) for chunk in windows[1:]]
    )
    windows = (
        np.ascontiguousarray(np.concatenate(windows)).view(f"U{window_words}").ravel()
    )
    order = np.lexsort((item_indices, windows))
    windows, item_indices, is_distinct = (
        windows[order],
        item_indices[order],
        np.ones(len(order), bool),
    )
    is_distinct[1:] = (windows[1:] != windows[:-1]) | (
        item_indices[1:] != item_indices[:-1]
    )
    item_ids = np.array(list(index_by_id), object)[item_indices[is_distinct]]
    return symbols, automaton if segments else None, windows[is_distinct], item_ids


def find_matching_windows(
    words: list[bytes], compiled: tuple
) -> Iterator[tuple[int, int, Sequence]]:
    """Yield the start index, exclusive end index and item ids of each window found in ``words``."""
    symbols, automaton, windows, item_ids = compiled
    window_words = windows.itemsize // 4
    anchor_words, stride = anchor_spacing(window_words)
    encoded = "".join(map(symbols.get, words, repeat(UNKNOWN_WORD_SYMBOL)))
    spans = set()
    for last, length in automaton.iter(encoded) if symbols else ():
        start = last + 1 - length
        spans.add((start, last + 1))
        if length == anchor_words:
            window_starts = range(
                max(start - stride + 1, 0), min(start, len(words) - window_words) + 1
            )
            spans.update((first, first + window_words) for first in window_starts)
    if spans:
        candidates = np.array(
            [encoded[first:end] for first, end in spans], windows.dtype
        )
        lows, highs = (
            windows.searchsorted(candidates, side).tolist()
            for side in ("left", "right")
        )
        for (first, end), low, high in zip(spans, lows, highs):
            if low < high:
                yield first, end, item_ids[low:high]


def scan_text(
    text: Column, automaton_bc: Broadcast, prior_passages: Column | None = None
) -> Column:
    """Return a struct of ``n_words`` and the matched ``passages``, merged with ``prior_passages``."""
    schema = StructType.fromDDL(SCAN_SCHEMA)

    def scan_row(
        text: str | None, prior_passages: list[dict]
    ) -> tuple[int, list[tuple]]:
        words = split_normalized_words(text)
        hits = [
            (p["first_word"], p["end_word"], [p["item_id"]]) for p in prior_passages
        ]
        hits += find_matching_windows(words, automaton_bc.value)
        if not hits:
            return len(words), []

        passages, latest_by_item = [], {}
        for first, end, item_ids in sorted(hits, key=lambda hit: hit[0]):
            for item_id in item_ids:
                passage = latest_by_item.get(item_id)
                if passage and first <= passage[1]:
                    passage[1] = max(passage[1], end)
                else:
                    latest_by_item[item_id] = [first, end, item_id]
                    passages.append(latest_by_item[item_id])
        passages.sort(key=lambda passage: (passage[0], passage[1], passage[2] or ""))
        word_spans = [word.span() for word in WORD.finditer(text)]
        return len(words), [
            (first, end, word_spans[first][0], word_spans[end - 1][1], item_id)
            for first, end, item_id in passages
        ]

    @F.arrow_udf(schema)
    def scan(texts: pa.Array, prior_passages: pa.Array) -> pa.Array:
        results = [
            scan_row(text.as_py(), prior)
            for text, prior in zip(texts, prior_passages.to_pylist())
        ]
        return pa.array(results, to_arrow_type(schema))

    if prior_passages is None:
        prior_passages = F.array().cast(schema["passages"].dataType)
    # Mark the UDF nondeterministic so Spark does not duplicate it into a filter on its result.
    return scan.asNondeterministic()(text, prior_passages)
