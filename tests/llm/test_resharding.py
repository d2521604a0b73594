import random
import zlib
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from almoner.llm import resharding
from almoner.llm.resharding import load_corpus, measure_corpus, read_shards, reshard
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, add_conflicting_columns
from tests.support import read_table


def size_of(text):
    return len((text or "").encode()) + 8


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_job_produces_24_balanced_shards(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_table(sample_dir, "documents")
    }
    result = resharding.shard_assignments(spark, sample_dir)
    assert (
        " ".join(dict(result.dtypes).values())
        == "bigint bigint bigint string int bigint int"
    )

    rows = result.collect()
    assert sorted(row[:4] for row in rows) == [
        (doc_id, size_of(text), zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    assert_contiguous_slots(rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(24)
    ]
    assert all(
        abs(size - sum(shard_sizes) / 24) <= max(row.size for row in rows)
        for size in shard_sizes
    )


def test_rewrites_only_files_spanning_shard_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(resharding, "STRETCH_ROWS", 7)
    source_dir = tmp_path / "old [1] 50%"
    source_dir.mkdir()
    texts = EDGE_CASE_TEXTS * 5 + ["the same row"] * 20
    table = pa.table(
        {"doc_id": [None, *[7] * 54], "text": texts, "path": texts, "Shard": texts}
    )
    for file_index in range(12):
        pq.write_table(table, source_dir / f"part {file_index:02d}.parquet")

    original = measure_corpus(spark, str(source_dir).replace("[1]", "?1?"), 2)
    resharded = reshard(spark, original, [2, 2, 1], str(tmp_path / "grown"))
    assert load_corpus(spark, str(tmp_path / "grown")) == resharded
    reused_files = [
        file for file in resharded.files if "old" in file.path.split("/")[-2]
    ]
    assert Counter(file.shard for file in reused_files) == {0: 4, 1: 4, 2: 2}

    rows = read_shards(spark, resharded).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        [*zip([None, *[7] * 54], texts, texts)] * 12
    )
    assert_contiguous_slots(rows)
    total_bytes = sum(size_of(row.text) for row in rows)
    for shard, fraction in enumerate([0.4, 0.4, 0.2]):
        shard_bytes = sum(size_of(row.text) for row in rows if row.shard == shard)
        assert abs(shard_bytes - fraction * total_bytes) <= max(map(size_of, texts))

    merged = reshard(spark, resharded, [1], str(tmp_path / "merged"))
    assert {file.path for file in merged.files} == {
        file.path for file in resharded.files
    }
    assert not (tmp_path / "merged" / "blocks").exists()


def test_handles_fewer_rows_than_shards_and_conflicting_columns(spark, tmp_path):
    for n_rows in (0, 1):
        documents = spark.createDataFrame([(1, "x" * 10**6)][:n_rows], DOCUMENT_SCHEMA)
        documents = add_conflicting_columns(documents, "slot", "shard")
        documents.write.parquet(f"{tmp_path}/{n_rows}/documents.parquet")
        assignments = resharding.shard_assignments(
            spark, f"{tmp_path}/{n_rows}"
        ).collect()
        assert [(row.doc_id, row.slot) for row in assignments] == [(1, 0)][:n_rows]


@given(
    st.dictionaries(st.integers(0, 8), st.integers(1, 10**14)),
    st.lists(st.integers(0, 5), min_size=1, max_size=8).filter(any),
)
def test_transfers_balance_by_capacity_and_move_only_surplus(sizes, capacities):
    sent = Counter()
    received = Counter()
    moved_bytes = 0
    for source, target, n_bytes in resharding.plan_transfers(sizes, capacities):
        sent[source] += n_bytes
        received[target] += n_bytes
        moved_bytes += n_bytes * (source != target)
    assert sent == Counter(sizes)
    for shard, capacity in enumerate(capacities):
        assert abs(received[shard] * sum(capacities) - sent.total() * capacity) < sum(
            capacities
        )
    assert moved_bytes == sum(
        max(size - received[shard], 0) for shard, size in sizes.items()
    )


def test_min_cost_flow_solves_assignment_problems():
    rng = random.Random(4)
    for _ in range(50):
        costs = {
            (worker, job): rng.randint(0, 9) for worker in "abcde" for job in range(5)
        }
        arcs = {arc: (1, cost) for arc, cost in costs.items()}
        arcs |= {("in", worker): (1, 0) for worker in "abcde"}
        arcs |= {(job, "out"): (1, 0) for job in range(5)}
        flow = resharding.min_cost_flow(arcs, "in", "out")
        min_cost = min(
            sum(map(costs.get, zip("abcde", jobs))) for jobs in permutations(range(5))
        )
        assert sum(flow[arc] for arc in costs) == 5
        assert sum(flow[arc] * cost for arc, cost in costs.items()) == min_cost
