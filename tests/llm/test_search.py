import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from almoner.llm import search, sql
from almoner.llm.search import SortedLists, nearest_embeddings
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_matches_sql


def reference_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -neg_score


def test_job_matches_sql(spark, sample_dir):
    result = nearest_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_matches_sql(result, sql.NEAREST_EMBEDDINGS, sample_dir)


@pytest.mark.parametrize("walked_share", [0.25, 1])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(-2, 2), st.sampled_from([-3, 0, 1, 2**30 + 1])),
        min_size=1,
    ),
    st.integers(1, 4),
)
def test_early_termination_preserves_results_and_ties(walked_share, vectors, k):
    vectors = np.array(vectors * 4)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(search, "MAX_WALKED_SHARE", walked_share)
        result = SortedLists(np.arange(len(vectors)), vectors).top_k(
            np.arange(len(vectors)), vectors, k
        )
    expected = reference_top_k(
        dict(enumerate(vectors.tolist())), range(len(vectors)), k
    )
    assert result.T.tolist() == [
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    ]


def test_score_bound_prunes_most_low_dimensional_vectors():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).astype(np.int64)
    index = SortedLists(np.arange(len(vectors)), vectors)
    index.top_k(np.arange(10), vectors[:10], 5)
    assert index.n_scored < 0.25 * 10 * len(vectors)


def test_batching_sparse_queries_does_not_reduce_pruning():
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 100, (20_000, 64)).astype(np.int64)
    queries = np.zeros((64, 64), np.int64)
    for query in queries:
        query[rng.choice(64, 2, replace=False)] = rng.integers(50, 100, 2) * rng.choice(
            [-1, 1], 2
        )
    batched, unbatched = (
        SortedLists(np.arange(len(vectors)), vectors) for _ in range(2)
    )

    result = batched.top_k(-np.arange(1, 65), queries, 20)
    for query in queries:
        unbatched.top_k(np.array([-1]), query[None], 20)
    assert batched.n_scored == unbatched.n_scored < 0.1 * len(queries) * len(vectors)
    assert (result[2].reshape(64, 20) == -np.sort(-queries @ vectors.T)[:, :20]).all()


def test_large_norm_vectors_score_exactly_and_overflow_raises_only_in_top_k(spark):
    rows = [
        (0, [64.0, 0.0]),
        (1, [128.0]),
        (2, [2.56e9, 2e40]),
        (3, [2.0**56 + 16]),
        (4, [-1e30]),
    ]
    vectors = spark.createDataFrame(rows, "vec_id int, vector array<double>")
    queries = vectors.filter("vec_id = 0").withColumnRenamed("vec_id", "query_id")
    result = search.top_k_by_threshold(vectors, queries, 3).drop("query_id")
    assert sorted(result.collect()) == [
        (1, 3, 2**62 + 1024),
        (2, 2, 163_840_000_000),
        (3, 1, 8192),
    ]
    with pytest.raises(Exception, match="query 0 does not fit"):
        search.top_k_by_threshold(vectors, queries, 4).collect()


def test_edge_case_vectors_match_brute_force_across_blocks(
    spark, as_if_large, tmp_path, monkeypatch
):
    monkeypatch.setattr(search, "BLOCK_ROWS", 16)
    vectors = dict(
        enumerate(np.random.default_rng(1).integers(-3, 4, (150, 4)).tolist(), -10)
    )
    vectors |= dict.fromkeys(range(200, 260), [3, 3, 3, 3]) | {
        300: [],
        302: [0] * 4,
        304: [-2],
    }
    rows = [
        (vec_id, [(x + 0.5) / 64 for x in vector]) for vec_id, vector in vectors.items()
    ]
    vectors[306] = [64 * 10**9]
    rows.append((306, [1e9]))
    invalid_vectors = [
        None,
        [None, 1.0],
        [float("nan")],
        [float("inf")],
        [float("-inf")],
    ]
    rows += [*zip(range(400, 500, 2), invalid_vectors), (None, [1.0]), rows[0]]
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    embeddings = add_conflicting_columns(embeddings, "vector", "shard")
    embeddings.write.parquet(f"{tmp_path}/embeddings.parquet")

    result = nearest_embeddings(spark, str(tmp_path), query_stride=2)
    query_ids = [vec_id for vec_id in vectors if vec_id % 2 == 0]
    assert sorted(result.collect()) == list(reference_top_k(vectors, query_ids, 20))


def test_returns_all_candidates_when_fewer_than_k(spark):
    vectors = spark.createDataFrame(
        [(1, [2]), (2, [-3])], "vec_id int, vector array<int>"
    )
    queries = vectors.withColumnRenamed("vec_id", "query_id")
    result = search.top_k_by_threshold(vectors, queries, 5)
    assert sorted(result.collect()) == [(1, 1, 2, -6), (2, 1, 1, -6)]
    assert (
        search.top_k_by_threshold(vectors.limit(0), queries.limit(0), 5).collect() == []
    )
