import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from almoner.functions.skew import (
    deduplicate_wide_rows,
    fits_broadcast,
    split_by_bloom_filter,
    repartition_if_few_splits,
    with_neighbours,
)
from tests.support import assert_rows


@pytest.mark.parametrize(
    "sizes", [[], [1], [500], [1, 2, 300, 1, 1, 150, 40, 3], [3] * 60]
)
def test_lag_lead_and_totals_are_exact_across_slices(spark, as_if_large, sizes):
    rng = random.Random(3)
    expected = []
    for key, size in enumerate(sizes):
        values = [rng.choice([None, "a", "b"]) for _ in range(size)]
        weights = [rng.randrange(3) for _ in range(size)]
        for step, total in enumerate(accumulate(weights)):
            expected.append(
                {
                    "key": key,
                    "step": step,
                    "value": values[step],
                    "n": weights[step],
                    "previous": (step - 1, values[step - 1]) if step > 0 else None,
                    "following": (
                        (step + 1, values[step + 1]) if step + 1 < size else None
                    ),
                    "running_total": total,
                    "key_total": sum(weights),
                }
            )
    shuffled = rng.sample(expected, len(expected))
    df = spark.createDataFrame(shuffled, "key int, step int, value string, n int")
    assert_rows(with_neighbours(df, "key", ["step"], ["value"], F.col("n")), expected)


def test_hot_key_is_split_across_tasks(spark, as_if_large):
    df = spark.range(20_000).withColumn("key", F.lit("hot"))
    result_df = with_neighbours(df, "key", ["id"]).filter(F.col("previous").isNotNull())
    partition_sizes = result_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < 10_000


def test_explicit_slices_are_not_coalesced_into_one_task(spark):
    df = spark.range(20_000).withColumn("key", F.lit("hot"))
    result_df = with_neighbours(df, "key", ["id"], n_slices=64)
    in_order_df = result_df.filter(F.col("previous.id") == F.col("id") - 1)
    partition_sizes = [
        row["count"]
        for row in in_order_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 19_999 and max(partition_sizes) < 5000


def test_running_totals_are_stable_after_shuffle_output_loss(spark, as_if_large):
    df = spark.range(5000).withColumn("key", F.lit("hot"))
    totals_df = with_neighbours(df, "key", ["id"]).select("id", "running_total")
    expected = {i: i + 1 for i in range(5000)}
    assert dict(totals_df.collect()) == expected

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert dict(totals_df.collect()) == expected


def test_fits_broadcast_uses_measured_size(spark):
    assert fits_broadcast(spark.range(1000))
    assert fits_broadcast(spark.range(0))
    assert not fits_broadcast(
        spark.range(20).select(F.repeat(F.lit("x"), 1_000_000).alias("text"))
    )


def test_repartitions_only_scans_with_few_splits(spark):
    n_cores = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(100, numPartitions=n_cores)
    assert repartition_if_few_splits(partitioned_df) is partitioned_df
    assert (
        repartition_if_few_splits(
            spark.range(100, numPartitions=1)
        ).rdd.getNumPartitions()
        == n_cores
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, as_if_large
):
    df = spark.range(100_000).select(F.nullif("id", F.lit(1)).cast("int").alias("page"))
    keys_df = spark.range(0, 100_000, 10).toDF("page")
    candidates_df, unmatched_df = split_by_bloom_filter(df, keys_df, "page")
    candidate_keys = {row.page for row in candidates_df.collect()}
    assert (
        candidate_keys >= set(range(0, 100_000, 10))
        and len(candidate_keys) < 10_000 + 900
    )
    assert unmatched_df.count() == 100_000 - len(candidate_keys)


def test_deduplication_shuffles_only_duplicate_rows(spark):
    df = spark.range(0, 4040, 1, 4).select(F.pmod("id", 4000).alias("seq"))
    df = df.withColumn("read_by", F.spark_partition_id()).checkpoint()
    deduped = (
        deduplicate_wide_rows(df, "seq")
        .withColumn("kept_by", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.seq for row in deduped) == list(range(4000))
    assert sum(row.read_by == row.kept_by for row in deduped) >= 4000 - 50
