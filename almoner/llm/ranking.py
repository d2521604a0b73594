"""Shared helpers for exact search: broadcast query blocks to shards and merge the top-k results."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.functions.skew import with_neighbours
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

# Fan-in of the intermediate top-k merge, which keeps any one task from receiving every task's rows.
TASKS_PER_MERGE = 256


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per ``keys`` group by ``order_by``, with a 1-based ``rank``.

    Spark already limits each group to ``k`` rows per task before the shuffle.
    """

    def take_top_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return df.withColumn("rank", rank).filter(F.col("rank") <= k)

    bucketed = df.withColumn(
        "bundle", F.floor(F.spark_partition_id() / TASKS_PER_MERGE)
    )
    return take_top_k(take_top_k(bucketed, *keys, "bundle"), *keys).drop("bundle")


def collect_in_blocks(
    df: DataFrame, key: str, row_size: Column, max_size: int
) -> Iterator[pa.Table]:
    """Collect ``df`` to the driver in one or more blocks, split in order of its unique ``key``.

    The total ``row_size`` of a block exceeds ``max_size`` by at most one row.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    total_size = df.agg(F.sum(row_size)).first()[0] or 0
    if total_size <= max_size:
        yield df.toArrow()
        return

    blocks_dir = new_work_dir(df.sparkSession, "blocks")
    with_totals = with_neighbours(
        df.withColumn("all", F.lit(0)), "all", [key], weight=row_size
    )
    block_col = F.floor((F.col("running_total") - row_size) / max_size).alias("block")
    with_totals.select(*df.columns, block_col).write.parquet(
        blocks_dir, partitionBy="block"
    )
    blocks = df.sparkSession.read.parquet(blocks_dir)
    for (block_id,) in sorted(blocks.select("block").distinct().collect()):
        yield blocks.filter(F.col("block") == block_id).drop("block").toArrow()


def search_shards(
    shards: DataFrame,
    query_blocks: Iterator[pa.Table],
    search_fn: Callable[[pa.RecordBatch, pa.Table], pa.RecordBatch],
    schema: StructType,
    k: int,
) -> DataFrame:
    """Broadcast each query block in turn and apply ``search_fn`` to every row of ``shards``.

    ``schema`` describes the search output: query id, match id and ``score``. Returns the top ``k``
    matches per query with their ``rank``, breaking ties by lowest match id. Shards are never
    shuffled, and each block's results are written to the shared work directory before the next
    block is broadcast.
    """
    spark, (query_id, match_id, score) = shards.sparkSession, schema.names
    matches_dir = new_work_dir(spark, "matches")
    for block in query_blocks:
        broadcast_block = spark.sparkContext.broadcast(block)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_idx in range(
                    batch.num_rows if broadcast_block.value.num_rows else 0
                ):
                    yield search_fn(batch.slice(row_idx, 1), broadcast_block.value)

        matches = shards.mapInArrow(search_partition, schema)
        top_k = top_k_per_group(
            matches, [query_id], [F.desc(score), F.asc(match_id)], k
        )
        top_k.select(query_id, "rank", match_id, score).write.parquet(
            matches_dir, mode="append"
        )
        broadcast_block.unpersist()
    return spark.read.parquet(matches_dir)
