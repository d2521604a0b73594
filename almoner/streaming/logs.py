"""Per-key streaming state, hash-partitioned so each batch reads only the partitions it needs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.functions.skew import split_by_bloom_filter
from almoner.sources.tables import PARTITION, list_partition_folders, read_partitions

# Number of batches between log compactions, which bounds the file count per partition.
COMPACT_EVERY = 100


@dataclass(frozen=True)
class KeyedLog:
    """A Parquet dataset of log entries, hash-partitioned by ``key``.

    Batches append to the log, and each entry is tagged with its ``batch``. ``reduce`` collapses
    entries to those still needed. A retried batch may append duplicates, so ``reduce`` must return
    the same rows with or without them. The log alternates between two directories so that an
    interrupted compaction leaves its input intact.
    """

    folder: str
    schema: str
    key: str
    reduce: Callable[[DataFrame], DataFrame]
    n_partitions: int

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: str,
        reduce: Callable[[DataFrame], DataFrame],
        n_partitions: int,
    ) -> "KeyedLog":
        """Open the log in ``folder``. An existing log keeps its partition count."""
        n_partitions = int(
            next(iter(list_partition_folders(spark, folder)), n_partitions)
        )
        folder = f"{folder}/n_partitions={n_partitions}"
        schema = f"{schema}, batch bigint"
        return cls(folder, schema, key, reduce, n_partitions)

    def entries_of(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Return the entries logged before ``batch_id`` for ``keys``, which must be checkpointed.

        Only the partitions for those keys are listed and read. A Bloom filter drops other entries
        without shuffling them, so the result may include a few false positives.
        """
        partition_ids = (
            key_partitions(keys, self.key, self.n_partitions) if batch_id else []
        )
        entries = self._read(keys.sparkSession, self._dataset(batch_id), partition_ids)
        if partition_ids:
            entries, _ = split_by_bloom_filter(entries, keys.select(self.key), self.key)
        return entries.filter(F.col("batch") < batch_id)

    def all_entries(self, spark: SparkSession) -> DataFrame:
        """Return the reduced entries of all batches. The older directory adds no extra rows."""
        first, second = (
            self._read(spark, self._dataset(n)) for n in (0, COMPACT_EVERY)
        )
        return self.reduce(first.union(second))

    def append(self, entries: DataFrame, batch_id: int) -> None:
        """Append a batch's entries. Even empty batches must call this so that compaction runs."""
        batch_entries = entries.withColumn("batch", F.lit(batch_id))
        self._write(batch_entries, self._dataset(batch_id), "append")
        if (batch_id + 1) % COMPACT_EVERY == 0:
            compacted = self.reduce(
                self._read(entries.sparkSession, self._dataset(batch_id))
            )
            self._write(compacted, self._dataset(batch_id + 1), "overwrite")

    def _dataset(self, batch_id: int) -> str:
        return f"{self.folder}/turn_{batch_id // COMPACT_EVERY % 2}"

    def _read(
        self, spark: SparkSession, dataset: str, numbers: list[int] | None = None
    ) -> DataFrame:
        schema = f"{self.schema}, {PARTITION} int"
        return read_partitions(spark, dataset, schema, numbers).drop(PARTITION)

    def _write(self, entries: DataFrame, dataset: str, mode: str) -> None:
        entries = entries.to(StructType.fromDDL(self.schema))
        write_hash_partitioned(entries, dataset, self.key, self.n_partitions, mode)


def write_hash_partitioned(
    rows: DataFrame, dataset: str, key: str, n_partitions: int, mode: str
) -> None:
    """Write ``rows`` hash-partitioned by ``key``. Skewed keys are split across multiple tasks."""
    partitioned = rows.withColumn(
        PARTITION, _hash_partition_id(key, n_partitions)
    ).hint("rebalance", PARTITION)
    partitioned.write.option("partitionOverwriteMode", "static").parquet(
        dataset, mode, PARTITION
    )


def key_partitions(keys: DataFrame, key: str, n_partitions: int) -> list[int]:
    """Return the partition IDs that `write_hash_partitioned` assigns to ``keys``."""
    return [
        n
        for (n,) in keys.select(_hash_partition_id(key, n_partitions))
        .distinct()
        .collect()
    ]


def latest_by(key: str, order_col: str) -> Callable[[DataFrame], DataFrame]:
    """Return a reducer that keeps the entry with the highest ``order_col`` for each ``key``."""

    def get_latest_entries(entries: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*entries.columns), F.struct(order_col, "batch"))
        return entries.groupBy(key).agg(latest.alias("latest")).select("latest.*")

    return get_latest_entries


def _hash_partition_id(key: str, n_partitions: int) -> Column:
    return F.pmod(F.hash(key), n_partitions)
