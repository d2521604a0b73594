"""Change the number or capacities of a corpus's shards with minimal data movement.

    measure the files -> minimum-cost flow -> split files at transfer boundaries -> manifest

A shard is a list of Parquet files recorded in a manifest. The flow determines how many bytes each
old shard retains and how many it transfers to each new shard. These amounts map to consecutive byte
ranges over the shard's files, so each transfer is one contiguous block of rows. A file entirely
within a block is just reassigned in the manifest. Only files that span a block boundary are
rewritten, by the tasks that read them: text is never shuffled, and the original files are never
modified or deleted.

The driver holds one entry per file, as it does for any scan.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.workspace import new_work_dir

# A row's size is the UTF-8 length of its text plus this many bytes for its id.
ROW_OVERHEAD = 8

# Cumulative sizes are computed in chunks of this many rows, so that no task sorts a whole file.
STRETCH_ROWS = 1024

# Broadcast file or block lists up to this length (about 200 MB). Longer lists use a regular join.
MAX_BROADCAST_ENTRIES = 1_000_000

MANIFEST_SCHEMA = "shard int, path string, n_rows bigint, n_bytes bigint"


class ShardFile(NamedTuple):
    shard: int
    path: str
    n_rows: int
    n_bytes: int


class Transfer(NamedTuple):
    source: int
    target: int
    n_bytes: int


@dataclass(frozen=True)
class ShardedCorpus:
    """A corpus's row ``schema`` and the ``files`` of all its shards, in row order."""

    schema: StructType
    files: list[ShardFile]


def shard_assignments(
    spark: SparkSession,
    data_dir: str,
    n_shards: int = 24,
    output_dir: str | None = None,
) -> DataFrame:
    """Reshard ``documents`` into shards of near-equal byte size and return each row's assignment.

    ``law`` names the balancing criterion, and ``text_crc32`` is computed by reading the new shards
    back. Duplicate texts are assigned like any other rows, so a large group of duplicates cannot
    skew a shard. ``grown_shard`` is null because a row's assignment after adding a shard depends on
    sizes rather than on its id.
    """
    corpus = measure_corpus(spark, f"{data_dir}/documents.parquet", n_shards)
    resharded = reshard(
        spark, corpus, [1] * n_shards, output_dir or new_work_dir(spark, "shards")
    )

    text = F.coalesce("text", F.lit(""))
    return read_shards(spark, resharded).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + ROW_OVERHEAD).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def measure_corpus(spark: SparkSession, path: str, n_shards: int) -> ShardedCorpus:
    """Measure a plain Parquet dataset's files and assign them round-robin to ``n_shards``."""
    dataset = spark.read.parquet(path, recursiveFileLookup=True)
    file_stats = (
        with_row_metadata(dataset)
        .groupBy("path")
        .agg(F.count("*"), F.sum("size"))
        .collect()
    )
    files = [
        ShardFile(i % n_shards, *stats) for i, stats in enumerate(sorted(file_stats))
    ]
    return ShardedCorpus(dataset.schema, sorted(files))


def load_corpus(spark: SparkSession, output_dir: str) -> ShardedCorpus:
    """Load the corpus that `reshard` wrote to ``output_dir``."""
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{output_dir}/manifest")
    files = sorted(ShardFile(*row) for row in manifest.collect())
    return ShardedCorpus(spark.read.parquet(f"{output_dir}/schema").schema, files)


def read_shards(spark: SparkSession, corpus: ShardedCorpus) -> DataFrame:
    """Read all rows, adding ``shard`` and ``slot``, a contiguous 0-based index within the shard.

    Existing columns with those names are overwritten.
    """
    n_rows, file_offsets = defaultdict(int), []
    for file in corpus.files:
        file_offsets.append((file.path, file.shard, n_rows[file.shard]))
        n_rows[file.shard] += file.n_rows
    manifest = spark.createDataFrame(
        file_offsets, "path string, shard int, first_slot bigint"
    )
    if len(file_offsets) <= MAX_BROADCAST_ENTRIES:
        manifest = F.broadcast(manifest)

    df = read_files_with_row_metadata(
        spark, corpus.schema, [file.path for file in corpus.files]
    )
    slot = F.col("first_slot") + F.col("row_index")
    assigned_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    )
    return df.join(manifest, "path").select(assigned_row.alias("row")).select("row.*")


def reshard(
    spark: SparkSession,
    corpus: ShardedCorpus,
    capacities: Sequence[float],
    output_dir: str,
) -> ShardedCorpus:
    """Rebalance the corpus into shards sized by the relative ``capacities`` and write a manifest.

    Rewritten rows and the manifest go to ``output_dir``, which must not already contain a corpus.
    The manifest is written last, so an interrupted run leaves only the old corpus valid. A row that
    spans a split point goes to the side containing its midpoint, so a shard deviates from its
    target size by at most half a row per split.

    Rows are identified by their position in a file. All rows and columns are preserved, including
    nulls and duplicates, and a null text counts as zero bytes. If there are fewer rows than shards,
    some shards stay empty.
    """
    shard_sizes = defaultdict(int)
    for file in corpus.files:
        shard_sizes[file.shard] += file.n_bytes
    targets = defaultdict(list)
    end_offsets = defaultdict(list)
    for source, target, n_bytes in plan_transfers(shard_sizes, capacities):
        targets[source].append(target)
        end_offsets[source].append(
            n_bytes + (end_offsets[source][-1] if end_offsets[source] else 0)
        )

    files, cuts, offsets = [], [], defaultdict(int)
    for file in corpus.files:
        start = offsets[file.shard]
        offsets[file.shard] += file.n_bytes
        first = bisect_right(end_offsets[file.shard], start)
        last = bisect_left(end_offsets[file.shard], start + file.n_bytes)
        if first == last:
            files.append(file._replace(shard=targets[file.shard][first]))
        else:
            split_offsets = [end - start for end in end_offsets[file.shard][first:last]]
            cuts.append(
                (file.path, split_offsets, targets[file.shard][first : last + 1])
            )
    if cuts:
        files += rewrite_files(spark, corpus.schema, cuts, f"{output_dir}/blocks")

    spark.createDataFrame([], corpus.schema).limit(0).write.parquet(
        f"{output_dir}/schema"
    )
    spark.createDataFrame(files, MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )
    return ShardedCorpus(corpus.schema, sorted(files))


def rewrite_files(
    spark: SparkSession,
    schema: StructType,
    cuts: Sequence[tuple[str, list[int], list[int]]],
    blocks_dir: str,
) -> list[ShardFile]:
    """Split files into blocks. Each entry of ``cuts`` is (path, byte offsets, target shards)."""
    df = read_files_with_row_metadata(spark, schema, [path for path, _, _ in cuts])
    split_plan = spark.createDataFrame(
        cuts, "path string, ends array<bigint>, targets array<int>"
    )

    # Convert byte offsets to row indices using only the row sizes, so no text is shuffled.
    row_sizes = df.select(
        "path",
        F.floor(F.col("row_index") / STRETCH_ROWS).alias("stretch"),
        "row_index",
        "size",
    )
    file_window = Window.partitionBy("path").orderBy("stretch")
    chunk_offsets = (
        row_sizes.groupBy("path", "stretch")
        .agg((F.sum(F.sum("size")).over(file_window) - F.sum("size")).alias("offset"))
        .join(split_plan, "path")
    )
    chunk_window = Window.partitionBy("path", "stretch").orderBy("row_index")
    midpoint = F.col("offset") + F.sum("size").over(chunk_window) - F.col("size") / 2
    block_idx = F.array_size(F.filter("ends", lambda end: end <= F.col("middle")))
    row_ranges = (
        row_sizes.join(chunk_offsets, ["path", "stretch"])
        .withColumn("middle", midpoint)
        .withColumn("target", F.get("targets", block_idx))
        .groupBy("path", "target")
        .agg(F.min("row_index"), F.max("row_index"))
        .collect()
    )
    blocks = spark.createDataFrame(
        row_ranges, "path string, target int, first bigint, last bigint"
    )
    if len(row_ranges) <= MAX_BROADCAST_ENTRIES:
        blocks = F.broadcast(blocks)

    # Choose a partition column name that does not collide with an existing column.
    partition_col = "shard"
    while partition_col in [name.lower() for name in schema.names]:
        partition_col += "_no"
    (
        df.join(blocks, "path")
        .filter(F.col("row_index").between(F.col("first"), F.col("last")))
        .select("row.*", F.col("target").alias(partition_col))
        .write.parquet(blocks_dir, partitionBy=partition_col)
    )
    written = with_row_metadata(spark.read.parquet(blocks_dir)).withColumn(
        "shard", F.col("row")[partition_col]
    )
    file_stats = written.groupBy("shard", "path").agg(F.count("*"), F.sum("size"))
    return [ShardFile(*file) for file in file_stats.collect()]


def read_files_with_row_metadata(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read files and apply `with_row_metadata`. Paths are percent-encoded literals, not globs."""
    escaped_paths = [
        re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(path)) for path in paths
    ]
    return with_row_metadata(
        spark.read.schema(schema).parquet(*escaped_paths, recursiveFileLookup=True)
    )


def with_row_metadata(scan: DataFrame) -> DataFrame:
    """Wrap each scanned row in a ``row`` struct and add its ``path``, ``row_index`` and ``size``."""
    metadata = scan.metadataColumn("_metadata")
    n_text_bytes = F.coalesce(F.octet_length("text").cast("bigint"), F.lit(0))
    return scan.select(
        metadata["file_path"].alias("path"),
        metadata["row_index"].alias("row_index"),
        (n_text_bytes + ROW_OVERHEAD).alias("size"),
        F.struct("*").alias("row"),
    )


def plan_transfers(
    shard_sizes: Mapping[int, int], capacities: Sequence[float]
) -> list[Transfer]:
    """Distribute the bytes of the old shards across new shards in proportion to ``capacities``.

    A byte costs 0 if it keeps its shard number and 1 if it moves. All moves are routed through one
    hub node, so the network is linear rather than quadratic in the number of shards. Retained bytes
    are represented as self-transfers and listed first.
    """
    if not capacities or min(capacities) < 0 or sum(capacities) == 0:
        raise ValueError("Capacities must not be negative, and one must be positive.")
    total_bytes = sum(shard_sizes.values())
    bounds = list(accumulate(map(Fraction, capacities), initial=0))
    quotas = [
        high - low
        for low, high in pairwise(total_bytes * bound // bounds[-1] for bound in bounds)
    ]

    arcs = {}
    for shard, size in sorted(shard_sizes.items()):
        arcs["source", ("old", shard)] = (size, 0)
        arcs[("old", shard), "hub"] = (size, 1)
    for shard, quota in enumerate(quotas):
        arcs[("old", shard), ("new", shard)] = (shard_sizes.get(shard, 0), 0)
        arcs["hub", ("new", shard)] = (quota, 0)
        arcs[("new", shard), "sink"] = (quota, 0)
    flow = min_cost_flow(arcs, "source", "sink")

    transfers, deficits = [], deque()
    for shard in range(len(quotas)):
        transfers.append(Transfer(shard, shard, flow[("old", shard), ("new", shard)]))
        deficits.append((shard, flow["hub", ("new", shard)]))
    for source in sorted(shard_sizes):
        surplus = flow[("old", source), "hub"]
        while surplus:
            target, deficit = deficits.popleft()
            transfers.append(Transfer(source, target, min(surplus, deficit)))
            if deficit > surplus:
                deficits.appendleft((target, deficit - surplus))
            surplus -= min(surplus, deficit)
    return [transfer for transfer in transfers if transfer.n_bytes]


def min_cost_flow(
    arcs: Mapping[tuple[Hashable, Hashable], tuple[int, int]],
    source: Hashable,
    sink: Hashable,
) -> dict[tuple[Hashable, Hashable], int]:
    """Compute the min-cost max flow over (capacity, cost) arcs using successive shortest paths.

    Costs must be non-negative, and antiparallel arcs are not allowed. Each iteration finds the
    lowest-cost augmenting paths with the fewest arcs and saturates all of them.
    """
    residual, cost = defaultdict(dict), {}
    for (tail, head), (capacity, unit_cost) in arcs.items():
        residual[tail][head], residual[head][tail] = capacity, 0
        cost[tail, head], cost[head, tail] = unit_cost, -unit_cost

    def distance_via(tail: Hashable, head: Hashable) -> tuple[int, int]:
        return distance[tail][0] + cost[tail, head], distance[tail][1] + 1

    while True:
        distance, queue = {source: (0, 0)}, deque([source])
        while queue:
            tail = queue.popleft()
            for head, remaining in residual[tail].items():
                if remaining and (
                    head not in distance or distance_via(tail, head) < distance[head]
                ):
                    distance[head] = distance_via(tail, head)
                    queue.append(head)
        if sink not in distance:
            return {(tail, head): residual[head][tail] for tail, head in arcs}

        admissible = {
            tail: [
                head
                for head in residual[tail]
                if distance.get(head) == distance_via(tail, head)
            ]
            for tail in distance
        }
        path = [source]
        while path:
            tail = path[-1]
            if tail == sink:
                bottleneck = min(residual[start][end] for start, end in pairwise(path))
                for start, end in pairwise(path):
                    residual[start][end] -= bottleneck
                    residual[end][start] += bottleneck
                path = [source]
            elif not admissible[tail]:
                path.pop()
            elif residual[tail][head := admissible[tail][-1]] and (
                head == sink or admissible[head]
            ):
                path.append(head)
            else:
                admissible[tail].pop()
