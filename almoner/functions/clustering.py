"""k-means on the TF-IDF of sets of words, for a vocabulary of any size.

MLlib keeps every centre on the driver, with a number for each word. Beyond a small vocabulary it is
therefore asked only for the first centres, and the iterations keep them in a table of ``cluster``,
``word`` and ``value``. Both routes take the same steps, so they find the same clusters.

    texts by block -------------------+
                                      +-> nearest centre -> sums by cluster and word -> centres
    each block's words -> join centres+
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, CountVectorizerModel, Normalizer
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from almoner.workspace import (
    checkpoint_and_free_shuffles,
    ensure_checkpoint_dir,
    release_checkpoint,
)

MAX_ITERATIONS = 15

# The iterations end early once no centre moves further than this.
TOLERANCE = 1e-4

# A vocabulary of up to so many words is held on the driver. That changes the route, not the result.
DRIVER_WORDS = 2**14

# While the first centres are drawn, the words that none of them has share so many features.
N_SLOTS = 2**15

# A block of rows has about so many words, repeats included.
BLOCK_WORDS = 2**20


def cluster_by_tfidf(
    rows: DataFrame, key: str, k: int, seed: int, n_partitions: int
) -> DataFrame:
    """Add the number of its ``cluster``, from 0 to ``k`` - 1, to each of the ``rows``.

    Each row has one or more distinct ``words`` without spaces, and every word is a feature of its
    own. The clusters depend on the rows, the ``seed`` and ``n_partitions`` alone.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = checkpoint_and_free_shuffles(
        _repartition_deterministically(rows, key, n_partitions)
    )
    counts = (
        rows.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .checkpoint()
    )
    n_words, n_uses = counts.agg(F.count("*"), F.sum("count")).first()
    if not n_words:
        return rows.withColumn("cluster", F.lit(0))

    # The block solver fails if there are fewer distinct rows than clusters.
    k_means = partial(
        KMeans, k=k, seed=seed, tol=TOLERANCE, predictionCol="cluster", solver="row"
    )
    if n_words <= DRIVER_WORDS:
        stages = [
            CountVectorizerModel.from_vocabulary(
                sorted(_collect_words(counts)), "words", "counts"
            ),
            IDF(inputCol="counts", outputCol="weights"),
            Normalizer(inputCol="weights", outputCol="features"),
            k_means(maxIter=MAX_ITERATIONS),
        ]
        return (
            Pipeline(stages=stages)
            .fit(rows)
            .transform(rows)
            .select(*rows.columns, "cluster")
        )

    block = F.pmod(F.xxhash64(key), n_uses // BLOCK_WORDS + 1).alias("block")
    text = F.array_join("words", " ").alias("text")
    texts = rows.select(block, *rows.drop("words").columns, text).checkpoint()
    vocabulary = counts.withColumns(
        {
            "idf": F.log((texts.count() + 1) / (F.col("count") + 1)),
            "slot": F.pmod(F.xxhash64("word"), N_SLOTS),
        }
    )
    block_words = checkpoint_and_free_shuffles(
        rows.select(block.alias("block"), F.explode("words").alias("word"))
        .distinct()
        .join(vocabulary.drop("count").hint("merge"), "word")
    )
    release_checkpoint(rows)

    # The first centres are drawn by the distances to a few rows. Those are exact once each word of
    # these rows has its own feature, which holds when no centre reaches into a shared slot.
    own = _collect_words(counts.filter(F.col("count") * DRIVER_WORDS >= n_uses))
    while True:
        words = sorted(own)
        vectors = _build_feature_vectors(
            texts.select("block", key, "text"), block_words, key, words
        )
        vectors = checkpoint_and_free_shuffles(
            _repartition_deterministically(vectors, key, n_partitions)
        )
        first = np.array(k_means(maxIter=0).fit(vectors).clusterCenters())
        release_checkpoint(vectors)
        slots = np.flatnonzero(first[:, len(words) :].any(axis=0)).tolist()
        if not slots:
            break
        own |= _collect_words(vocabulary.filter(F.col("slot").isin(slots)))

    entries = [(int(c), words[w], float(first[c, w])) for c, w in zip(*first.nonzero())]
    centres = rows.sparkSession.createDataFrame(
        entries, "cluster int, word string, value double"
    )
    clustered = _run_kmeans_iterations(
        texts, block_words.drop("slot"), centres, (first**2).sum(axis=1)
    )
    return clustered.withColumn("words", F.split("text", " ")).select(
        *rows.columns, "cluster"
    )


def _repartition_deterministically(
    rows: DataFrame, key: str, n_partitions: int
) -> DataFrame:
    """k-means draws its first centres partition by partition.

    Laying the rows out by their content alone makes the grouping independent of files, row order
    and cluster size.
    """
    return rows.repartition(n_partitions, key).sortWithinPartitions(key)


def _collect_words(words: DataFrame) -> set[str]:
    return {word for (word,) in words.select("word").collect()}


def _build_feature_vectors(
    texts: DataFrame, block_words: DataFrame, key: str, own: list[str]
) -> DataFrame:
    """``key`` and the TF-IDF ``features``: one for each ``own`` word, and then the shared slots."""
    own_words = pa.array(own, pa.string())
    size = len(own) + N_SLOTS

    def entries(block: pa.Table, words: pa.Table) -> pa.Table:
        rows, places, weights = _compute_tfidf(block, words)
        features = pc.index_in(words["word"], own_words).fill_null(-1).to_numpy()
        features = np.where(
            features >= 0, features, len(own_words) + words["slot"].to_numpy()
        )
        cells, of_use = np.unique(rows * size + features[places], return_inverse=True)
        # Words that meet in a slot add up so that the vector keeps its length.
        values = np.sqrt(np.bincount(of_use, weights**2))
        starts = pa.array(
            cells.searchsorted(np.arange(len(block) + 1) * size), pa.int32()
        )
        lists = [
            pa.ListArray.from_arrays(starts, each) for each in (cells % size, values)
        ]
        return pa.table([block[key], *lists], [key, "indices", "values"])

    @F.udf(returnType=VectorUDT(), useArrow=False)
    def sparse(indices, values):
        return Vectors.sparse(size, indices, values)

    key_type = texts.schema[key].dataType.simpleString()
    return (
        texts.groupBy("block")
        .cogroup(block_words.groupBy("block"))
        .applyInArrow(
            entries, f"{key} {key_type}, indices array<bigint>, values array<double>"
        )
        .select(key, sparse("indices", "values").alias("features"))
    )


def _run_kmeans_iterations(
    texts: DataFrame, block_words: DataFrame, centres: DataFrame, squares: np.ndarray
) -> DataFrame:
    """Improve the ``centres``, whose squared lengths are ``squares``, and give each text its own.

    The driver gets three numbers for each cluster in an iteration. An empty cluster stays put.
    """

    def meeting_centres(blocks: DataFrame):
        words = block_words.join(centres.hint("merge"), "word", "left")
        words = words.fillna(0, ["cluster", "value"])
        return blocks.groupBy("block").cogroup(words.groupBy("block"))

    def add_up(block: pa.Table, words: pa.Table) -> pa.Table:
        """The sums of the weights by cluster and word, and the sizes under a null word."""
        rows, places, weights = _compute_tfidf(block, words)
        nearest = _find_nearest_clusters(rows, places, weights, words, squares)
        totals = np.bincount(nearest[rows] * len(words) + places, weights)
        cells = np.flatnonzero(totals)
        sizes = np.bincount(nearest)
        clusters = np.append(cells // len(words), np.arange(len(sizes))).astype(
            np.int32
        )
        spelled = words["word"].combine_chunks().take(cells % len(words))
        spelled = pa.concat_arrays([spelled, pa.nulls(len(sizes), spelled.type)])
        columns = [clusters, spelled, np.append(totals[cells], sizes)]
        return pa.table(columns, ["cluster", "word", "total"])

    def assign(block: pa.Table, words: pa.Table) -> pa.Table:
        nearest = _find_nearest_clusters(*_compute_tfidf(block, words), words, squares)
        return block.append_column("cluster", pa.array(nearest, pa.int32()))

    sums = None
    for _ in range(MAX_ITERATIONS):
        spent = sums
        sums = checkpoint_and_free_shuffles(
            meeting_centres(texts.select("block", "text"))
            .applyInArrow(add_up, "cluster int, word string, total double")
            .unionByName(centres, allowMissingColumns=True)
            .groupBy("cluster", "word")
            .agg(F.sum("total").alias("total"), F.sum("value").alias("before"))
            .fillna(0, ["total", "before"])
        )
        if spent is not None:
            release_checkpoint(spent)

        sizes = dict(
            sums.filter(F.col("word").isNull()).select("cluster", "total").collect()
        )
        size = F.get(
            F.lit([sizes.get(each, 0.0) for each in range(len(squares))]), "cluster"
        )
        value = F.coalesce(F.try_divide("total", size), "before")
        moved = sums.filter(F.col("word").isNotNull()).withColumn("value", value)
        centres = moved.filter(F.col("value") > 0).select("cluster", "word", "value")

        squares, shifts = np.zeros((2, len(squares)))
        measures = [
            F.sum(each * each) for each in (F.col("value"), value - F.col("before"))
        ]
        for cluster, square, shift in moved.groupBy("cluster").agg(*measures).collect():
            squares[cluster], shifts[cluster] = square, shift
        if shifts.max() <= TOLERANCE**2:
            break

    schema = StructType([*texts.schema]).add("cluster", "integer")
    return meeting_centres(texts).applyInArrow(assign, schema)


def _compute_tfidf(
    block: pa.Table, words: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word of each text: its row, its first place in ``words``, and its weight.

    The weights of a row have the length 1, unless all of them are 0.
    """
    split = pc.split_pattern(block["text"].combine_chunks(), " ")
    rows = pc.list_parent_indices(split).to_numpy()
    places = pc.index_in(split.flatten(), words["word"].combine_chunks()).to_numpy()
    weights = words["idf"].to_numpy()[places]
    lengths = np.sqrt(np.bincount(rows, weights**2))
    return rows, places, weights / np.where(lengths > 0, lengths, 1)[rows]


def _find_nearest_clusters(
    rows: np.ndarray,
    places: np.ndarray,
    weights: np.ndarray,
    words: pa.Table,
    squares: np.ndarray,
) -> np.ndarray:
    """The nearest cluster of each row. ``words`` has a row for each centre that has the word."""
    spelled = words["word"].combine_chunks()
    centres = np.zeros((len(squares), len(words)))
    first_places = pc.index_in(spelled, spelled).to_numpy()
    centres[words["cluster"].to_numpy(), first_places] = words["value"].to_numpy()
    products = np.array(
        [np.bincount(rows, weights * centre[places]) for centre in centres]
    )
    return (squares[:, None] - 2 * products).argmin(axis=0)
