"""Identify the language of documents with a string kernel.

The blended-spectrum presence kernel of two texts is the number of distinct character n-grams
(n = 1 to 4) they share, normalized by the geometric mean of their distinct n-gram counts (Ionescu
et al., "String Kernels for Native Language Identification", 2016). A one-vs-rest ridge regression
is fitted for each language, using a Nystroem approximation over a small set of landmark documents
(Williams and Seeger, "Using the Nystroem Method to Speed Up Kernel Machines", 2001).

The normal equations are accumulated per partition and solved on the driver. Prediction is a scan
with no shuffle.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.skew import fits_broadcast, repartition_if_few_splits
from almoner.workspace import ensure_checkpoint_dir

UNDETERMINED = "und"
LETTER = r"\p{L}"
MAX_NGRAM_LENGTH = 4

# Cell budget for one batch's document-by-n-gram matrix.
BATCH_CELLS = 2**21

# Maximum size of the precomputed n-gram-by-language weight matrix. Larger models keep landmarks.
MAX_WEIGHTS = 2**23

TRAINING_TASKS = 8

# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest ridge regressions, with a column of ``weights`` for each of ``languages``.

    ``ngrams`` holds the sorted hashes of all landmark n-grams, and each entry of ``landmarks`` is
    an array of indices into it. ``weights`` has one row per landmark, or one row per n-gram if
    ``landmarks`` is None.
    """

    languages: list[str]
    ngrams: np.ndarray
    landmarks: list[np.ndarray] | None
    weights: np.ndarray


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 75% of the ``documents`` in ``data_dir`` and predict the language of all of them.

    Rows flagged ``held_out`` are excluded from training and can be used to evaluate accuracy.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2

    model = train_language_model(documents.filter(~is_held_out))
    texts = repartition_if_few_splits(documents.select("doc_id", "text"))
    return identify_languages(texts, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def train_language_model(
    documents: DataFrame,
    documents_per_language: int = 2000,
    landmarks_per_language: int = 64,
    ridge: float = 0.1,
    max_landmarks: int = 2048,
    landmark_chars: int = 8000,
) -> LanguageModel:
    """Fit one-vs-rest ridge regressions that predict ``lang`` from ``text``.

    Each language is trained on at most ``documents_per_language`` rows, sampled by a hash of
    ``doc_id``. Rows with a null language or no letters are skipped, and duplicate rows add weight.
    If no rows remain, the model has no languages. Extra columns are ignored.

    The normal equations grow quadratically with the number of landmarks. If the total would exceed
    ``max_landmarks``, that budget is split across languages, with at least one each. Landmarks are
    collected to the driver and stored in the model, so they are limited to texts of at most
    ``landmark_chars`` characters, falling back to chunks of that size when a language has too few
    such texts. Sampled training texts are never truncated.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    labelled = documents.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(LETTER)
    ).select(
        "lang", "text", (F.pmod(F.xxhash64("doc_id"), 2**52) / 2**52).alias("draw")
    )

    # Downsample each language to about twice its sample size first to keep the window sort small.
    lang_counts = labelled.groupBy("lang").count().checkpoint()
    sample = (
        labelled.join(
            F.broadcast(lang_counts) if fits_broadcast(lang_counts) else lang_counts,
            "lang",
        )
        .filter(F.col("draw") * F.col("count") < 2 * documents_per_language + 50)
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text")),
        )
        .filter(F.col("rank") <= documents_per_language)
        .select("lang", "rank", "text")
        .repartition(TRAINING_TASKS)
        .checkpoint()
    )
    landmark_limit = min(
        landmarks_per_language, max(max_landmarks // max(lang_counts.count(), 1), 1)
    )
    chunks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{landmark_chars}}}"), 0)
    landmark_window = Window.partitionBy("lang").orderBy("is_cut", "passage_no", "rank")
    landmarks = sorted(
        sample.withColumn("is_cut", F.length("text") > landmark_chars)
        .select(
            "lang", "rank", "is_cut", F.posexplode(chunks).alias("passage_no", "text")
        )
        .filter(F.col("text").rlike(LETTER))
        .withColumn("landmark_no", F.row_number().over(landmark_window))
        .filter(F.col("landmark_no") <= landmark_limit)
        .collect()
    )
    if not landmarks:
        return LanguageModel([], np.empty(0, np.uint64), None, np.empty((0, 0)))

    languages = sorted({landmark.lang for landmark in landmarks})
    spectra = [spectrum(landmark.text) for landmark in landmarks]
    ngrams = np.unique(np.concatenate(spectra))
    landmark_columns = [
        np.searchsorted(ngrams, hashes).astype(np.int32) for hashes in spectra
    ]
    n_landmarks = len(landmarks)

    def compute_kernel_matrix(texts: Iterable[str]) -> np.ndarray:
        batches = iter_presence_batches(texts, ngrams)
        return np.vstack(
            [compute_kernel(*batch, landmark_columns) for batch in batches]
        )

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            kernel = compute_kernel_matrix(text.as_py() for text in batch["text"])
            targets = np.array(batch["lang"].to_pylist(), object)[:, None] == languages
            sums += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = sample.mapInArrow(
        accumulate_normal_equations, "sums binary"
    ).collect()
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(
        len(landmarks), -1
    )
    gram, moments = np.hsplit(sums, [len(landmarks)])
    # Duplicate landmarks can make the system singular.
    penalty = ridge * compute_kernel_matrix(landmark.text for landmark in landmarks)
    coefficients = np.linalg.lstsq(gram + penalty, moments, rcond=1e-12)[0]

    if len(ngrams) * len(languages) > MAX_WEIGHTS:
        return LanguageModel(languages, ngrams, landmark_columns, coefficients)

    # The kernel is an inner product, so per-n-gram weights can be precomputed from the landmarks.
    weights = np.zeros((len(ngrams), len(languages)))
    for columns, coefficient in zip(landmark_columns, coefficients):
        weights[columns] += coefficient / math.sqrt(len(columns))
    return LanguageModel(languages, ngrams, None, weights)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` columns of ``documents``.

    The prediction depends only on the full ``text``. The score is the highest regression output,
    clipped to [0, 1]; it is 0 for a text of any length that shares no n-gram with a landmark. Ties
    go to the language that sorts first. Null texts and texts with no letters get ``und`` with score
    0, as do all texts if the model has no languages. Rows are scored independently, and empty input
    returns no rows.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)
    # The training parameters bound the broadcast size: four n-grams per landmark character.
    sc = documents.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.ngrams, model.landmarks, model.weights))

    def compute_scores(presence: np.ndarray, norms: np.ndarray) -> np.ndarray:
        _, landmarks, weights = broadcast_model.value
        if landmarks is None:
            return presence @ weights / norms[:, None]
        return compute_kernel(presence, norms, landmarks) @ weights

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        ngrams, _, weights = broadcast_model.value
        label_ids = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        rows = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
        if weights.size and rows.size:
            batches = iter_presence_batches(
                (text.as_py() for text in texts if text.is_valid), ngrams
            )
            outputs = np.vstack([compute_scores(*batch) for batch in batches]).round(6)
            label_ids[rows], scores[rows] = outputs.argmax(axis=1), outputs.max(
                axis=1
            ).clip(0, 1)
        columns = [pa.array(labels[label_ids], pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in a filter on its result.
    prediction = predict.asNondeterministic()(
        F.when(F.col("text").rlike(LETTER), F.col("text"))
    )
    return documents.withColumn("lang_pred", prediction).withColumns(
        {"lang_pred": F.col("lang_pred.lang_pred"), "score": F.col("lang_pred.score")}
    )


def spectrum(text: str) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the lowercased text's character n-grams.

    The space unigram is excluded: it would make a short text in any script resemble every language.
    """
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = np.full(len(code_points), HASH_MULTIPLIER)
    hashes_by_length = []
    for n in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (hashes[: len(code_points) - n] ^ code_points[n:]) * HASH_MULTIPLIER
        hashes_by_length.append(hashes if n else hashes[code_points != ord(" ")])
    ngrams = np.concatenate(hashes_by_length)
    ngrams.sort()
    return ngrams[np.append(True, ngrams[1:] != ngrams[:-1])]


def iter_presence_batches(
    texts: Iterable[str], ngrams: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a binary presence matrix over ``ngrams`` and the spectrum norms per batch of texts."""
    batch_size = min(BATCH_CELLS // len(ngrams) + 1, 256)
    spectra = map(spectrum, texts)
    while batch := list(islice(spectra, batch_size)):
        presence = np.zeros((len(batch), len(ngrams)), np.uint8)
        for row, hashes in zip(presence, batch):
            columns = ngrams.searchsorted(hashes)
            row[columns[ngrams.take(columns, mode="clip") == hashes]] = 1
        yield presence, np.sqrt([len(hashes) for hashes in batch])


def compute_kernel(
    presence: np.ndarray, norms: np.ndarray, landmarks: list[np.ndarray]
) -> np.ndarray:
    """Compute the text-by-landmark kernel matrix for a batch from `iter_presence_batches`."""
    by_ngram = np.ascontiguousarray(presence.T)
    overlaps = [by_ngram[columns].sum(axis=0, dtype=np.int32) for columns in landmarks]
    return np.transpose(overlaps) / np.outer(
        norms, np.sqrt([len(columns) for columns in landmarks])
    )
