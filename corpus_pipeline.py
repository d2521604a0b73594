"""Convert a raw corpus into token ids for training.

    language ID -> line dedup -> near-duplicate removal -> benchmark decontamination -> BPE

Each stage takes the session, the previous stage's output and the input table directory. Its result
is written to Parquet and read back, so losing an executor recomputes at most one stage. All stages
except the last preserve their input columns, whatever their names. Every stage processes texts of
any length without truncation, accepts nulls in any column and returns no rows for empty input.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.skew import split_by_bloom_filter
from almoner.llm.language import LETTER, identify_languages, train_language_model
from almoner.llm.line_dedup import deduplicate_lines
from almoner.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from almoner.llm.screening import find_benchmark_passages
from almoner.llm.tokenization import BytePairCodec, encode_documents
from almoner.sources.files import list_files
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

# Text with no letters, or in a script not seen in training, scores below this threshold.
MIN_LANGUAGE_SCORE = 0.1

NEAR_DUPLICATE_THRESHOLD = 0.8

# Each Arrow batch sent to Python has several copies outside the executor heap, so lower the default
# 64 MB limit. Disabling artifact isolation lets all stages share the same Python workers.
STAGE_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": 2 * 2**20,
    "spark.sql.artifact.isolation.enabled": False,
}


def with_stage_settings(docs: DataFrame) -> DataFrame:
    """Bind ``docs`` to a session copy with `STAGE_SETTINGS`, leaving the original unchanged."""
    spark = docs.sparkSession
    view_name = f"stage_{uuid.uuid4().hex}"
    ensure_checkpoint_dir(spark)
    stage_spark = spark.newSession()
    for key, value in (spark.conf.getAll | STAGE_SETTINGS).items():
        if stage_spark.conf.isModifiable(key):
            stage_spark.conf.set(key, value)
    docs.createGlobalTempView(view_name)
    try:
        return stage_spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match none of the languages labelled in ``lang``.

    A null ``lang`` is filled with the prediction. If the corpus has no labels to train on, only
    documents without letters are dropped, including null and empty texts. Rows are classified
    independently, even with null or duplicate ids. Ties go to the language that sorts first.
    Very long texts are used in full for both training and prediction.
    """
    docs = with_stage_settings(docs)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(LETTER))
    return (
        identify_languages(docs.select("text", F.struct("*").alias("doc")), model)
        .filter(F.col("score") >= MIN_LANGUAGE_SCORE)
        .select(
            F.col("doc")
            .withField("lang", F.coalesce("doc.lang", "lang_pred"))
            .alias("doc")
        )
        .select("doc.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping each in the document with the lowest id, and update ``n_chars``.

    Documents that are null, blank or left with no lines are dropped. Rows with a null id keep all
    their lines. Rows that share an id are treated as one document and keep the same lines.
    """
    updated_doc = F.col("doc").withField("text", F.col("text"))
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("doc"))
    return (
        deduplicate_lines(
            wrapped.withColumn("doc", F.col("doc").withField("text", F.lit("")))
        )
        .filter(F.col("n_lines_kept") > 0)
        .select(updated_doc.alias("doc"))
        .select("doc.*")
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (linked by 80%+ five-word shingle overlap).

    Line dedup removes the shared lines that identify a near-duplicate and leaves the edited ones,
    so documents are compared twice: on their raw text in ``documents`` and on their current text.
    A raw-text match only counts if every current line also appears in that document's raw text.

    Rows with a null id, null text or no words never match and are kept. Rows with the same id and
    text are deduplicated to one.
    """
    docs = with_stage_settings(docs)
    raw_docs = docs.sparkSession.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    dropped_ids = (
        raw_docs.select("doc_id")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_anti")
    )
    raw_docs = exclude_ids(raw_docs, dropped_ids.distinct().checkpoint())
    raw_duplicate_ids = (
        find_near_duplicates(raw_docs, NEAR_DUPLICATE_THRESHOLD)
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"))
        .filter(~F.col("kept"))
        .select("doc_id")
        .checkpoint()
    )

    def hash_candidate_lines(df: DataFrame, output_col: str) -> DataFrame:
        candidates, _ = split_by_bloom_filter(df, raw_duplicate_ids, "doc_id")
        return candidates.select(
            "doc_id", F.transform(F.split("text", "\n"), F.md5).alias(output_col)
        )

    confirmed_duplicate_ids = (
        hash_candidate_lines(docs, "now")
        .join(
            hash_candidate_lines(raw_docs, "before").join(raw_duplicate_ids, "doc_id"),
            "doc_id",
        )
        .filter(F.array_size(F.array_except("now", "before")) == 0)
        .select("doc_id")
        .distinct()
        .checkpoint()
    )
    return drop_near_duplicates(
        exclude_ids(docs, confirmed_duplicate_ids), NEAR_DUPLICATE_THRESHOLD
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with the checkpointed ``ids``, using a Bloom filter to limit shuffling."""
    has_id = F.col("doc_id").isNotNull()
    candidates, non_candidates = split_by_bloom_filter(
        docs.filter(has_id), ids, "doc_id"
    )
    false_positives = candidates.join(ids, "doc_id", "left_anti")
    return non_candidates.unionByName(false_positives).unionByName(docs.filter(~has_id))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or all of a shorter item.

    Rows are checked independently, even with null or duplicate ids. Null and empty texts are kept,
    and benchmark items that are null or have no words never match.
    """
    docs = with_stage_settings(docs)
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return (
        find_benchmark_passages(
            docs.select("text", F.struct("*").alias("doc")), benchmark
        )
        .filter(F.col("n_hit") == 0)
        .select("doc.*")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the ``text`` decoded from the tokens.

    Each input row yields one output row, even with a null or duplicate id. Null text is treated as
    empty and has no tokens. All other columns are dropped.
    """
    docs = with_stage_settings(docs)
    return encode_documents(docs, BytePairCodec.load(), round_trip=True).select(
        "doc_id", "token_ids", "n_tokens", F.col("decoded").cast("string").alias("text")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes a dataset named after it in ``output_dir``, which defaults to a new directory
    under ``spark.checkpoint.dir``. Passing the directory of an interrupted run resumes after its
    last completed stage. Use a new directory for new inputs.
    """
    output_dir = output_dir or new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    is_resuming = True
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        is_resuming = is_resuming and bool(
            list_files(spark, stage_dir, pattern="_SUCCESS")
        )
        if not is_resuming:
            stage(spark, docs, sf_dir).write.parquet(stage_dir, mode="overwrite")
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    builder = SparkSession.builder.appName("corpus pipeline").config(
        "spark.ui.enabled", "false"
    )
    run(builder.getOrCreate(), *sys.argv[1:])
