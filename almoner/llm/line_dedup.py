"""Remove lines that are exact or near duplicates (edit distance 1) of an earlier corpus line.

    lines -> exact deduplication -> candidate segments -> deletion variants -> join -> verify

Two lines are one edit apart if deleting the same position from both, or one position from the
longer, leaves the same text (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007).
Near duplicates are found by hashing these deletion variants and joining on the hash. Done naively,
this needs one join key per character in the corpus, or one per pair of characters in a line for a
larger edit distance. However, a variant can only match a line with the same text around the edit.
Each line is therefore split into a few segments, and variants are generated only for segments whose
context (prefix and suffix) occurs more than once. This filter has no false negatives.

Every step is a DataFrame operation, and the document texts are shuffled once, for the rewrite.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.skew import N_SALTS, split_by_bloom_filter
from almoner.workspace import ensure_checkpoint_dir

TRIM_CHARS = " \t\r"

# A join hash table holding this many retained line numbers takes at most about 100 MB.
LINES_PER_HASH_TABLE = 2**20


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``documents`` in ``data_dir`` with duplicate lines removed, plus line counts."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return deduplicate_lines(documents.select("doc_id", "text"))


def deduplicate_lines(documents: DataFrame, min_edited_chars: int = 10) -> DataFrame:
    """Remove lines from ``text`` that match an earlier line, ordered by ``doc_id`` and line number.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    They match if they are equal, or if they differ by one insertion, deletion or substitution and
    the longer has at least ``min_edited_chars`` characters; in shorter lines, one edit makes a
    different word. An earlier line counts as a match even if it is itself removed. Blank lines are
    always kept and are not counted.

    All rows and columns are preserved. ``n_lines_kept`` and ``n_lines_removed`` are added or
    replaced. A null text stays null, and rows with a null id are excluded from matching and keep
    their text. Rows with the same id are treated as one document and keep the same line numbers,
    but each row counts only its own lines. Empty input returns no rows.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    line = F.col("line")
    lines = (
        documents.filter(F.col("doc_id").isNotNull())
        .select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select(
            F.struct("doc_id", "line_no").alias("place"),
            F.btrim(line, F.lit(TRIM_CHARS)).alias("line"),
        )
        .filter(line != "")
    )

    # Map-side aggregation collapses exact duplicates before the shuffle; later steps skip them.
    contexts = F.transform(
        split_edit_segments(line, min_edited_chars),
        lambda segment: hash_segment_context(line, segment),
    )
    unique_lines = (
        lines.select(
            F.xxhash64(line).alias("hash"),
            F.xxhash64(F.lit(1), line).alias("second_hash"),
            F.struct("place.doc_id", "place.line_no", contexts.alias("contexts")).alias(
                "copy"
            ),
        )
        .groupBy("hash", "second_hash")
        .agg(F.min("copy").alias("earliest"))
        .select("earliest.*")
        .checkpoint()
    )

    near_duplicates = find_near_duplicate_lines(
        find_candidate_segments(lines, unique_lines, min_edited_chars)
    )
    retained_line_numbers = F.array_except(
        F.collect_list("line_no"), F.collect_list("edited_no")
    )
    retained_by_doc = (
        unique_lines.select("doc_id", "line_no")
        .unionByName(
            near_duplicates.withColumnRenamed("line_no", "edited_no"),
            allowMissingColumns=True,
        )
        .groupBy(F.col("doc_id").alias("kept_id"))
        .agg(retained_line_numbers.alias("numbers"))
    )

    # A shuffle hash join avoids sorting the texts, but its hash table cannot spill to disk.
    # Fall back to a sort-merge join when the table may not fit in memory.
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fits_memory = unique_lines.count() <= LINES_PER_HASH_TABLE * n_partitions
    retained_by_doc = retained_by_doc.hint("shuffle_hash" if fits_memory else "merge")

    def rewrite_text(all_lines: Column) -> Column:
        indices = F.sequence(F.lit(0), F.array_size(all_lines) - 1)
        non_blank = F.filter(
            indices, lambda n: F.btrim(F.get(all_lines, n), F.lit(TRIM_CHARS)) != ""
        )

        def remove_duplicates(non_blank: Column) -> Column:
            duplicates = F.array_except(
                non_blank, F.coalesce(retained_by_doc["numbers"], F.array())
            )
            removed = F.when(documents["doc_id"].isNotNull(), duplicates).otherwise(
                F.array()
            )
            retained_lines = F.transform(
                F.array_except(indices, removed), lambda n: F.get(all_lines, n)
            )
            return F.struct(
                F.array_join(retained_lines, "\n").alias("text"),
                (F.array_size(non_blank) - F.array_size(removed)).alias("n_lines_kept"),
                F.array_size(removed).alias("n_lines_removed"),
            )

        return F.get(
            F.transform(F.array(F.coalesce(non_blank, F.array())), remove_duplicates), 0
        )

    # Lambda arguments and generator outputs are evaluated once, however often they are referenced.
    rewritten = F.explode(
        F.transform(F.array(F.split(documents["text"], "\n")), rewrite_text)
    )
    fields = ("text", "n_lines_kept", "n_lines_removed")
    return (
        documents.join(
            retained_by_doc, documents["doc_id"] == retained_by_doc["kept_id"], "left"
        )
        .withColumn("text", rewritten)
        .withColumns({name: F.col("text")[name] for name in fields})
        .drop(retained_by_doc["kept_id"], retained_by_doc["numbers"])
    )


def split_edit_segments(line: Column, min_edited_chars: int) -> Column:
    """Split a line into segments that may contain an edit.

    Each segment is defined by its prefix and suffix lengths, ``n_before`` and ``n_after``. Both
    lines of a pair need the same boundaries, so these are based on the longer line's ``length``.
    Each line is split twice: first as the longer of a pair, which covers equal-length pairs, then
    as the shorter. The segment count grows with the square root of the length, which keeps both
    the contexts and the variants of a very long line cheap to hash.
    """

    def build_segments(length: Column) -> Column:
        n_segments = F.greatest(F.ceil(F.sqrt(length) / 16), F.lit(2))
        return F.transform(
            F.sequence(F.lit(0), n_segments - 1),
            lambda n: F.struct(
                length.alias("length"),
                F.floor(length * n / n_segments).cast("int").alias("n_before"),
                (length - F.floor(length * (n + 1) / n_segments))
                .cast("int")
                .alias("n_after"),
            ),
        )

    lengths = F.flatten(
        F.transform(F.array(F.length(line)), lambda n: F.array(n, n + 1))
    )
    return F.flatten(
        F.transform(F.filter(lengths, lambda n: n >= min_edited_chars), build_segments)
    )


def hash_segment_context(line: Column, segment: Column) -> Column:
    """Hash a segment's boundaries together with the prefix and suffix around it."""
    prefix = F.left(line, segment["n_before"])
    suffix = F.right(line, segment["n_after"])
    return F.xxhash64(segment, prefix, suffix)


def find_candidate_segments(
    lines: DataFrame, unique_lines: DataFrame, min_edited_chars: int
) -> DataFrame:
    """Return segments sharing a ``context`` with another line, with ``place`` and ``core``."""
    contexts = unique_lines.select(
        "doc_id", "line_no", F.explode("contexts").alias("context")
    )
    shared_contexts = (
        contexts.groupBy("context").count().filter(F.col("count") > 1).checkpoint()
    )

    candidates, _ = split_by_bloom_filter(contexts, shared_contexts, "context")
    salted = candidates.withColumn(
        "salt", F.pmod(F.hash("doc_id"), N_SALTS)
    ).checkpoint()
    salted_keys = (
        salted.select("context", "salt").distinct().join(shared_contexts, "context")
    )
    contexts_by_line = (
        salted.join(salted_keys, ["context", "salt"])
        .groupBy(F.struct("doc_id", "line_no").alias("place"))
        .agg(F.collect_list("context").alias("contexts"))
        .checkpoint()
    )

    line, segment = F.col("line"), F.col("segment")
    core_length = F.length(line) - segment["n_before"] - segment["n_after"]
    context_text = F.concat(
        F.left(line, segment["n_before"]), F.right(line, segment["n_after"])
    )
    candidate_lines, _ = split_by_bloom_filter(lines, contexts_by_line, "place")
    return (
        candidate_lines.join(contexts_by_line, "place")
        .withColumn("segment", F.explode(split_edit_segments(line, min_edited_chars)))
        .withColumn("context", hash_segment_context(line, segment))
        .filter(F.array_contains("contexts", F.col("context")))
        .select(
            "place",
            "context",
            F.unhex(F.sha2(context_text, 256)).alias("surroundings"),
            F.substr(line, segment["n_before"] + 1, core_length).alias("core"),
            (F.length(line) == segment["length"]).alias("is_longer"),
        )
        .checkpoint()
    )


def find_near_duplicate_lines(segments: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``line_no`` of lines at edit distance 1 from an earlier line.

    The join key hashes a deletion variant and its edit position (``gap``): the longer line of a
    pair deletes the character at that position, and the shorter is used unchanged. All lines with
    the same key are within one edit of each other, so each is compared only with the earliest.
    Since lines are distinct, a key has at most one line per possible character at that position,
    so there are no hot keys.
    """
    core = F.col("core")
    gap = F.col("gap")
    n_deleted = F.col("is_longer").cast("int")
    join_key = F.xxhash64(
        "context", gap, F.left(core, gap), F.substr(core, gap + n_deleted + 1)
    )
    variants = segments.withColumn(
        "gap", F.explode(F.sequence(F.lit(0), F.length(core) - n_deleted))
    ).select(join_key.alias("key"), "place", "context")

    earliest_by_key = (
        variants.groupBy("key")
        .agg(F.min("place").alias("earlier_place"), F.count("*").alias("n_lines"))
        .filter(F.col("n_lines") > 1)
    )
    candidate_pairs = (
        variants.join(earliest_by_key, "key")
        .filter(F.col("earlier_place") < F.col("place"))
        .select("place", "earlier_place", "context")
        .distinct()
    )

    # With equal prefixes and suffixes, the lines' edit distance is that of their ``core`` strings.
    earlier_segments = segments.select(
        F.col("place").alias("earlier_place"),
        "context",
        "surroundings",
        core.alias("earlier_core"),
    )
    return (
        candidate_pairs.join(segments, ["place", "context"])
        .join(earlier_segments, ["earlier_place", "context", "surroundings"])
        .filter(F.levenshtein(core, "earlier_core", threshold=1) >= 0)
        .select("place.doc_id", "place.line_no")
    )
