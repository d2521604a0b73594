"""Detect credentials in text using known patterns and a character-level randomness model.

Two first-order character Markov chains are trained from labelled samples, one on random strings and
one on ordinary identifiers. A long token is reported if its transitions are on average more likely
under the first. This distinguishes a key from ``quarterly_report_final_2024``, which entropy alone
does not.

Training and scanning use column expressions. The scan needs no shuffle, and the model is a fixed
128 x 128 lookup table.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class SecretPattern(NamedTuple):
    """A rule that reports each match of ``pattern`` whose ``group`` is at least ``min_chars`` long."""

    kind: str
    pattern: str
    group: int
    min_chars: int


# Match values assigned to sensitive names, cloud access key ids, and long hexadecimal strings.
ASSIGNMENT_REGEX = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KNOWN_SECRET_PATTERNS = (
    SecretPattern("assign", ASSIGNMENT_REGEX, 2, 6),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}", 0, 20),
    SecretPattern("hex", "[0-9a-f]{24,}", 0, 24),
)

# Tokens scored by the Markov chains: long runs of standard or URL-safe base64 characters.
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
RANDOM_SECRET_PATTERN = SecretPattern("random", TOKEN_CHARACTER + "{16,}={0,2}", 0, 16)

N_CODES = 128

# Weight of the uniform distribution mixed into each chain, so no transition has zero probability.
SMOOTHING = 0.05


def secret_spans(
    spark: SparkSession, data_dir: str, samples_path: str | None = None
) -> DataFrame:
    """List the secrets in each row of the ``documents`` table in ``data_dir``.

    The Markov chains are trained on the Parquet table of ``token`` and ``is_random`` at
    ``samples_path``, or by default on the output of `generate_labelled_samples`. ``spans`` lists
    every finding as ``kind:start:end``, joined by commas. ``base_sha256`` is the digest of the same
    list restricted to the known patterns, whose findings are also counted by kind.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    samples = (
        spark.read.parquet(samples_path)
        if samples_path
        else generate_labelled_samples(documents)
    )
    findings = find_secrets(documents, train_markov_chains(samples))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.array_size(F.filter("spans", lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    known_spans = F.filter(
        "spans", lambda span: span["kind"] != RANDOM_SECRET_PATTERN.kind
    )
    return findings.select(
        "doc_id",
        *[
            count_spans(rule.kind).alias(f"n_{rule.kind}")
            for rule in KNOWN_SECRET_PATTERNS
        ],
        F.sha2(format_spans(known_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def generate_labelled_samples(
    documents: DataFrame, sample_documents: int = 300
) -> DataFrame:
    """Generate (``token``, ``is_random``) training samples for a corpus with no labelled secrets.

    Each three-word phrase from about ``sample_documents`` documents yields one sample per class. The
    ordinary sample joins the words like an identifier or path, so the chain learns the corpus's own
    languages. The random sample is the phrase's digest in an encoding commonly used for keys.

    Only words of ASCII letters are used, so null or empty texts and other scripts yield no samples.
    Spark's configuration descriptions are always included. They supply the technical English of real
    identifiers and guarantee enough samples for any corpus, even an empty one.
    """
    n_buckets = documents.count() // sample_documents + 1
    phrase_regex = r"(?<![A-Za-z])[A-Za-z]++ [A-Za-z]++ [A-Za-z]++"
    phrases = (
        documents.filter(F.pmod(F.xxhash64("doc_id"), n_buckets) == 0)
        .select("text")
        .union(documents.sparkSession.sql("SET -v").select("meaning"))
        .select(
            F.explode(F.regexp_extract_all("text", F.lit(phrase_regex), 0)).alias(
                "phrase"
            )
        )
        .repartition(documents.sparkSession.sparkContext.defaultParallelism)
    )

    phrase = F.col("phrase")
    lower, title = F.lower(phrase), F.initcap(phrase)
    numeric_suffix = F.pmod(F.hash(phrase), 2100).cast("string")
    identifiers = [
        F.translate(lower, " ", ""),
        F.translate(lower, " ", "_"),
        F.translate(lower, " ", "/"),
        F.translate(title, " ", ""),
        F.translate(title, " ", "-"),
        F.translate(F.upper(phrase), " ", "_"),
        F.concat(F.translate(lower, " ", "-"), F.lit("-"), numeric_suffix),
    ]
    digest = F.sha1(phrase)
    base64 = F.base64(F.unhex(digest))
    keys = [
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        F.lower(F.translate(base64, "+/", "")),
        F.upper(F.translate(base64, "+/", "")),
    ]

    def build_sample(variants: list[Column], is_random: bool) -> Column:
        token = F.elt(
            F.pmod(F.xxhash64(phrase), len(variants)).cast("int") + 1, *variants
        )
        return F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))

    return phrases.select(
        F.inline(F.array(build_sample(identifiers, False), build_sample(keys, True)))
    )


def train_markov_chains(samples: DataFrame) -> list[float]:
    """Return the log2 likelihood ratio of random to ordinary tokens for each transition code.

    ``samples`` has a ``token`` and its ``is_random`` label; rows with a null in either are skipped.
    If a class has no transitions from a character, its chain falls back to a uniform distribution.
    Raises ``ValueError`` if a class has no usable transitions, since the model would report nothing.
    """
    is_random = F.col("is_random")
    counts = (
        samples.select(
            is_random, F.explode(encode_transitions(F.col("token"))).alias("id")
        )
        .groupBy("id")
        .agg(
            F.count_if(is_random).alias("n_random"),
            F.count_if(~is_random).alias("n_ordinary"),
        )
    )

    from_code = F.floor(F.col("id") / N_CODES)
    to_code = F.col("id") % N_CODES
    valid_transitions = samples.sparkSession.range(N_CODES**2).filter(
        F.concat(F.char(from_code), F.char(to_code)).rlike(TOKEN_CHARACTER * 2)
    )
    state_window = Window.partitionBy("first")

    def estimate_probability(count_column: str) -> Column:
        uniform = 1 / F.count("*").over(state_window)
        observed = F.coalesce(
            F.try_divide(count_column, F.sum(count_column).over(state_window)), uniform
        )
        return (1 - SMOOTHING) * observed + SMOOTHING * uniform

    log_ratio = F.log2(
        estimate_probability("n_random") / estimate_probability("n_ordinary")
    ).alias("ratio")
    model_rows = (
        valid_transitions.join(counts, "id", "left")
        .fillna(0)
        .withColumn("first", from_code)
        .select("id", log_ratio, "n_random", "n_ordinary")
        .collect()
    )
    if not any(row.n_random for row in model_rows) or not any(
        row.n_ordinary for row in model_rows
    ):
        raise ValueError(
            "The samples need both random and ordinary tokens of ASCII characters."
        )
    log_ratios = {row.id: row.ratio for row in model_rows}
    return [round(log_ratios.get(code, 0), 4) for code in range(N_CODES**2)]


def find_secrets(
    documents: DataFrame,
    log_ratios: Sequence[float],
    rules: Sequence[SecretPattern] = KNOWN_SECRET_PATTERNS,
    min_bits: float = 1.0,
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of secrets in ``text``, sorted by start, then rule order.

    Each span has a ``kind``, and ``start`` and exclusive ``end`` offsets in code points. It covers
    the whole match, so an assignment's span starts at the name. Rules are matched independently, so
    spans of different kinds can overlap. The ``random`` kind marks tokens that contain a letter and
    whose log-likelihood ratio, using ``log_ratios`` from `train_markov_chains`, is at least
    ``min_bits`` per transition.

    Rows are scanned independently, regardless of id or length, and extra columns are ignored. Null
    or empty text has no spans, and empty input returns no rows.
    """
    ratio_lookup = F.from_json(F.lit(json.dumps(list(log_ratios))), "array<double>")
    text = F.coalesce("text", F.lit(""))
    indexed_rules = list(enumerate([*rules, RANDOM_SECRET_PATTERN]))

    def is_random_token(token: Column) -> Column:
        unpadded = F.rtrim(token, F.lit("="))
        bits = F.aggregate(
            encode_transitions(unpadded),
            F.lit(0.0),
            lambda acc, code: acc + F.get(ratio_lookup, code),
        )
        return token.rlike("[A-Za-z]") & (bits >= min_bits * (F.length(unpadded) - 1))

    # Spark's regex extraction does not return offsets, so derive them from lengths. The delta between
    # consecutive match ends is the match length plus the length of the preceding gap from split().
    def compute_end_deltas(index: int, rule: SecretPattern) -> Column:
        matches = F.col(f"matches_{index}")
        gaps = F.slice(F.split(text, rule.pattern), 1, F.array_size(matches))
        deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.when(F.array_size(matches) > 0, deltas).otherwise(F.array())

    def extract_spans(index: int, rule: SecretPattern) -> Column:
        def build_span(match: Column, end: Column) -> Column:
            secret = (
                F.regexp_extract(match, rule.pattern, rule.group)
                if rule.group
                else match
            )
            is_secret = F.length(secret) >= rule.min_chars
            if rule is RANDOM_SECRET_PATTERN:
                is_secret &= is_random_token(secret)
            return F.when(is_secret, F.array(end - F.length(match), F.lit(index), end))

        return F.zip_with(
            f"matches_{index}", cumulative_sum(F.col(f"steps_{index}")), build_span
        )

    def to_span_struct(span: Column) -> Column:
        kind = F.get(F.lit([rule.kind for _, rule in indexed_rules]), span[1])
        return F.struct(
            kind.alias("kind"), span[0].alias("start"), span[2].alias("end")
        )

    matches = [
        F.regexp_extract_all(text, F.lit(rule.pattern), 0).alias(f"matches_{index}")
        for index, rule in indexed_rules
    ]
    sorted_spans = F.sort_array(
        F.array_compact(F.concat(*[extract_spans(*entry) for entry in indexed_rules]))
    )
    return (
        documents.select("doc_id", "text", *matches)
        .withColumns(
            {
                f"steps_{index}": compute_end_deltas(index, rule)
                for index, rule in indexed_rules
            }
        )
        .select("doc_id", F.transform(sorted_spans, to_span_struct).alias("spans"))
    )


def encode_transitions(token: Column) -> Column:
    """Encode each character bigram as a transition code. Non-ASCII characters share one value."""
    bigrams = F.regexp_extract_all(token, F.lit("(?s)(?=(..))"))

    def encode_char(character: Column) -> Column:
        return F.least(F.ascii(character), F.lit(N_CODES - 1))

    return F.transform(
        bigrams,
        lambda pair: encode_char(pair) * N_CODES
        + encode_char(F.substr(pair, F.lit(2))),
    )


def cumulative_sum(values: Column) -> Column:
    """Return the prefix sums of an array.

    Appending to an array copies it, so the input is processed in chunks of about sqrt(n) elements
    to avoid quadratic time on texts with many matches.
    """
    chunk_size = F.floor(F.sqrt(F.array_size(values))).cast("int") + 1

    def accumulate_chunk(index: Column) -> Column:
        prior_sum = F.aggregate(
            F.slice(values, 1, index * chunk_size), F.lit(0), lambda acc, x: acc + x
        )
        return F.aggregate(
            F.slice(values, index * chunk_size + 1, chunk_size),
            F.array(prior_sum),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
            lambda acc: F.slice(acc, 2, chunk_size),
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(0), chunk_size - 1), accumulate_chunk)
    )
