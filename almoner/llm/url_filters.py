"""Allow or block pages by URL, using host rules first and a weighted vocabulary as the fallback.

The rule and vocabulary tables are size-checked and broadcast. Rules are matched by host suffix
lookup, and terms in a single pass of an Aho-Corasick automaton. Neither table appears in the query
plan, and pages are classified map-side, without a shuffle.
"""

import string
from collections import defaultdict
from collections.abc import Sequence
from itertools import islice
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from almoner.llm.ranking import collect_in_blocks

HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Per-task limits on the estimated in-memory size of the rules and the vocabulary.
MAX_RULE_BYTES = 256 * 2**20
MAX_VOCABULARY_BYTES = 256 * 2**20

TERMS_SCHEMA = (
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)
RULE_MATCH_SCHEMA = "length bigint, host_length bigint, verdict string, rule string"


class UrlRule(NamedTuple):
    """An allow or block rule for the ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


SITE_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Any one of these terms is enough to flag a URL as pornography, gambling, drug spam or piracy.
STRICT_TERMS = (
    "casino",
    "cialis",
    "hentai",
    "keygen",
    "porn",
    "porno",
    "viagra",
    "warez",
    "xxx",
)

# Terms that also have benign uses, weighted by how strongly they indicate such a site or tracking.
SOFT_TERMS = {
    "ads": 0.6,
    "adult": 0.7,
    "bet": 0.6,
    "bets": 0.7,
    "betting": 0.7,
    "bonus": 0.4,
    "cheap": 0.5,
    "click": 0.4,
    "dating": 0.5,
    "escort": 0.7,
    "free": 0.3,
    "jackpot": 0.7,
    "loans": 0.5,
    "nude": 0.7,
    "payday": 0.6,
    "pills": 0.7,
    "poker": 0.6,
    "replica": 0.5,
    "sex": 0.7,
    "slots": 0.6,
    "spam": 0.7,
    "track": 0.4,
    "win": 0.3,
}


def url_verdicts(
    spark: SparkSession,
    data_dir: str,
    rules_path: str | None = None,
    vocabulary_path: str | None = None,
) -> DataFrame:
    """Allow or block each row of the ``pages`` table, using Parquet rule and vocabulary tables.

    The rules default to `SITE_RULES`, and the vocabulary to a small built-in one.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    rules = spark.read.parquet(rules_path) if rules_path else SITE_RULES
    vocabulary = spark.read.parquet(vocabulary_path) if vocabulary_path else None
    return classify_urls(pages, rules, vocabulary).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_join("strict_terms", ",").alias("strict_terms"),
        F.array_join("soft_terms", ",").alias("soft_terms"),
        "soft_weight",
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame | Sequence[UrlRule] = (),
    vocabulary: DataFrame | None = None,
    min_soft_terms: int = 2,
    min_soft_weight: float = 1.0,
) -> DataFrame:
    """Add a ``verdict`` column that classifies each row's ``url`` as ``allow`` or ``block``.

    ``rules`` has the columns of `UrlRule`. The longest matching ``rule`` applies, with ties broken
    by the longer host and then in favour of ``block``. A rule with a null path covers its whole
    host, and rules with a null host or an unknown verdict are skipped. If the rules exceed
    `MAX_RULE_BYTES`, they are applied in multiple passes with the same result.

    If no rule matches, the URL is blocked if it contains a strict term, or at least
    ``min_soft_terms`` distinct soft terms with a total weight of at least ``min_soft_weight``.
    ``vocabulary`` has the columns ``term``, ``is_strict`` and ``weight``. Duplicate terms keep
    their strictest entry, null weights default to 0, and null or empty terms are skipped. Terms are
    matched case-insensitively against the whole percent-decoded URL, and only when not adjacent to
    another letter: ``sex`` does not match in ``essex``.

    Also adds ``host``, ``path``, and the matched ``strict_terms``, ``soft_terms`` and
    ``soft_weight``, replacing any existing columns with these names. Rows are classified
    independently, regardless of length, and empty input returns no rows. A URL that is null or
    lacks ``://`` has an empty host and path and matches no rule; a null URL also matches no terms.
    """
    spark = pages.sparkSession
    if not isinstance(rules, DataFrame):
        schema = pa.schema([(name, pa.string()) for name in UrlRule._fields])
        rules = spark.createDataFrame(
            pa.Table.from_pylist([r._asdict() for r in rules], schema)
        )
    url = F.coalesce("url", F.lit(""))
    annotated = pages.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, HOST_PATH_PATTERN, 1)),
            "path": F.regexp_extract(url, HOST_PATH_PATTERN, 2),
            "rule": F.lit(None).cast(StructType.fromDDL(RULE_MATCH_SCHEMA)),
        }
    )

    rule_key = F.struct(
        ascii_lower(F.col("host")).alias("host"), F.coalesce("path", F.lit(""))
    )
    rules = (
        rules.where((F.col("host") != "") & F.col("verdict").isin("allow", "block"))
        .groupBy(rule_key.cast("struct<host: string, path: string>").alias("place"))
        .agg(F.max("verdict").alias("verdict"))
    )
    n_bytes = F.octet_length("place.host") + F.octet_length("place.path") + 400
    for i, block in enumerate(
        collect_in_blocks(rules, "place", n_bytes, MAX_RULE_BYTES)
    ):
        # Checkpoint between passes so that no task holds two rule blocks in memory.
        annotated = annotated.checkpoint() if i else annotated
        best_rule = match_best_rule(
            spark.sparkContext.broadcast(index_rules_by_host(block))
        )
        annotated = annotated.withColumn(
            "rule", F.greatest("rule", best_rule) if i else best_rule
        )

    terms = match_terms(default_vocabulary(spark) if vocabulary is None else vocabulary)
    is_blocked_by_terms = (F.array_size("strict_terms") > 0) | (
        (F.array_size("soft_terms") >= min_soft_terms)
        & (F.col("soft_weight") >= min_soft_weight)
    )
    verdict = F.coalesce(
        "rule.verdict", F.when(is_blocked_by_terms, "block").otherwise("allow")
    )
    return annotated.withColumns(
        {name: terms[name] for name in StructType.fromDDL(TERMS_SCHEMA).names}
    ).withColumns({"verdict": verdict, "rule": F.col("rule.rule")})


def learn_vocabulary(
    urls: DataFrame,
    min_hosts: int = 5,
    min_weight: float = 0.3,
    strict_weight: float = 0.95,
) -> DataFrame:
    """Learn a vocabulary for `classify_urls` from the ``url`` and ``verdict`` of labelled pages.

    A term is a word of three or more letters that appears in the URLs of at least ``min_hosts``
    blocked hosts. Its weight is the smoothed fraction of hosts with the term that are blocked.
    Counting hosts prevents a single large site from introducing a term. Null URLs, null verdicts
    and duplicate rows are ignored.
    """
    words = F.regexp_extract_all(F.lower("url"), F.lit(r"\p{L}{3,}+"), 0)
    n_blocked = F.count_if(F.col("verdict") == "block")
    weight = F.col("weight")
    return (
        urls.where(F.col("verdict").isin("allow", "block"))
        .select(
            F.explode(words).alias("term"),
            F.regexp_extract("url", HOST_PATH_PATTERN, 1),
            "verdict",
        )
        .distinct()
        .groupBy("term")
        .agg(
            n_blocked.alias("n_hosts"),
            ((n_blocked + 1) / (F.count("*") + 2)).alias("weight"),
        )
        .where((F.col("n_hosts") >= min_hosts) & (weight >= min_weight))
        .select("term", (weight >= strict_weight).alias("is_strict"), "weight")
    )


def default_vocabulary(spark: SparkSession) -> DataFrame:
    weights = dict.fromkeys(STRICT_TERMS, 1.0) | SOFT_TERMS
    columns = [
        list(weights),
        [term in STRICT_TERMS for term in weights],
        list(weights.values()),
    ]
    return spark.createDataFrame(pa.table(columns, ["term", "is_strict", "weight"]))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def index_rules_by_host(rules: pa.Table) -> tuple[dict, dict, int]:
    """Return verdicts by (host, path), path lengths by host, and the maximum host length."""
    verdicts, path_lengths = {}, defaultdict(set)
    for rule_key, verdict in zip(
        rules["place"].to_pylist(), rules["verdict"].to_pylist()
    ):
        verdicts[rule_key["host"], rule_key["path"]] = verdict
        path_lengths[rule_key["host"]].add(len(rule_key["path"]))
    path_lengths = {host: tuple(lengths) for host, lengths in path_lengths.items()}
    return verdicts, path_lengths, max(map(len, path_lengths), default=0)


def match_best_rule(rule_index_bc: Broadcast) -> Column:
    """Return the best rule for each row's ``host`` and ``path``. Better matches sort higher."""
    schema = StructType.fromDDL(RULE_MATCH_SCHEMA)

    def find_longest_match(host: str, path: str) -> tuple | None:
        verdicts, path_lengths, max_host_length = rule_index_bc.value
        matches = []
        suffix = f".{host}"[-max_host_length - 1 :]
        while suffix := suffix.partition(".")[2]:
            for length in path_lengths.get(suffix, ()):
                if verdict := verdicts.get((suffix, prefix := path[:length])):
                    matches.append(
                        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
                    )
        return max(matches, default=None)

    @F.arrow_udf(schema)
    def find_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches = list(map(find_longest_match, hosts.to_pylist(), paths.to_pylist()))
        return pa.array(matches, to_arrow_type(schema))

    return find_rule("host", "path")


def match_terms(vocabulary: DataFrame) -> Column:
    """Return the distinct strict and soft terms in each ``url``, and the total soft term weight."""
    entry = F.struct(
        F.coalesce("is_strict", F.lit(False)), F.coalesce("weight", F.lit(0.0))
    )
    entries = (
        vocabulary.where(F.col("term") != "")
        .groupBy(F.lower("term").alias("term"))
        .agg(
            F.max(entry.cast("struct<is_strict: boolean, weight: double>")).alias(
                "entry"
            )
        )
        .select("term", "entry.*")
    )
    n_bytes = 50 * F.length("term") + 150
    block, *overflow = islice(
        collect_in_blocks(entries, "term", n_bytes, MAX_VOCABULARY_BYTES), 2
    )
    if overflow:
        raise ValueError("The vocabulary is too large for one automaton.")
    automaton = ahocorasick.Automaton()
    for row in block.to_pylist():
        automaton.add_word(
            row["term"], (row["term"], None if row["is_strict"] else row["weight"])
        )
    automaton.make_automaton()
    matcher_bc = vocabulary.sparkSession.sparkContext.broadcast(
        automaton if len(automaton) else None
    )
    schema = StructType.fromDDL(TERMS_SCHEMA)

    def extract_terms(url: str | None) -> tuple[list[str], list[str], float]:
        text = f" {unquote(url or '').lower()} "
        term_weights = {}
        matches = (
            matcher_bc.value.iter(text, 1, len(text) - 1)
            if url and matcher_bc.value
            else ()
        )
        for end_index, (term, weight) in matches:
            if (
                not text[end_index - len(term)].isalpha()
                and not text[end_index + 1].isalpha()
            ):
                term_weights[term] = weight
        strict_terms = sorted(
            term for term, weight in term_weights.items() if weight is None
        )
        soft_terms = sorted(term_weights.keys() - strict_terms)
        return (
            strict_terms,
            soft_terms,
            round(sum(term_weights[term] for term in soft_terms), 9),
        )

    @F.arrow_udf(schema)
    def find_terms(urls: pa.Array) -> pa.Array:
        return pa.array(
            [extract_terms(url) for url in urls.to_pylist()], to_arrow_type(schema)
        )

    return find_terms("url")
