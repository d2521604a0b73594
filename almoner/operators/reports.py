"""Reports on the stored profiles and the registry, for funders and data collectors.

If ``registry_master`` has multiple rows for a key, the one with the highest ``row_id`` is the
current record. A profile's causes are the distinct values in its ``categories``, and a rating
outside 0 to 100 is treated as missing unless a report says otherwise. Profiles are read from
``charities`` in ``data_dir``, or from the live ``table`` if one is given.
"""

import math
import re
import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.skew import N_SALTS, with_neighbours
from almoner.operators.database import build_profile_repairs
from almoner.schemas import (
    BASE_URL,
    HIGH_RATING_THRESHOLD,
    KEY_PATTERN,
    NO_GROUP,
    PAGE_PATH,
)
from almoner.sources.files import read_key_file
from almoner.workspace import ensure_checkpoint_dir

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

TRAILING_ZIP_PATTERN = r" [0-9]{5}(-[0-9]{4})?\z"


def state_coverage(
    spark: SparkSession,
    data_dir: str,
    base_url: str = BASE_URL,
    table: str | None = None,
) -> DataFrame:
    """Count the registered keys per state that are listed, fetched, stored and highly rated."""
    master = spark.read.parquet(f"{data_dir}/registry_master.parquet")
    keys = read_key_file(spark, f"{data_dir}/key_lines.parquet")
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )

    registered_keys = (
        master.filter(F.col("ein").isNotNull())
        .groupBy("ein")
        .agg(F.coalesce(F.max_by("state", "row_id"), F.lit("unknown")).alias("state"))
    )
    listed_keys = keys.select("ein").distinct().withColumn("is_listed", F.lit(True))
    prefix = base_url + PAGE_PATH
    fetched_keys = (
        captures.filter(F.col("url").startswith(prefix))
        .filter((F.col("status") < 400) & (F.col("html") != ""))
        .select(F.substr("url", F.lit(len(prefix) + 1)).alias("ein"))
        .distinct()
        .withColumn("is_fetched", F.lit(True))
    )
    profiles = charities.select("ein", "rating", F.lit(True).alias("is_stored"))
    return (
        registered_keys.join(listed_keys, "ein", "left")
        .join(fetched_keys, "ein", "left")
        .join(profiles, "ein", "left")
        .groupBy("state")
        .agg(
            F.count("*").alias("n_registered"),
            F.count("is_listed").alias("n_listed"),
            F.count("is_fetched").alias("n_fetched"),
            F.count("is_stored").alias("n_stored"),
            F.count_if(
                (F.col("rating") > HIGH_RATING_THRESHOLD) & ~F.isnan("rating")
            ).alias("n_high_rated"),
        )
    )


def registry_group_summary(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Aggregate chapters by parent group: member and state counts, total income and mean rating.

    ``largest_ein`` is the member with the highest income, with ties broken by lowest key.
    """
    master = spark.read.parquet(f"{data_dir}/registry_master.parquet")
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )

    # Cast to decimal so that corrupt amounts cannot overflow the sum.
    income = F.col("income_amt").cast("decimal(20)")
    members = (
        master.filter(F.col("ein").isNotNull())
        .groupBy("ein")
        .agg(
            F.max_by(F.struct("group_no", "state", "income_amt"), "row_id").alias(
                "entry"
            )
        )
        .select("ein", "entry.*")
        .filter(F.col("group_no") != NO_GROUP)
    )
    profiles = charities.select("ein", "rating", F.lit(True).alias("is_stored"))
    income_sort_key = F.when(income.isNotNull(), F.struct(-income, "ein"))
    return (
        members.join(profiles, "ein", "left")
        .groupBy("group_no")
        .agg(
            F.count("*").alias("n_members"),
            F.count_distinct("state").alias("n_states"),
            F.sum(income).cast("double").alias("total_income"),
            F.min_by("ein", income_sort_key).alias("largest_ein"),
            F.count("is_stored").alias("n_stored"),
            F.avg(F.when(F.col("rating").between(0, 100), F.col("rating"))).alias(
                "avg_rating"
            ),
        )
    )


def cause_rating_summary(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Return organization counts and the mean and exact median rating for each cause."""
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )
    rating, n = F.col("rating"), F.col("n")
    frequencies = (
        charities.select(
            F.explode(F.array_distinct(F.split("categories", ", "))).alias("cause"),
            F.when(rating.between(0, 100), rating).alias("rating"),
        )
        .filter(F.col("cause") != "")
        .groupBy("cause", "rating")
        .agg(F.count("*").alias("n"))
    )

    # Spark's exact median holds all values of a group in memory, so use the running count instead:
    # the two middle ratings are the first to reach and the first to exceed half of the total.
    n_rated = F.when(rating.isNotNull(), n).otherwise(0)
    mid_offset = 2 * F.col("running_total") - F.col("key_total")
    median = (
        F.min(F.when(mid_offset >= 0, rating)) + F.min(F.when(mid_offset > 0, rating))
    ) / 2
    return (
        with_neighbours(frequencies, "cause", ["rating"], weight=n_rated)
        .groupBy("cause")
        .agg(
            F.sum(n).alias("n_charities"),
            F.sum(n_rated).alias("n_rated"),
            F.sum(F.when(rating > HIGH_RATING_THRESHOLD, n).otherwise(0)).alias(
                "n_high_rated"
            ),
            F.try_divide(F.sum(rating * n), F.sum(n_rated)).alias("avg_rating"),
            median.alias("median_rating"),
        )
    )


def top_rated_by_state_cause(
    spark: SparkSession, data_dir: str, n_places: int = 5, table: str | None = None
) -> DataFrame:
    """Return top-rated organizations per registry state and cause, breaking ties by lowest key."""
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )
    master = spark.read.parquet(f"{data_dir}/registry_master.parquet")

    states = (
        master.groupBy("ein").agg(F.max_by("state", "row_id").alias("state")).dropna()
    )
    # Spark applies the rank limit within each task first, so a large group is never sorted
    # in a single partition.
    rank_window = Window.partitionBy("state", "cause").orderBy(F.desc("rating"), "ein")
    return (
        charities.filter(F.col("rating").between(0, 100))
        .join(states, "ein")
        .withColumn("cause", F.explode(F.array_distinct(F.split("categories", ", "))))
        .filter(F.col("cause") != "")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n_places)
        .select("state", "cause", "place", "ein", "name", "rating")
    )


def peer_rating_percentiles(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Compute each rated organization's percentile rank within its peer group.

    Large organizations consistently rate higher, so peers are grouped by ``sector`` and
    ``income_digits``, which is 0 without a positive income. ``percentile`` is the exact fraction
    of peers with a lower rating, with ties counting half.
    """
    ensure_checkpoint_dir(spark)
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )
    master = spark.read.parquet(f"{data_dir}/registry_master.parquet")

    income = F.col("income_amt")
    peer_group = F.struct(
        F.coalesce(
            F.regexp_substr("ntee_cd", F.lit(r"\A[A-Z]")), F.lit("unknown")
        ).alias("sector"),
        F.when(income > 0, F.length(income.cast("string")))
        .otherwise(0)
        .alias("income_digits"),
    )
    peer_group_by_key = master.groupBy("ein").agg(
        F.max_by(peer_group, "row_id").alias("peers")
    )
    rated = (
        charities.filter(F.col("rating").between(0, 100))
        .join(peer_group_by_key, "ein")
        .select("ein", "peers", "rating", F.pmod(F.hash("ein"), N_SALTS).alias("salt"))
        .checkpoint()
    )

    # Many peers may have the same rating, so count and join back per salt to avoid skew.
    counts = rated.groupBy("peers", "rating", "salt").agg(F.count("*").alias("n"))
    tie_window = Window.partitionBy("peers", "rating")
    midrank = F.max("running_total").over(tie_window) - F.sum("n").over(tie_window) / 2
    ranks = with_neighbours(
        counts, "peers", ["rating", "salt"], weight=F.col("n")
    ).withColumns(
        {"n_peers": F.col("key_total"), "percentile": midrank / F.col("key_total")}
    )
    return rated.join(ranks, ["peers", "rating", "salt"]).select(
        "ein", "peers.*", "rating", "n_peers", "percentile"
    )


def profile_quality_report(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Count the stored profiles failing each data quality check, with the lowest key as an example.

    Only the key and the name are required. Other fields fail only if they contain an invalid
    value, which includes anything that `database.clean_stored_profiles` would repair.
    """
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )

    ein = F.col("ein")
    phone = F.col("phone")
    website = F.col("website")
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    checks = {
        "no_key": ein.isNull() | (ein == ""),
        "malformed_key": (ein != "") & ~ein.rlike(KEY_PATTERN),
        "no_name": F.col("name").isNull() | (F.trim("name") == ""),
        "unusable_phone": (phone != "")
        & ((F.length(digits) != 10) | ~digits.rlike("[1-9]")),
        "unusable_website": (website != "") & ~website.contains("."),
        "address_without_zip": (F.col("address") != "")
        & ~F.col("address").rlike(TRAILING_ZIP_PATTERN),
    }
    for check_name, repair in build_profile_repairs().items():
        checks[check_name] = F.array(*repair.values()) != F.array(*repair)
    check_results = [
        F.struct(
            F.lit(check_name).alias("fault"),
            F.count_if(is_invalid).alias("n_profiles"),
            F.try_divide(F.count_if(is_invalid), F.count("*")).alias("share"),
            F.min(F.when(is_invalid, ein)).alias("example_ein"),
        )
        for check_name, is_invalid in checks.items()
    ]
    return charities.agg(F.array(*check_results).alias("findings")).select(
        F.inline("findings")
    )


def mission_search(
    spark: SparkSession,
    data_dir: str,
    search: str = "tutoring mentor children",
    table: str | None = None,
) -> DataFrame:
    """Compute BM25 scores for the stored missions that contain any term in ``search``.

    Tokens are case-insensitive runs of ASCII letters, without stemming. ``n_terms`` is the number
    of distinct search terms found in a mission.
    """
    terms = sorted({word.lower() for word in re.findall("[A-Za-z]+", search)})
    if not terms:
        raise ValueError(f"There is no word to search for in {search!r}.")
    ensure_checkpoint_dir(spark)
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )

    # Scan the missions once, reusing their lengths and term counts for corpus stats and scoring.
    mission_lower = F.translate(
        "mission", string.ascii_uppercase, string.ascii_lowercase
    )
    n_words = F.array_size("words")
    term_counts = [
        n_words - F.array_size(F.array_remove("words", term)) for term in terms
    ]
    missions = (
        charities.filter(F.col("ein").isNotNull() & F.col("mission").rlike("[A-Za-z]"))
        .withColumn("words", F.regexp_extract_all(mission_lower, F.lit("[a-z]+"), 0))
        .select(
            "ein",
            "name",
            n_words.alias("n_words"),
            F.array(*term_counts).alias("counts"),
        )
        .checkpoint()
    )
    term_freqs = [F.col("counts")[position] for position in range(len(terms))]
    n_missions, avg_doc_length, *doc_freqs = missions.agg(
        F.count("*"), F.avg("n_words"), *[F.count_if(tf > 0) for tf in term_freqs]
    ).first()

    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("n_words") / F.lit(avg_doc_length)
    )
    score = sum(
        math.log(1 + (n_missions - n + 0.5) / (n + 0.5))
        * (BM25_K1 + 1)
        * tf
        / (tf + length_norm)
        for tf, n in zip(term_freqs, doc_freqs)
    )
    n_terms = F.array_size(F.array_remove("counts", 0))
    return missions.filter(n_terms > 0).select(
        "ein", "name", n_terms.alias("n_terms"), score.alias("score")
    )


def approx_income_quantiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentile of income per sector, to set budget bands.

    The sector is the first letter of the activity code. Each estimate is an observed income value
    whose rank is off by at most ``rank_error`` times the sector's size.
    """
    master = spark.read.parquet(f"{data_dir}/registry_master.parquet")
    sector = F.coalesce(
        F.regexp_substr("entry.ntee_cd", F.lit(r"\A[A-Z]")), F.lit("unknown")
    )
    quantiles = F.percentile_approx(
        "entry.income_amt", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        master.filter(F.col("ein").isNotNull())
        .groupBy("ein")
        .agg(F.max_by(F.struct("ntee_cd", "income_amt"), "row_id").alias("entry"))
        .filter(F.col("entry.income_amt").isNotNull())
        .groupBy(sector.alias("sector"))
        .agg(
            F.count("*").alias("n_orgs"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
        )
    )
