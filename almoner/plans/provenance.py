"""Trace the provenance of each stored value before a refresh overwrites it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.skew import split_by_bloom_filter, repartition_if_few_splits
from almoner.operators.extraction import parse_profiles
from almoner.schemas import BASE_URL, PAGE_PATH, PROFILE_FIELDS
from almoner.sources.tables import create_scratch_table
from almoner.workspace import ensure_checkpoint_dir

# Fields that legacy collectors parsed differently.
COMPAT_SENSITIVE_FIELDS = (
    "rating",
    "categories",
    "website",
    "address",
    "phone",
    "mission",
)


def trace_field_provenance(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    base_url: str = BASE_URL,
) -> DataFrame:
    """Return the ``origin`` of each ``field`` of every profile with a non-null key. Read-only.

    Each value is compared with its key's valid captures and gets the first origin that applies:

    - ``no_page``: the key has no valid capture.
    - ``current``: the value matches the latest capture.
    - ``outdated``: it matches an older capture.
    - ``quirk``: it matches a legacy collector's parse of one of the captures.
    - ``missing``: it is null.
    - ``unexplained``: it matches no capture, so it is probably a manual edit.

    ``seq`` identifies the latest capture that matches the value under that rule.
    """
    table = table or create_scratch_table(spark, f"{data_dir}/charities.parquet")
    ensure_checkpoint_dir(spark)
    spark.catalog.refreshTable(table)
    stored = spark.table(table).filter(F.col("ein").isNotNull())
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")

    prefix = base_url + PAGE_PATH
    pages = captures.filter(
        F.col("url").startswith(prefix)
        & (F.col("status") < 400)
        & (F.col("html") != "")
    ).select(F.substr("url", F.lit(len(prefix) + 1)).alias("ein"), "seq", "html")
    pages, _ = split_by_bloom_filter(pages, stored.select("ein").checkpoint(), "ein")

    # Parse each page in default and compat mode within the same stage. Partial aggregation
    # deduplicates each key's values before the shuffle, however often its page was captured.
    valid_pages = (
        parse_profiles(
            repartition_if_few_splits(pages, scan=captures).withColumn(
                "body", F.col("html")
            )
        )
        .filter(F.col("verdict") == "valid")
        .select(
            "ein",
            "seq",
            F.col("body").alias("html"),
            _field_value_structs(PROFILE_FIELDS).alias("read"),
        )
    )
    parsed_values = F.concat("read", _field_value_structs(COMPAT_SENSITIVE_FIELDS))
    is_compat_value = F.col("place") >= len(PROFILE_FIELDS)
    observed_values = (
        parse_profiles(valid_pages, compat=True)
        .select("ein", "seq", F.posexplode(parsed_values).alias("place", "reading"))
        .groupBy("ein", "reading")
        .agg(
            F.max(F.when(~is_compat_value, F.col("seq"))).alias("read_seq"),
            F.max(F.when(is_compat_value, F.col("seq"))).alias("quirk_seq"),
        )
        .checkpoint()
    )
    latest_seqs = observed_values.groupBy("ein").agg(
        F.max("read_seq").alias("newest_seq")
    )

    origin = (
        F.when(F.col("newest_seq").isNull(), "no_page")
        .when(F.col("read_seq") == F.col("newest_seq"), "current")
        .when(F.col("read_seq").isNotNull(), "outdated")
        .when(F.col("quirk_seq").isNotNull(), "quirk")
        .when(F.col("reading.value").isNull(), "missing")
        .otherwise("unexplained")
    )
    return (
        stored.join(latest_seqs, "ein", "left")
        .select(
            "ein",
            "newest_seq",
            F.explode(_field_value_structs(PROFILE_FIELDS)).alias("reading"),
        )
        .join(observed_values, ["ein", "reading"], "left")
        .select(
            "ein",
            "reading.field",
            origin.alias("origin"),
            F.coalesce("read_seq", "quirk_seq").alias("seq"),
        )
    )


def _field_value_structs(fields: tuple[str, ...]) -> Column:
    """Build an array of (``field``, ``value``) structs, in which null values compare equal."""

    def to_string(field: str) -> Column:
        # Adding 0.0 normalizes -0.0 to 0.0, so the two equal numbers cast to the same string.
        return (
            (F.col(field) + 0.0).cast("string") if field == "rating" else F.col(field)
        )

    return F.array(
        *[
            F.struct(F.lit(f).alias("field"), to_string(f).alias("value"))
            for f in fields
        ]
    )
