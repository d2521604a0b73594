"""Graph algorithms over page redirects, page links and related organizations.

Each job iterates a join until convergence and checkpoints after every iteration. A high-degree
node, such as the page that all retired pages redirect to, may account for a large share of the
edges, so joins prone to this skew are salted.
"""

import re
import string
from collections import defaultdict
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.skew import N_SALTS, fits_broadcast
from almoner.schemas import BASE_URL, KEY_PATTERN, PAGE_PATH
from almoner.workspace import ensure_checkpoint_dir, new_work_dir

REDIRECT_STATUSES = (301, 302, 303, 307, 308)

# Approximate bucket size for the unvisited keys of a breadth-first search.
KEYS_PER_BUCKET = 1_000_000

# Placeholders for missing contact details, ignored when matching organizations.
PLACEHOLDER_PHONE = "0000000000"
PLACEHOLDER_WEBSITE = "social.example.com"


def resolve_redirects(
    spark: SparkSession, data_dir: str, max_hops: int = 30, base_url: str = BASE_URL
) -> DataFrame:
    """Resolve each URL whose latest capture is a redirect to its final URL.

    ``outcome`` describes the destination: a ``page``, a ``failed`` fetch or ``uncaptured``. It
    is ``too_many``, with a null final URL, for a cycle or a chain longer than ``max_hops``.
    """
    ensure_checkpoint_dir(spark)
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")

    location = F.col("redirect_to")
    is_redirect = F.col("status").isin(*REDIRECT_STATUSES) & (location != "")
    target = F.when(location.rlike(r"\Ahttps?://"), location).otherwise(
        F.concat(F.lit(base_url), location)
    )
    outcome = (
        F.when(is_redirect, None)
        .when((F.col("status") < 400) & (F.col("html") != ""), "page")
        .otherwise("failed")
    )
    response = F.struct(
        F.when(is_redirect, target).alias("target"), outcome.alias("outcome")
    )
    latest_responses = (
        captures.select("url", "seq", response.alias("answer"))
        .groupBy("url")
        .agg(F.max_by("answer", "seq").alias("answer"))
        .select("url", "answer.*")
        .checkpoint()
    )

    # Pointer jumping: a path runs from `url` to `reached`, with a null outcome while `reached`
    # still redirects. The first iteration looks up the response for `reached`. Each later one
    # appends the path that starts there, doubling the number of hops covered.
    paths = latest_responses.filter(F.col("outcome").isNull()).select(
        "url", F.col("target").alias("reached"), F.lit(1).alias("hops"), "outcome"
    )
    path_suffixes = latest_responses.withColumns(
        {"reached": F.col("url"), "hops": F.lit(0)}
    )
    for _ in range(1 + (max_hops - 1).bit_length()):
        unresolved = paths.filter(F.col("outcome").isNull()).withColumn(
            "salt", F.pmod(F.hash("url"), N_SALTS)
        )
        if unresolved.isEmpty():
            break
        suffix_lookup = path_suffixes.select(
            F.col("url").alias("reached"),
            F.struct("reached", "hops", "outcome").alias("sequel"),
        )
        salted_lookup = (
            unresolved.select("reached", "salt")
            .distinct()
            .join(suffix_lookup, "reached")
        )
        extended = unresolved.join(salted_lookup, ["reached", "salt"], "left").select(
            "url",
            F.coalesce("sequel.reached", "reached").alias("reached"),
            (F.col("hops") + F.coalesce("sequel.hops", F.lit(0))).alias("hops"),
            F.nvl2("sequel", "sequel.outcome", F.lit("uncaptured")).alias("outcome"),
        )
        resolved = paths.filter(F.col("outcome").isNotNull())
        # Rebalance so the partition count does not grow with every union.
        paths = path_suffixes = (
            resolved.unionByName(extended).hint("rebalance").checkpoint()
        )

    is_resolved = F.col("outcome").isNotNull() & (F.col("hops") <= max_hops)
    return paths.select(
        "url",
        F.when(is_resolved, F.col("outcome")).otherwise("too_many").alias("outcome"),
        F.when(is_resolved, F.col("reached")).alias("final_url"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def moved_charities(
    spark: SparkSession,
    data_dir: str,
    base_url: str = BASE_URL,
    table: str | None = None,
) -> DataFrame:
    """Return stored profiles whose page now redirects to the live page of another key, ``new_ein``.

    These organizations have merged or were assigned a new key. If ``new_is_stored`` is true, the
    table contains the organization under both keys.
    """
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )

    page_url_pattern = rf"\A{re.escape(base_url + PAGE_PATH)}([0-9]{{9}})\z"
    key_redirects = (
        resolve_redirects(spark, data_dir, base_url=base_url)
        .filter(F.col("outcome") == "page")
        .filter(
            F.col("url").rlike(page_url_pattern)
            & F.col("final_url").rlike(page_url_pattern)
        )
        .select(
            F.regexp_extract("url", page_url_pattern, 1).alias("ein"),
            F.regexp_extract("final_url", page_url_pattern, 1).alias("new_ein"),
            F.pmod(F.hash("url"), N_SALTS).alias("salt"),
        )
    )
    stored_keys = charities.select(
        F.col("ein").alias("new_ein"), F.lit(True).alias("new_is_stored")
    )
    salted_lookup = (
        key_redirects.select("new_ein", "salt").distinct().join(stored_keys, "new_ein")
    )
    return (
        key_redirects.join(salted_lookup, ["new_ein", "salt"], "left")
        .join(charities, "ein")
        .select("ein", "name", "new_ein", "new_is_stored")
        .fillna({"new_is_stored": False})
    )


def discover_linked_keys(
    spark: SparkSession,
    data_dir: str,
    base_url: str = BASE_URL,
    table: str | None = None,
) -> DataFrame:
    """Find new keys by breadth-first search over page links, starting from the stored keys.

    Links come from each key's latest usable capture. ``hops`` is the shortest path length, and
    ``via_ein`` the smallest predecessor key on such a path. Visited keys and their links are
    removed from the unvisited table, so no page is expanded twice, and each level reads only
    the buckets of that table that its links point to.
    """
    work_dir = new_work_dir(spark, "discovery")
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )

    url_prefix = base_url + PAGE_PATH
    link_pattern = rf'href="(?:{re.escape(base_url)})?+{PAGE_PATH}([0-9]{{9}})"'
    links = (
        captures.filter(F.col("url").startswith(url_prefix))
        .filter((F.col("status") < 400) & (F.col("html") != ""))
        .select(
            F.substr("url", F.lit(len(url_prefix) + 1)).alias("ein"),
            "seq",
            F.array_distinct(F.regexp_extract_all("html", F.lit(link_pattern))).alias(
                "targets"
            ),
        )
        .filter(F.col("ein").rlike(KEY_PATTERN))
        .groupBy("ein")
        .agg(F.max_by("targets", "seq").alias("targets"))
        .checkpoint()
    )
    seed_keys = charities.select("ein", F.lit(True).alias("is_reached")).dropna()
    n_buckets = links.count() // KEYS_PER_BUCKET + 1
    is_reached = F.col("is_reached")
    bucket = F.pmod(F.xxhash64("ein"), n_buckets).cast("int").alias("bucket")
    keys = (
        links.select(F.explode("targets").alias("ein"))
        .distinct()
        .join(links, "ein", "full")
        .join(seed_keys, "ein", "left")
        .select(
            "ein", "targets", F.when(is_reached, F.col("ein")).alias("via_ein"), bucket
        )
    )

    # Each level rewrites only the affected buckets, partitioned into visited and unvisited keys.
    levels = []
    level_by_bucket = dict.fromkeys(range(n_buckets), 0)
    for hops in count():
        keys = keys.withColumn("is_reached", F.col("via_ein").isNotNull())
        level_dir = f"{work_dir}/hops={hops}"
        keys.hint("rebalance", "bucket").write.parquet(
            level_dir, partitionBy=["is_reached", "bucket"]
        )
        levels.append(spark.read.schema(keys.schema).parquet(level_dir))
        candidates = (
            levels[hops]
            .filter(is_reached)
            .select(F.col("ein").alias("via_ein"), F.explode("targets").alias("ein"))
            .groupBy("ein")
            .agg(F.min("via_ein").alias("via_ein"))
            .checkpoint()
        )
        affected_buckets_by_level = defaultdict(list)
        for (bucket_id,) in candidates.select(bucket).distinct().collect():
            affected_buckets_by_level[level_by_bucket[bucket_id]].append(bucket_id)
            level_by_bucket[bucket_id] = hops + 1
        if not affected_buckets_by_level:
            break
        unvisited_dfs = [
            levels[level].filter(~is_reached & F.col("bucket").isin(bucket_ids))
            for level, bucket_ids in affected_buckets_by_level.items()
        ]
        keys = (
            reduce(DataFrame.union, unvisited_dfs)
            .select("ein", "targets", "bucket")
            .join(
                F.broadcast(candidates) if fits_broadcast(candidates) else candidates,
                "ein",
                "left",
            )
        )

    schema = "ein string, via_ein string, hops int, is_reached boolean, bucket int"
    discovered = (
        spark.read.schema(schema)
        .parquet(work_dir)
        .filter(is_reached & (F.col("hops") > 0))
    )
    return discovered.select("ein", "hops", "via_ein")


def related_charity_groups(
    spark: SparkSession, data_dir: str, table: str | None = None
) -> DataFrame:
    """Group stored organizations that are connected by shared phone numbers or websites.

    Contact details are normalized first, and placeholders are ignored. Grouping is transitive.
    Each key gets the minimum key of its group as ``group_ein``, along with the ``group_size``.
    """
    ensure_checkpoint_dir(spark)
    charities = (
        spark.table(table)
        if table
        else spark.read.parquet(f"{data_dir}/charities.parquet")
    )
    keyed_charities = charities.filter(F.col("ein").isNotNull())

    phone_digits = F.regexp_replace("phone", "[^0-9]+", "")
    lowercase_site = F.translate(
        "website", string.ascii_uppercase, string.ascii_lowercase
    )
    site = F.rtrim(
        F.regexp_replace(lowercase_site, r"\A(https?://)?(www\.)?", ""), F.lit("/")
    )
    is_valid_phone = (F.length(phone_digits) == 10) & (
        phone_digits != PLACEHOLDER_PHONE
    )
    phone_key = F.when(is_valid_phone, F.concat(F.lit("phone:"), phone_digits))
    site_key = F.when(
        ~site.isin("", PLACEHOLDER_WEBSITE), F.concat(F.lit("site:"), site)
    )
    match_keys = keyed_charities.select(
        F.explode(F.array(phone_key, site_key)), "ein"
    ).dropna()

    # Link each organization to the minimum EIN with the same match key. This yields the same
    # components as linking all pairs, with at most two edges per organization.
    matches = with_min_neighbour(match_keys.toDF("node", "neighbour"))
    roots = connected_components(
        matches.select("neighbour", "lowest").toDF("node", "neighbour")
    )

    members = (
        keyed_charities.select("ein")
        .join(roots.withColumnRenamed("node", "ein"), "ein", "left")
        .select("ein", F.coalesce("root", "ein").alias("group_ein"))
        .withColumn("salt", F.pmod(F.hash("ein"), N_SALTS))
    )
    group_sizes = members.groupBy("group_ein", "salt").agg(
        F.sum(F.count("*")).over(Window.partitionBy("group_ein")).alias("group_size")
    )
    return members.join(group_sizes, ["group_ein", "salt"]).select(
        "ein", "group_ein", "group_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node of its connected component.

    Input edges must satisfy ``neighbour <= node``. Large-star and small-star steps alternate
    until every component is a star, with an iteration count roughly logarithmic in the
    component size (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    min_neighbour = F.col("lowest")
    reversed_edge = F.struct(neighbour.alias("node"), node.alias("neighbour"))
    # In a star, a node with a smaller neighbour has no other neighbours.
    violates_star = (min_neighbour < node) & (neighbour != min_neighbour)
    while True:
        distinct_edges = edges.filter(node != neighbour).distinct()
        symmetric_edges = distinct_edges.select(
            F.inline(F.array(F.struct(node, neighbour), reversed_edge))
        )
        edges_with_min = with_min_neighbour(symmetric_edges).filter(
            (neighbour > node) | violates_star
        )
        edges_with_min = edges_with_min.checkpoint()

        # Large-star: link each node's larger neighbours to the minimum of it and its neighbours.
        edges = edges_with_min.filter(neighbour > node).select(
            neighbour.alias("node"), F.least(node, min_neighbour).alias("neighbour")
        )
        if edges_with_min.filter(violates_star).isEmpty():
            return edges.withColumnRenamed("neighbour", "root")

        # Small-star: link each node and its other smaller neighbours to its minimum neighbour.
        source_node = F.when(neighbour == min_neighbour, node).otherwise(neighbour)
        edges = with_min_neighbour(edges).select(
            source_node.alias("node"), min_neighbour.alias("neighbour")
        )


def with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour to its edges as ``lowest``, salting to mitigate skew."""
    salted_edges = edges.withColumn("salt", F.pmod(F.hash("neighbour"), N_SALTS))
    min_neighbours = salted_edges.groupBy("node", "salt").agg(
        F.min(F.min("neighbour")).over(Window.partitionBy("node")).alias("lowest")
    )
    return salted_edges.join(min_neighbours, ["node", "salt"])
