"""Extract an organization's profile from its captured rating page.

Page data is embedded in scripts. The JSON-LD block holds the name, website, status and star rating.
The other fields come from *payloads*: JSON for the site's front end, usually nested in a string
literal and often not valid as a whole. Each field is therefore extracted independently, using its
first occurrence at any depth, even if that occurrence has no value.

All parsing uses column expressions that need no shuffle and never fail on a malformed page.
The jobs process *usable* captures, those with a status below 400 and a non-empty body. They
deduplicate after extraction, to shuffle the narrow results rather than the HTML. Jobs whose
results are as wide as the page deduplicate first, and shuffle only the duplicated captures.
"""

import html
import re
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from almoner.functions.json_text import (
    STRICT_JSON,
    STRING_CONTENT,
    decode_string,
    mark_scalars,
    parse_object,
    scalar_value,
    string_value,
)
from almoner.functions.skew import deduplicate_wide_rows, repartition_if_few_splits
from almoner.schemas import PROFILE_FIELDS

# Names, tokens and formats used by the rating site's pages.
JSONLD_TYPE = "application/ld+json"
PAYLOAD_MARKERS = ("orgDetails", "causes")
RATING_MARKER = "ratingDetails"
UNDEFINED = "$undefined"
ADDRESS_PARTS = ("street", "street2", "city", "state", "zip")
ADDRESS_FORMAT = "%s %s, %s %s %s"
FLAG_MEMBERS = {"accepts_gifts": "acceptsGifts", "is_claimed": "isClaimed"}
NAME_HEADING = "h1.charity_header__name"

# Default selectors for `extract_by_tag_and_class`, as `tag` or `tag.class`.
PAGE_ELEMENTS = {
    "title": "title",
    "heading": "h1",
    "place": "p.place",
    "navigation": "nav",
}

# Tags that cannot be nested in themselves, so the next closing tag ends the element.
FLAT_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6", "p", "a", "title")

# An unclosed comment or script extends to the end of the page. This keeps each pattern to a
# single left-to-right scan, even on malformed HTML.
COMMENT = r"!--.*?(?:-->|\z)"
SCRIPT_BODY = r"(?>[^<]*)(?:<(?!/script\s*+>)[^<]*)*+"
SCRIPT = rf"(?is)<(?:{COMMENT}|script(?=[\s>])(?:([^>]*+>{SCRIPT_BODY})</script|.*))"
RAW_TEXT_END = r"[\s>][^<]*(?:<(?!/\1\s*+>)[^<]*)*+(?:<[^>]*>)?"
TAG_END = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""

# A page's payloads are concatenated for searching. JSON allows this character neither inside nor
# between tokens, so no value can span two payloads.
PAYLOAD_SEPARATOR = "\x01"


def extract_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nine profile fields and a validation verdict from each usable capture."""
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).where(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    return parse_profiles(pages.select("seq", "url", "html")).distinct()


def extract_profiles_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract fields as legacy collectors did, to distinguish their bugs from page changes."""
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).where(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    return (
        parse_profiles(pages.select("seq", "html"), compat=True)
        .select("seq", "rating", "categories", "website", "address", "phone", "mission")
        .distinct()
    )


def extract_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the document position, type and raw body of each script in each usable capture."""
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = deduplicate_wide_rows(
        repartition_if_few_splits(captures).where(F.col("status") < 400), "seq"
    )
    script_type = _extract_script_type(F.col("script.attributes"))
    return pages.select(
        "seq", F.posexplode(parse_scripts(F.col("html"))).alias("position", "script")
    ).select("seq", "position", script_type.alias("script_type"), "script.body")


def extract_jsonld(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract name, website, nonprofit status and stars from each usable capture's JSON-LD."""
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).where(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    return (
        pages.withColumn("scripts", parse_scripts(F.col("html")))
        .transform(with_jsonld)
        .select("seq", "block", "name", "ld_url", "nonprofit_status", "review")
        .distinct()
    )


def decode_payloads(
    spark: SparkSession, data_dir: str, markers: Sequence[str] = PAYLOAD_MARKERS
) -> DataFrame:
    """Decode the JSON nested in the scripts that contain all ``markers``.

    ``escaped`` is true if the payload was decoded from a string literal, false for a raw body.
    """
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = deduplicate_wide_rows(
        repartition_if_few_splits(captures).where(F.col("status") < 400), "seq"
    )
    body = F.col("script.body")
    return (
        pages.select(
            "seq",
            F.posexplode(parse_scripts(F.col("html"))).alias("position", "script"),
        )
        .where(_has_markers(body, markers))
        .withColumn("nested", _extract_nested_json(body, markers[0]))
        .select(
            "seq",
            "position",
            F.col("nested").isNotNull().alias("escaped"),
            F.coalesce("nested", body).alias("payload"),
        )
    )


def extract_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract name, website, phone and mission from each usable capture's payloads."""
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).where(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    has_parse_error = F.col("text_broken").alias("broken")
    return (
        pages.withColumn("scripts", parse_scripts(F.col("html")))
        .transform(with_payloads)
        .transform(with_text_fields)
        .select(
            "seq", "payload_name", "payload_url", "phone", "mission", has_parse_error
        )
        .distinct()
    )


def extract_payload_flags(
    spark: SparkSession, data_dir: str, members: Mapping[str, str] = FLAG_MEMBERS
) -> DataFrame:
    """Extract boolean flags from each usable capture's payloads.

    ``members`` maps output columns to JSON keys. Booleans may be quoted or unquoted. A flag is
    null if its first occurrence has any other value.
    """
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).where(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    flags = [
        F.regexp_extract(
            "payload_text", rf'"{re.escape(member)}":(?:("?+)(true|false)\1)?+', 2
        )
        .try_cast("boolean")
        .alias(column)
        for column, member in members.items()
    ]
    return (
        pages.withColumn("scripts", parse_scripts(F.col("html")))
        .transform(with_payloads)
        .select("seq", *flags)
        .distinct()
    )


def extract_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each usable capture's physical address, as parts and as a formatted line."""
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).where(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    return (
        pages.withColumn("scripts", parse_scripts(F.col("html")))
        .transform(with_payloads)
        .transform(with_address)
        .select(
            "seq", *ADDRESS_PARTS, "address", F.col("address_broken").alias("broken")
        )
        .distinct()
    )


def extract_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each usable capture's causes as a comma-separated ``categories`` string."""
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).where(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    return (
        pages.withColumn("scripts", parse_scripts(F.col("html")))
        .transform(with_payloads)
        .transform(with_causes)
        .select("seq", "categories", "n_causes", F.col("causes_broken").alias("broken"))
        .distinct()
    )


def extract_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rating score from each usable capture."""
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).where(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    return (
        pages.withColumn("scripts", parse_scripts(F.col("html")))
        .transform(with_payloads)
        .transform(with_rating)
        .select("seq", "rating")
        .distinct()
    )


def heading_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the organization name from each usable capture's heading."""
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).where(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    pages = pages.select("seq", "url", "html")
    return parse_elements(
        pages, {"name": NAME_HEADING}, skipped_tags=["script"]
    ).distinct()


def extract_by_tag_and_class(
    spark: SparkSession, data_dir: str, elements: Mapping[str, str] = PAGE_ELEMENTS
) -> DataFrame:
    """Extract the text of ``elements`` from the usable captures and the ``pages`` table.

    Returns one row per page, keyed by ``source`` and ``page_id``, with one column per element.
    """
    captures = spark.read.parquet(f"{data_dir}/page_captures.parquet")
    pages = repartition_if_few_splits(captures).where(
        (F.col("status") < 400) & (F.col("html") != "")
    )
    rating_pages = pages.select(
        F.lit("page_captures").alias("source"),
        F.col("seq").alias("page_id"),
        "url",
        "html",
    )
    other_pages = spark.read.parquet(f"{data_dir}/pages.parquet").select(
        F.lit("pages").alias("source"), "page_id", "url", "html"
    )
    return parse_elements(rating_pages.unionByName(other_pages), elements).distinct()


def parse_profiles(
    pages: DataFrame, compat: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Replace the ``html`` column with the nine profile fields and a ``verdict``.

    The verdict is ``parse_error`` if a field was found but is not valid JSON, else ``no_name`` if
    the JSON-LD block has no organization name, else ``valid``. The website comes from JSON-LD,
    falling back to the payload. ``keep`` lists intermediate columns to include in the output.

    ``compat`` reproduces four bugs in legacy collectors:

    - Payloads are stripped of backslashes instead of being decoded.
    - Scores are truncated to integers.
    - A null or undefined address part is rendered as ``None``.
    - The website is null if JSON-LD has one, and otherwise comes only from the payloads before
      the first one with a name.
    """
    parsed = (
        pages.withColumn("scripts", parse_scripts(F.col("html")))
        .transform(with_jsonld)
        .transform(with_payloads, compat)
        .transform(with_text_fields)
        .transform(with_address, compat)
        .transform(with_causes)
        .transform(with_rating, compat)
    )
    if compat:
        payload_has_name = F.transform(
            "payloads", lambda payload: payload.contains('"name":"')
        )
        n_leading_unnamed = (
            F.array_position(F.array_append(payload_has_name, True), True).cast("int")
            - 1
        )
        url_payloads = F.filter(
            F.slice("payloads", 1, n_leading_unnamed),
            lambda payload: payload.contains('"url":"http'),
        )
        url = decode_string(
            _extract_first_string(
                F.try_element_at(url_payloads, F.lit(-1)), "url", "http"
            )
        )
        website = F.when(F.col("ld_url") != "", None).otherwise(
            F.nullif(url, F.lit(UNDEFINED))
        )
    else:
        website = F.when(F.col("ld_url") != "", F.col("ld_url")).otherwise(
            F.col("payload_url")
        )

    has_parse_error = (
        F.col("text_broken") | F.col("address_broken") | F.col("causes_broken")
    )
    has_name = F.col("name") != ""
    verdict = (
        F.when(has_parse_error, "parse_error")
        .when(has_name, "valid")
        .otherwise("no_name")
    )
    # Use a generator to block predicate pushdown. Spark would push a filter on an ordinary column
    # below the projection, duplicating all of its parsing expressions.
    profile = F.inline(F.array(F.struct(*PROFILE_FIELDS, "verdict", *keep)))
    return parsed.withColumns({"website": website, "verdict": verdict}).select(
        *[column for column in pages.columns if column != "html"], profile
    )


def parse_scripts(page_html: Column) -> Column:
    """Return the closed scripts outside comments, in document order, as ``(attributes, body)``."""
    # Comments and unclosed scripts match too, but capture nothing.
    scripts = F.array_remove(F.regexp_extract_all(page_html, F.lit(SCRIPT)), "")
    return F.transform(
        F.transform(scripts, lambda script: F.split(script, ">", 2)),
        lambda parts: F.struct(parts[0].alias("attributes"), parts[1].alias("body")),
    )


def with_jsonld(pages: DataFrame) -> DataFrame:
    """Add ``block``, ``name``, ``ld_url``, ``nonprofit_status`` and ``review`` from ``scripts``.

    Only the first JSON-LD script is parsed. ``block`` is ``missing`` if there is none, ``ok`` if it
    is exactly one JSON object, else ``invalid``. The other columns are null unless it is ``ok``.
    """

    def is_jsonld(script: Column) -> Column:
        attributes = script["attributes"]
        return attributes.contains(JSONLD_TYPE) & (
            _extract_script_type(attributes) == JSONLD_TYPE
        )

    jsonld_scripts = F.filter("scripts", is_jsonld)
    # from_json ignores anything after the first value, so a sentinel detects trailing content.
    # The body cannot spoof the sentinel, because its own keys are all prefixed with "=".
    wrapped_json = F.concat(
        F.lit('{"items":['),
        mark_scalars(F.get(jsonld_scripts, 0)["body"]),
        F.lit(',{"end":true}]}'),
    )
    fields_ddl = (
        "`=name` string, `=url` string, `=nonprofitStatus` string, `=review` string"
    )
    schema = f"items array<struct<{fields_ddl}, `end` boolean>>, rejected string"
    is_fully_parsed = (
        F.col("enclosed.rejected").isNull() & F.get("enclosed.items", 1)["end"]
    )

    organization = F.col("organization")
    review_rating = parse_object(organization["=review"], ["reviewRating"])[
        "reviewRating"
    ]
    block_status = (
        F.when(F.col("enclosed").isNull(), "missing")
        .when(organization.isNull(), "invalid")
        .otherwise("ok")
    )
    return (
        pages.withColumn("enclosed", F.from_json(wrapped_json, schema, STRICT_JSON))
        .withColumn("organization", F.when(is_fully_parsed, F.get("enclosed.items", 0)))
        .withColumn(
            "stars", parse_object(review_rating, ["ratingValue"])["ratingValue"]
        )
        .withColumns(
            {
                "block": block_status,
                "name": scalar_value(organization["=name"]),
                "ld_url": scalar_value(organization["=url"]),
                "nonprofit_status": scalar_value(organization["=nonprofitStatus"]),
                "review": scalar_value(F.col("stars")),
            }
        )
    )


def with_payloads(pages: DataFrame, compat: bool = False) -> DataFrame:
    """Add the ``payloads`` decoded from ``scripts``, and their concatenation ``payload_text``."""

    def decode_payload(body: Column) -> Column:
        if compat:
            return F.replace(body, F.lit("\\"))
        return F.coalesce(_extract_nested_json(body, PAYLOAD_MARKERS[0]), body)

    bodies = F.filter("scripts.body", lambda body: _has_markers(body, PAYLOAD_MARKERS))
    return pages.withColumn("payloads", F.transform(bodies, decode_payload)).withColumn(
        "payload_text", F.array_join("payloads", PAYLOAD_SEPARATOR)
    )


def with_text_fields(pages: DataFrame) -> DataFrame:
    """Add ``payload_name``, ``payload_url``, ``phone`` and ``mission`` from ``payload_text``.

    Each is the first string value for its JSON key; the URL must also start with ``http``.
    ``text_broken`` is true if any of these strings is invalid or unterminated.
    """
    text = F.col("payload_text")
    literals = {
        "payload_name": _extract_first_string(text, "name"),
        "payload_url": _extract_first_string(text, "url", starting_with="http"),
        "phone": _extract_first_string(text, "phone"),
        "mission": _extract_first_string(text, "mission"),
    }
    decoded = {name: decode_string(F.col(f"{name}_json")) for name in literals}
    decode_failures = [
        F.col(f"{name}_json").isNotNull() & F.col(name).isNull() for name in literals
    ]
    return (
        pages.withColumns(
            {f"{name}_json": literal for name, literal in literals.items()}
        )
        .withColumns(decoded)
        .withColumn("text_broken", F.array_contains(F.array(*decode_failures), True))
        .withColumns(
            {name: F.when(F.col(name) != UNDEFINED, F.col(name)) for name in literals}
        )
    )


def with_address(pages: DataFrame, compat: bool = False) -> DataFrame:
    """Add the `ADDRESS_PARTS`, formatted ``address`` and ``address_broken`` from ``payload_text``.

    The formatted address keeps its separators when a part is missing. Without a valid address
    object, the parts and the formatted address are null.
    """
    address_json = _extract_first_container(
        F.col("payload_text"), "addressPhysical", "{", "}"
    )
    members = F.col("address_members")
    is_valid = members.isNotNull() & members["rejected"].isNull()

    def decode_part(marked_scalar: Column) -> Column:
        return (
            F.when(marked_scalar.isin("true=", "false="), None)
            .when(
                marked_scalar.isin("null=", f"={UNDEFINED}"), "None" if compat else None
            )
            .otherwise(scalar_value(marked_scalar))
        )

    parts = F.transform(
        F.array(*[f"address_members.{name}" for name in ADDRESS_PARTS]), decode_part
    )
    blank = F.lit("")
    address_line = F.format_string(
        ADDRESS_FORMAT, *[F.coalesce(name, blank) for name in ADDRESS_PARTS]
    )
    return (
        pages.withColumn(
            "address_members", parse_object(mark_scalars(address_json), ADDRESS_PARTS)
        )
        .withColumn("address_parts", F.when(is_valid, parts))
        .withColumns(
            {name: F.get("address_parts", i) for i, name in enumerate(ADDRESS_PARTS)}
        )
        .withColumns(
            {
                "address": F.when(is_valid, address_line),
                "address_broken": members["rejected"].isNotNull(),
            }
        )
    )


def with_causes(pages: DataFrame) -> DataFrame:
    """Add ``categories``, ``n_causes`` and ``causes_broken`` from ``payload_text``.

    Unnamed causes are skipped. ``categories`` is an empty string for an empty list, and null for
    a missing or invalid one.
    """
    causes_json = F.col("causes_json")
    causes = F.from_json(mark_scalars(causes_json), "array<string>", STRICT_JSON)
    names = F.transform(causes, lambda cause: parse_object(cause, ["name"])["name"])
    valid_names = F.filter(
        F.transform(names, string_value), lambda name: name != UNDEFINED
    )
    return (
        pages.withColumn(
            "causes_json",
            _extract_first_container(F.col("payload_text"), "causes", "[", "]"),
        )
        .withColumn("cause_names", valid_names)
        .withColumns(
            {
                "categories": F.array_join("cause_names", ", "),
                "n_causes": F.array_size("cause_names"),
                "causes_broken": (causes_json != "") & F.col("cause_names").isNull(),
            }
        )
    )


def with_rating(pages: DataFrame, compat: bool = False) -> DataFrame:
    """Add ``rating``: the first unsigned, unquoted score in the ``payloads`` that have a rating."""
    rating_payloads = F.filter(
        "payloads", lambda payload: payload.contains(RATING_MARKER)
    )
    number_pattern = r"[0-9]++" if compat else r"[0-9]++(?:\.[0-9]++)?+"
    score = F.regexp_extract(
        F.array_join(rating_payloads, PAYLOAD_SEPARATOR),
        rf'"score":\s*+({number_pattern})',
        1,
    )
    return pages.withColumn("rating", score.try_cast("double"))


def parse_elements(
    pages: DataFrame,
    elements: Mapping[str, str],
    skipped_tags: Sequence[str] = ("script", "style"),
) -> DataFrame:
    """Replace the ``html`` column with the text of ``elements``, each a ``tag`` or ``tag.class``.

    Uses the first match outside comments and ``skipped_tags``. Its inner tags are removed,
    character entities are decoded once and surrounding whitespace is trimmed. The text is
    null if the element is missing or unclosed.
    """
    skip_pattern = f"(?is)<(?:{COMMENT}|({'|'.join(skipped_tags)}){RAW_TEXT_END})"
    # Replace skipped content with a placeholder tag so the surrounding text cannot form a new tag.
    parsed = pages.withColumn("markup", F.regexp_replace("html", skip_pattern, "<x>"))
    text_columns = []
    for position, (column, selector) in enumerate(elements.items()):
        if not re.fullmatch(r"""[A-Za-z][A-Za-z0-9-]*(\.[^\s"']+)?""", selector):
            raise ValueError(f"{selector!r} is neither a tag nor a tag with one class.")
        tag, _, css_class = selector.partition(".")
        open_tag, close_tag = rf"<(?i:{tag})(?=[\s/>])", rf"</(?i:{tag})\s*+>"
        class_lookahead = ""
        if css_class:
            token = re.escape(css_class)
            value_pattern = rf""""(?:[^"]*?\s)?{token}[\s"]|'(?:[^']*?\s)?{token}[\s']|{token}[\s>]"""
            class_lookahead = rf"(?={_build_attribute_prefix_pattern('class', stops='<>')}\s*+=\s*+(?:{value_pattern}))"

        # Split the markup after the opening tag on closing tags. The element spans the first
        # segment, plus one more for each nested opening tag of the same name within that span.
        remaining_markup = F.regexp_extract(
            "markup", f"{open_tag}{class_lookahead}{TAG_END}((?s:.*))", 1
        )
        parsed = parsed.withColumn(
            f"pieces_{position}", F.split(remaining_markup, close_tag)
        )
        segments = F.col(f"pieces_{position}")
        n_inner_segments = F.lit(1)
        if tag.lower() not in FLAT_TAGS:
            n_inner_segments = F.aggregate(
                F.sequence(F.lit(0), F.array_size(segments) - 1),
                n_inner_segments,
                lambda acc, i: F.when(i >= acc, acc).otherwise(
                    acc + F.regexp_count(F.get(segments, i), F.lit(open_tag))
                ),
            )
        inner_html = F.array_join(F.slice(segments, 1, n_inner_segments), "<x>")
        text = F.regexp_replace(inner_html, f"</?+[A-Za-z]{TAG_END}", "")
        decoded = _decode_entities(
            F.when(n_inner_segments < F.array_size(segments), text)
        )
        text_columns.append(
            F.regexp_replace(decoded, r"(?U)\A\s++|(?<!\s)\s++\z", "").alias(column)
        )
    return parsed.select(
        *[column for column in pages.columns if column != "html"], *text_columns
    )


@F.pandas_udf(StringType())
def _decode_entities(texts: pd.Series) -> pd.Series:
    """Decode HTML entities in Python, since Spark has no table of the 2,000 named entities."""
    # Truncate to stay within Python's int conversion limit; eight digits already exceed Unicode.
    truncated = texts.str.replace(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", regex=True)
    return truncated.map(html.unescape, na_action="ignore").astype(object)


def _build_attribute_prefix_pattern(name: str, stops: str = ">") -> str:
    """Build a regex for a tag's attributes up to and including the first attribute name ``name``.

    The match fails at any unquoted character in ``stops``.
    """
    name_pattern = rf"(?i:{name})(?![^\s=/>])"
    value_pattern = rf""""[^"]*+"|'[^']*+'|[^\s{stops}]*+"""
    other_attribute = (
        rf"(?!{name_pattern})[^\s=/{stops}]++(?:\s*+=\s*+(?:{value_pattern}))?+"
    )
    return rf"(?:[\s=/]++|{other_attribute})*+{name_pattern}"


def _extract_script_type(attributes: Column) -> Column:
    """Return the raw value of the first ``type`` attribute, quoted or not, or null if absent."""
    prefix_pattern = rf"\A{_build_attribute_prefix_pattern('type')}"
    value_pattern = r"""(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?+"""
    type_value = F.regexp_replace(
        attributes, f"{prefix_pattern}{value_pattern}(?s:.*)", "$1$2$3"
    )
    return F.when(attributes.rlike(prefix_pattern), type_value)


def _has_markers(body: Column, markers: Sequence[str]) -> Column:
    contains_all = body.contains(markers[0])
    for marker in markers[1:]:
        contains_all &= body.contains(marker)
    return contains_all


def _extract_nested_json(body: Column, member: str) -> Column:
    """Decode the body's first string literal once, if ``member`` occurs in escaped quotes."""
    from_first_quote = F.substr(body, F.instr(body, '"'))
    return F.when(body.contains(f'\\"{member}\\"'), decode_string(from_first_quote))


def _extract_first_string(text: Column, member: str, starting_with: str = "") -> Column:
    """Return the first string literal for the key ``member``, valid or not, or null if absent."""
    pattern = f'"{member}":("{starting_with}{STRING_CONTENT}"?)'
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)


def _extract_first_container(
    text: Column, member: str, open_bracket: str, close_bracket: str
) -> Column:
    """Return text starting at the first object or array for the key ``member``; empty if absent.

    A container with no nested containers of the same type is extracted exactly. Otherwise the
    remaining text is included, and the JSON parser finds where the container ends.
    """
    left = re.escape(open_bracket)
    right = re.escape(close_bracket)
    flat_pattern = rf'{left}(?:[^"{left}{right}]+|"{STRING_CONTENT}")*+{right}'
    return F.regexp_extract(text, f'"{member}":({flat_pattern}|{left}(?s:.*))', 1)
