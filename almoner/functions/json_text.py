"""Parse JSON of unknown schema with ``from_json``, preserving each value's original form.

When parsing to a string, ``from_json`` turns ``4.50`` into ``4.5`` and returns the same text for
the array ``[1]`` as for the string ``"[1]"``. `mark_scalars` therefore rewrites every scalar as a
string with a type marker:

    {"name": "Alpha", "stars": 4.50, "url": null}
    {"=name": "=Alpha", "=stars": "4.50=", "=url": "null="}

Valid JSON stays valid and invalid JSON stays invalid. `parse_object` parses marked JSON one nesting
level at a time, and the ``*_value`` functions strip the markers from the resulting scalars.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the body of a string literal. Possessive quantifiers let Java match long values without
# recursion.
STRING_CONTENT = r'(?>[^"\\]*)(?:\\(?s:.)[^"\\]*)*+'
NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"

# `from_json` options that enforce standard JSON. Corrupt records go to the `rejected` field.
STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def decode_string(text: Column) -> Column:
    """Decode the JSON string at the start of ``text``; null if it is invalid or unterminated."""
    return F.try_parse_json(text).cast("string")


def mark_scalars(json: Column) -> Column:
    """Add a type marker to every scalar and field name in ``json``."""
    quoted_pattern = rf'"({STRING_CONTENT})(?:"|\\?\z)'
    unquoted_pattern = rf"(?=[-0-9tfn])(?<![0-9])({NUMBER}|true|false|null)(?!\s*+:)"
    return F.regexp_replace(json, f"{quoted_pattern}|{unquoted_pattern}", '"$2=$1"')


def parse_object(marked: Column, field_names: Sequence[str]) -> Column:
    """Parse the object at the start of ``marked`` into a struct of ``field_names``.

    Values keep their markers. The struct also has a ``rejected`` field, which is null if the object
    is valid. For duplicate keys, the last value is used. Empty input returns null.
    """
    marked_fields = ", ".join(f"`={name}` string" for name in field_names)
    plain_fields = ", ".join(f"`{name}` string" for name in field_names)
    parsed = F.from_json(marked, f"{marked_fields}, rejected string", STRICT_JSON)
    return parsed.cast(f"struct<{plain_fields}, rejected string>")


def string_value(marked: Column) -> Column:
    """Return the text of a marked string, or null for any other value."""
    return F.when(marked.startswith("="), F.substr(marked, F.lit(2)))


def scalar_value(marked: Column) -> Column:
    """Return the text of a marked string, or a number or boolean as written; otherwise null."""
    is_unquoted = marked.endswith("=") & (marked != "null=")
    return string_value(marked).when(is_unquoted, F.substring_index(marked, "=", 1))
