"""Reference page parser that computes expected values with a character scan and Python's json."""

import json
import re
from functools import cache
from html.parser import HTMLParser

from almoner.schemas import PROFILE_FIELDS
from tests.support import PAGE_URL, read_table

ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
INVALID = object()


class RawJsonNumber(str):
    """A JSON number stored as its original source text."""


def refuse(constant):
    raise ValueError(constant)


DECODER = json.JSONDecoder(
    parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=refuse
)


def decode_json_at(text, start):
    try:
        return DECODER.raw_decode(text, start)[0]
    except ValueError:
        return INVALID


def extract_scripts(page):
    scripts, offset = [], 0
    while (offset := page.find("<", offset)) >= 0:
        if page.startswith("<!--", offset):
            offset = page.find("-->", offset + 4)
            if offset < 0:
                break
        elif re.match(r"(?ai)<script[\s>]", page[offset : offset + 8]):
            tag_end = page.find(">", offset)
            closing_tag = re.compile(r"(?ai)</script\s*>").search(page, tag_end + 1)
            if tag_end < 0 or not closing_tag:
                break
            attributes = ATTRIBUTE_PATTERN.findall(page[offset + 7 : tag_end])
            types = [
                "".join(value) for name, *value in attributes if name.lower() == "type"
            ]
            scripts.append(
                (types[0] if types else None, page[tag_end + 1 : closing_tag.start()])
            )
            offset = closing_tag.end()
        else:
            offset += 1
    return scripts


def extract_payloads(page):
    for position, (_, body) in enumerate(extract_scripts(page)):
        if "orgDetails" in body and "causes" in body:
            decoded = (
                decode_json_at(body, body.index('"'))
                if '\\"orgDetails\\"' in body
                else INVALID
            )
            escaped = decoded is not INVALID
            payload = decoded if escaped else body
            yield {
                "position": position,
                "escaped": escaped,
                "payload": payload,
                "body": body,
            }


def parse_jsonld(page):
    bodies = [
        body
        for script_type, body in extract_scripts(page)
        if script_type == "application/ld+json"
    ]
    try:
        block = DECODER.decode(bodies[0]) if bodies else None
    except ValueError:
        block = None

    def get_scalar_text(*path):
        value = block
        for key in path:
            value = value.get(key) if isinstance(value, dict) else None
        if isinstance(value, bool):
            return json.dumps(value)
        return str(value) if isinstance(value, str) else None

    return {
        "block": (
            "ok" if isinstance(block, dict) else "invalid" if bodies else "missing"
        ),
        "name": get_scalar_text("name"),
        "ld_url": get_scalar_text("url"),
        "nonprofit_status": get_scalar_text("nonprofitStatus"),
        "review": get_scalar_text("review", "reviewRating", "ratingValue"),
    }


def find_first_member(payloads, key, value_prefix):
    for payload in payloads:
        offset = payload.find(f'"{key}":{value_prefix}')
        if offset >= 0:
            return decode_json_at(payload, offset + len(key) + 3)
    return None


def string_or_none(value):
    return str(value) if isinstance(value, str) and value != "$undefined" else None


def parse_flag(payloads, key):
    remainder = next(
        (
            payload.partition(f'"{key}":')[2]
            for payload in payloads
            if f'"{key}":' in payload
        ),
        "",
    )
    if remainder.startswith(("true", '"true"')):
        return True
    return False if remainder.startswith(("false", '"false"')) else None


@cache
def fields(page, compat=False):
    """Return the expected value of every field the extraction jobs read from ``page``."""
    payloads = [
        p["body"].replace("\\", "") if compat else p["payload"]
        for p in extract_payloads(page)
    ]
    record = parse_jsonld(page)

    string_fields = {
        "payload_name": find_first_member(payloads, "name", '"'),
        "payload_url": find_first_member(payloads, "url", '"http'),
        "phone": find_first_member(payloads, "phone", '"'),
        "mission": find_first_member(payloads, "mission", '"'),
    }
    record.update(
        {name: string_or_none(value) for name, value in string_fields.items()}
    )
    record.update(
        accepts_gifts=parse_flag(payloads, "acceptsGifts"),
        is_claimed=parse_flag(payloads, "isClaimed"),
    )

    address = find_first_member(payloads, "addressPhysical", "{")
    address_fields = address if isinstance(address, dict) else {}
    formatted_parts = []
    for part in ("street", "street2", "city", "state", "zip"):
        record[part] = string_or_none(address_fields.get(part))
        is_null = address_fields.get(part, "") in (None, "$undefined")
        formatted_parts.append("None" if compat and is_null else record[part] or "")
    record["address"] = (
        "{} {}, {} {} {}".format(*formatted_parts)
        if isinstance(address, dict)
        else None
    )

    causes = find_first_member(payloads, "causes", "[")
    record.update(categories=None, n_causes=None)
    if isinstance(causes, list):
        names = [cause.get("name") for cause in causes if isinstance(cause, dict)]
        names = [name for name in names if type(name) is str and name != "$undefined"]
        record.update(categories=", ".join(names), n_causes=len(names))

    rating_payloads = [payload for payload in payloads if "ratingDetails" in payload]
    scores = [
        m
        for payload in rating_payloads
        for m in re.findall(r'(?a)"score":\s*(\d+)(\.\d+)?', payload)
    ]
    record["rating"] = (
        float(scores[0][0] if compat else "".join(scores[0])) if scores else None
    )

    record["website"] = record["ld_url"] or record["payload_url"]
    if compat:
        record["website"] = None
        for payload in [] if record["ld_url"] else payloads:
            if '"name":"' in payload:
                break
            if '"url":"http' in payload:
                record["website"] = string_or_none(
                    find_first_member([payload], "url", '"http')
                )

    error_flags = {
        "text_broken": INVALID in string_fields.values(),
        "address_broken": address is INVALID,
        "causes_broken": causes is INVALID,
    }
    verdict = (
        "parse_error"
        if any(error_flags.values())
        else "valid" if record["name"] else "no_name"
    )
    return {**record, **error_flags, "verdict": verdict}


def element_text(page, tag, css_class=None):
    """Extract the text of the first matching element using the standard library's HTML parser."""

    class ElementTextParser(HTMLParser):
        depth, text, is_closed = 0, "", False

        def handle_starttag(self, name, attributes):
            classes = next(
                (value or "" for key, value in attributes if key == "class"), ""
            )
            matches_class = css_class is None or css_class in classes.split()
            if name == tag and not self.is_closed and (self.depth or matches_class):
                self.depth += 1 if tag in ("div", "nav") or not self.depth else 0

        def handle_endtag(self, name):
            if name == tag and self.depth:
                self.depth -= 1
                self.is_closed = self.depth == 0

        def handle_data(self, data):
            if self.depth and self.cdata_elem not in ("script", "style"):
                self.text += data

    parser = ElementTextParser()
    parser.feed(page or "")
    return parser.text.strip() if parser.is_closed else None


def distinct_captures(data_dir):
    """Return the captures, deduplicated and sorted by ``seq``."""
    by_seq = {row["seq"]: row for row in read_table(data_dir, "page_captures")}
    return [by_seq[seq] for seq in sorted(by_seq)]


def is_usable(capture):
    return (
        capture["status"] is not None
        and capture["status"] < 400
        and bool(capture["html"])
    )


def parsed_captures(data_dir, compat=False):
    """Return the usable captures with their extracted `fields`, sorted by ``seq``."""
    usable_captures = filter(is_usable, distinct_captures(data_dir))
    return [
        {**capture, **fields(capture["html"], compat)} for capture in usable_captures
    ]


def valid_profiles(data_dir):
    """Return the profiles from valid captures, grouped by EIN and sorted by ``seq``."""
    profiles_by_ein = {}
    for capture in parsed_captures(data_dir):
        if capture["verdict"] == "valid" and capture["url"].startswith(PAGE_URL):
            ein = capture["url"].removeprefix(PAGE_URL)
            values = {
                name: capture[name] for name in ("seq", "fetched_at", *PROFILE_FIELDS)
            }
            profiles_by_ein.setdefault(ein, []).append({"ein": ein, **values})
    return profiles_by_ein
