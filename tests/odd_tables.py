"""Small edge-case input tables, skewed so that one hot key has about a third of each table's rows.

All organizations, pages and contact details, including the malformed values, are synthetic.
"""

import json
import random
from datetime import datetime, timedelta

from tests.support import PAGE_URL, write_table

KEYS = [f"{i * 16_000_003:09d}" for i in range(1, 61)]
HOT_KEY = KEYS[-1]
EDGE_CASE_KEYS = [
    None,
    "",
    " ",
    "EIN",
    "16000003",
    "03-2000006",
    "48000009.0",
    "a, b",
    "é😀",
]

# Timestamps span the start of US daylight saving time and a Sunday-to-Monday week boundary.
START = datetime(2025, 3, 9, 0, 30)

NAMES = [
    "Alpha Fund",
    "ALPHA FUND, INC.",
    "Alpah Fund",
    "Alfa Fund",
    "Beta",
    "B",
    "é",
    "",
    None,
]
STATES = ["MI", "MI", "MI", "GA", "mi", "GA ", "NY", "unknown", "", None]
RATINGS = [None, float("nan"), -1.0, 0.0, 55.5, 80.0, 80.5, 93.0, 93.0, 100.0, 850.0]
CATEGORIES = [
    None,
    "",
    "Food Aid",
    "Food Aid, Food Aid",
    "AID, , Crafts",
    "Crafts,Arts",
    "aıd",
]
ADDRESSES = [
    None,
    "",
    "1 Main St , Flint MI 48502",
    "2 Elm None, Rome GA 30161",
    "MI 48502\n",
]
PHONES = [
    None,
    "",
    "000-000-0000",
    "n/a",
    "(555) 010-0001",
    "5550100001",
    "555.010.0002",
]
WEBSITES = [
    None,
    "",
    "http://",
    "HTTPS://WWW.A.example//",
    "a.example",
    "social.example.com/",
]
MISSIONS = [
    None,
    "",
    "123",
    "Tutoring children; CHILDREN first",
    "mentors mentor",
    'a\n"é" \\ ok',
]


def page(name="Alpha Fund", score=93, jsonld=None, details=None, escaped=True):
    """Build a rating page's HTML. The JSON strings ``jsonld`` and ``details`` override defaults."""
    if jsonld is None:
        jsonld = to_compact_json(
            {
                "name": name,
                "url": "https://alpha.example.org",
                "nonprofitStatus": "Nonprofit501c3",
                "review": {"reviewRating": {"ratingValue": 4}},
            }
        )
    if details is None:
        details = to_compact_json(
            {
                "name": "Alpha",
                "url": "https://alt.example.org",
                "addressPhysical": {
                    "street": "1 Main St",
                    "street2": "Suite 2",
                    "city": "Flint",
                    "state": "MI",
                    "zip": "48502",
                },
                "phone": "555-0100",
                "mission": "Feed people",
                "acceptsGifts": "true",
                "isClaimed": False,
                "causes": [{"name": "Food"}, {"name": "Health"}],
            }
        )
    payload = f'{{"orgDetails":{details},"ratingDetails":{{"score":{to_compact_json(score)}}}}}'
    return (
        f'<html><head><script type="application/ld+json">{jsonld}</script></head><body>'
        f'<h1 class="big charity_header__name"> Alpha <b>Fund</b> </h1>'
        f"<script>data.push([1,{json.dumps(payload) if escaped else payload}])</script>"
        "</body></html>"
    )


def to_compact_json(value):
    return json.dumps(value, separators=(",", ":"))


EDGE_CASE_JSONLD = [
    "",
    " {} ",
    "null",
    '"name"',
    '[{"name":"A"}]',
    "{'name':'A'}",
    '{"name":"A"',
    '{"name":"A",}',
    '{"name":"A"} x',
    '{"name":"A"},{"name":"B"}',
    '{"name":"A"},{"end":true}]}',
    '{"name":"A","x":NaN}',
    '{"name":"A","x":01}',
    '{"name":"A","x":[1,]}',
    '{"name":"A\tB"}',
    '{"name":"A","name":"B","url":"u","url":null}',
    '{"name":" ","url":"","rejected":"x"}',
    '{"name":4.50,"url":1E3,"nonprofitStatus":true}',
    '{"name":["A"],"url":{"a":1},"nonprofitStatus":"[1]"}',
    '{"name":"null=","url":"=","nonprofitStatus":"true"}',
    '{"name":"\\u00e9 \\ud83d\\ude00 \\"q\\" \\\\","Name":"other"}',
    '{"name":"A","review":[{"reviewRating":{"ratingValue":4}}]}',
    '{"name":"A","review":{"reviewRating":[{"ratingValue":4}]}}',
    '{"name":"A","review":"{\\"reviewRating\\":{\\"ratingValue\\":4}}"}',
    '{"name":"A","review":{"reviewRating":{"ratingValue":3,"ratingValue":4.0}}}',
]
EDGE_CASE_DETAILS = [
    '{"causes":[]}',
    '{"causes":null,"phone":null,"x":{"phone":"deep"},"acceptsGifts":null,"isClaimed":"false"}',
    '{"causes":[],"phone":"$undefined","x":{"phone":"later"},"acceptsGifts":"$undefined"}',
    '{"causes":[1,null,"x",[{"name":"n"}],{},{"name":7},{"name":"$undefined"},{"name":"a]"}]}',
    '{"causes":[{"name":""},{"name":"A","tags":["x"]},{"name":"A"}],"after":oops}',
    '{"causes":[{"name":"A"},]}',
    '{"causes":[],"url":"/relative","x":{"url":"http://b.example"},'
    '"mission":"Say \\"hi\\" \\u0026"}',
    '{"causes":[],"mission":"bad \\x escape","name":""}',
    '{"causes":[],"addressPhysical":{}}',
    '{"causes":[],'
    '"addressPhysical":{"street":"a}b","street2":"$undefined","city":null,"zip":1.50}}',
    '{"causes":[],"addressPhysical":{"geo":{"zip":"no"},"state":true,"city":["x"],"zip":-0}}',
    '{"causes":[],"addressPhysical":{street:"x"}}',
    '{"phone":"no marker word"}',
]
EDGE_CASE_MARKUP = [
    "plain text",
    "<!-- <script>hidden</script> --><script></script><SCRIPT\n>a<!--b</ScRiPt >c<script>open",
    "<!-- never closed <script>a</script>",
    "<scripts>a</script><script data-type='x' TYPE = 'a b' type=c>1</script>",
    "<script title='a type=b' type=bare/x>1</script>"
    "<script type>2</script><script type=''></script>",
    "<script type=APPLICATION/LD+JSON>{}</script><script type=application/ld+json>{}</script>",
    '<script>orgDetails causes "phone":"cut</script>'
    '<script>orgDetails causes " "url":"http"</script>',
    '<script>"x" \\"orgDetails\\" causes "phone":"1"</script>'
    '<script>ratingDetails "score":5</script>',
    '<script>orgDetails causes ratingDetails "score":-1 "score":"2" "score":\n07.50.1</script>',
    "<h1>first</h1><H1 id=x CLASS=charity_header__name>\xa0A &amp;amp; &#x27;B&apos;&nbsp;</H1 >",
    "<!--<h1 class=charity_header__name>no</h1>--><h1 class='x\ncharity_header__name'> </h1>",
    "<h1 class=charity_header__name2>no</h1><h1 data-class=charity_header__name>no</h1>",
    '<h1 title="a>b" class="charity_header__name">1 < 2 <i x=">">é</i><!-- c --> z</h1>',
    '<script>"<h1 class=charity_header__name>no</h1>"</script><h1 class=charity_header__name>open',
]
EDGE_CASE_PAGES = [
    *[page(jsonld=jsonld) for jsonld in EDGE_CASE_JSONLD],
    *[
        page(details=details, escaped=escaped)
        for details in EDGE_CASE_DETAILS
        for escaped in (True, False)
    ],
    *[
        page(jsonld='{"name":"A"}', details=details) + page()
        for details in EDGE_CASE_DETAILS
    ],
    *EDGE_CASE_MARKUP,
    page()[:-40],
]

REGISTRY_FILES = {
    "a.csv": ["EIN,NAME,STATE", f'{KEYS[0]},"Alpha ""A"", Inc",MI', f"{KEYS[1]},NA,NY"],
    "b c+%[1].csv": [
        "",
        '\N{BYTE ORDER MARK}"STATE","EIN",CITY,EIN,,ein,a.`b',
        f"GA,{KEYS[2]},Macon,second,nameless,lower,dotted",
        f'MI,{KEYS[0]},Fl"int\\',
        "mi,  ,Troy",
        "GA,,Rome",
        "GA",
        "STATE,EIN,CITY",
        "MI,EIN",
    ],
    "_patch.csv": ["STATE,EIN", f"MI,{KEYS[40]}", "", "GA,é😀"],
    "keys.csv": ["EIN", "64000012", "08-0000015", '""', " "],
    "names.csv": ["NAME,STATE", "Delta,MI"],
    "header.csv": ["EIN,ONLY_HERE"],
    "empty.csv": [None],
    "blank.csv": ["", ""],
    "wide.csv": ["EIN,STATE", f"{KEYS[5]},MI", f"{KEYS[6]},MI,extra"],
    "cut.csv": [
        "EIN,STATE,NAME",
        f"{KEYS[7]},GA,Whole",
        f'{KEYS[8]},GA,"Cut o',
        '"a"b,GA',
    ],
    "broken.csv": ['"EIN,STATE', f"{KEYS[9]},MI"],
    "upper.CSV": ["EIN,STATE", f"{KEYS[10]},MI"],
    "old/a.csv": ["EIN,STATE", f"{KEYS[11]},MI"],
    "notes.txt": ['"as is'],
}


def write_edge_case_tables(data_dir):
    rng = random.Random(7)
    choice = rng.choice

    def sample_key():
        return HOT_KEY if rng.random() < 1 / 3 else choice(KEYS + EDGE_CASE_KEYS)

    def make_profile(ein):
        return {
            "ein": ein,
            "name": choice(NAMES),
            "rating": choice(RATINGS),
            "categories": choice(CATEGORIES),
            "website": choice(WEBSITES),
            "address": choice(ADDRESSES),
            "phone": choice(PHONES),
            "mission": choice(MISSIONS),
            "review": choice([None, "4", "4.0", "unknown"]),
            "nonprofit_status": choice([None, "Nonprofit501c3"]),
        }

    def add_duplicates(rows):
        all_rows = rows + rng.sample(rows, len(rows) // 5) + rows[:1] * 30
        return rng.sample(all_rows, len(all_rows))

    bodies = EDGE_CASE_PAGES + [
        page(score=choice([80, 80.5, 93, 0, None])) for _ in range(300)
    ]
    captures = []
    for i, body in enumerate(rng.sample(bodies, len(bodies))):
        is_edge_case = body in EDGE_CASE_PAGES
        link = f'<a href="{choice(["/ein/", PAGE_URL, "/x/ein/"])}{choice(KEYS)}">'
        captures.append(
            {
                "seq": i * 1000 - 5000,
                "url": f"{PAGE_URL}{sample_key() or ''}{choice([''] * 12 + ['/', '?a=1'])}",
                "fetched_at": START
                + timedelta(
                    days=choice([0, 0, 1, 8, 22]), minutes=10 * rng.randrange(40)
                ),
                "status": (
                    200
                    if is_edge_case
                    else choice([200] * 9 + [None, 301, 302, 400, 404, 429, 503])
                ),
                "redirect_to": choice(
                    [None, "", f"/ein/{choice(KEYS)}", PAGE_URL + choice(KEYS)]
                ),
                "html": (
                    body
                    if is_edge_case
                    else choice([body, body, body + link, body + link, "", None])
                ),
            }
        )
    write_table(data_dir, "page_captures", add_duplicates(captures))
    write_table(
        data_dir,
        "pages",
        [
            {"page_id": page_id, "html": html}
            for page_id, html in enumerate([None, page()])
        ],
    )

    invalid_utf8 = page().encode().replace(b"Feed", b"\xe2\x82 \xed\xa0\x80\xff")
    contents = [b"", b"\xef\xbb\xbf", invalid_utf8]
    contents += [
        b"\xef\xbb\xbf" * 2 + page().encode(),
        *[body.encode() for body in EDGE_CASE_PAGES],
    ]
    files = [
        (f"{key}_html.txt", content) for key, content in zip(reversed(KEYS), contents)
    ]
    files += [
        (name, page().encode()) for name in ("_html.txt", "a b%_html.txt", "1_HTML.TXT")
    ]
    write_table(
        data_dir,
        "saved_pages",
        [{"file_name": name, "content": content} for name, content in files],
    )

    write_table(
        data_dir,
        "charities",
        map(make_profile, KEYS[:30] + ["", " ", None, None, None]),
    )
    writes = [
        {
            **make_profile(sample_key()),
            "seq": seq,
            "called_at": START,
            "on_conflict": choice(
                [None, "replace", "IGNORE", "Ignore", "ABORT", "UPSERT", "ıgnore"]
            ),
        }
        for seq in range(-10, 290)
    ]
    write_table(data_dir, "charity_writes", add_duplicates(writes))
    removals = [
        {"seq": seq, "called_at": START, "ein": sample_key()}
        for seq in range(-10, 290, 3)
    ]
    write_table(data_dir, "charity_removals", add_duplicates(removals))

    legacy_rows = [make_profile(choice([None, "", sample_key()])) for _ in range(150)]
    for row_id, row in enumerate(legacy_rows):
        row.update(
            row_id=row_id,
            phone_number=row["phone"],
            id=choice([None, "old"]),
            cause="stale",
        )
    write_table(data_dir, "legacy_charities", legacy_rows)

    master_rows = [
        {
            "row_id": row_id,
            "ein": sample_key(),
            "name": choice(NAMES),
            "city": choice([None, "", "FLINT"]),
            "state": choice(STATES),
            "zip": choice([None, "485", "48502-0001", "48502", "30161-0002"]),
            "group_no": choice([None, "0000", "0042", "0042", "0007"]),
            "subsection": choice([None, "03", "04"]),
            "ruling": choice([None, "000000", "199805", "x"]),
            "ntee_cd": choice([None, "", "B20", "k31", "É1"]),
            "asset_amt": choice([None, 0, 10**6]),
            "income_amt": choice([None, -5, 0, rng.randrange(10**7), 2**62]),
        }
        for row_id in range(200)
    ]
    write_table(data_dir, "registry_master", master_rows)

    amounts = ["", "5", "-007", "1e3", " 1", "9" * 19]
    large_csv_lines = ["EIN,NAME,STATE,ASSET_AMT,INCOME_AMT"] + [
        f'{choice([HOT_KEY, choice(KEYS[20:])])},"{choice(NAMES) or ""}",{choice(STATES) or ""},'
        f"{choice(amounts[:3])},{choice(amounts)}"
        for _ in range(120)
    ]
    write_table(
        data_dir,
        "registry_lines",
        [
            {"file_name": name, "line_no": 7 * i - 3, "line_text": text}
            for name, lines in {**REGISTRY_FILES, "large.csv": large_csv_lines}.items()
            for i, text in enumerate(lines)
        ],
    )

    lines = [sample_key() for _ in range(200)] + [
        '"EIN"',
        '""',
        '"open',
        '"a"b',
        "a,b",
        '"a",b',
        ",",
    ]
    lines += [f'"{KEYS[31]}"', " 1-2.0 ,x", "1234567890", "-", "1.0.0", "٣"]
    key_lines = [{"line_no": 2 * i, "line_text": text} for i, text in enumerate(lines)]
    write_table(data_dir, "key_lines", key_lines)

    filter_entries = [
        ("home", "STATE", "MI"),
        ("home", "STATE", "MI"),
        ("home", "STATE", "GA"),
        ("../either", "STATE", "MI"),
        ("../either", "NAME", "Beta"),
        ("\0é" * 200, "STATE", "NY"),
        ("blank", "STATE", ""),
        ("blank", "STATE", None),
        ("absent", "COUNTY", "MI"),
        ("second", "EIN", "second"),
    ]
    columns = ("list_name", "filter_column", "filter_value")
    write_table(
        data_dir,
        "filter_lists",
        [dict(zip(columns, entry)) for entry in filter_entries],
    )
