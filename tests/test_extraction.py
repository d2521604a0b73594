import random
import time

import pytest
from pyspark.sql import functions as F

from almoner.operators import extraction
from tests import page_model
from tests.odd_tables import EDGE_CASE_PAGES, page
from tests.support import (
    assert_rows,
    get_executed_plan,
    read_table,
    collect_rows,
    write_table,
)


def create_pages_df(spark, bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "number int, html string")


def reference_scripts(captures):
    return [
        {
            "seq": capture["seq"],
            "position": position,
            "script_type": script_type,
            "body": body,
        }
        for capture in captures
        for position, (script_type, body) in enumerate(
            page_model.extract_scripts(capture["html"])
        )
    ]


@pytest.mark.parametrize(
    "job, broken",
    [
        (extraction.extract_profiles, None),
        (extraction.extract_jsonld, None),
        (extraction.extract_payload_flags, None),
        (extraction.extract_score, None),
        (extraction.extract_payload_fields, "text_broken"),
        (extraction.extract_address, "address_broken"),
        (extraction.extract_causes, "causes_broken"),
    ],
)
def test_fields_match_reference(spark, data_dir, job, broken):
    expected = [
        {**row, "broken": row.get(broken)}
        for row in page_model.parsed_captures(data_dir)
    ]
    assert_rows(job(spark, data_dir), expected)


def test_compat_fields_match_reference(spark, data_dir):
    expected = page_model.parsed_captures(data_dir, compat=True)
    assert_rows(extraction.extract_profiles_compat(spark, data_dir), expected)


def test_scripts_match_reference(spark, data_dir):
    expected = reference_scripts(page_model.parsed_captures(data_dir))
    assert_rows(extraction.extract_scripts(spark, data_dir), expected)


def test_payloads_match_reference(spark, data_dir):
    expected = [
        {"seq": capture["seq"], **payload}
        for capture in page_model.parsed_captures(data_dir)
        for payload in page_model.extract_payloads(capture["html"])
    ]
    assert_rows(extraction.decode_payloads(spark, data_dir), expected)


def test_headings_match_html_parser(spark, data_dir):
    expected = [
        {
            **capture,
            "name": page_model.element_text(
                capture["html"], "h1", "charity_header__name"
            ),
        }
        for capture in page_model.parsed_captures(data_dir)
    ]
    assert_rows(extraction.heading_names(spark, data_dir), expected)


def test_extract_by_tag_and_class_matches_html_parser(spark, data_dir):
    captures = page_model.parsed_captures(data_dir)
    expected = [
        {**row, "source": "page_captures", "page_id": row["seq"]} for row in captures
    ]
    expected += [{**row, "source": "pages"} for row in read_table(data_dir, "pages")]
    for row in expected:
        for column, selector in extraction.PAGE_ELEMENTS.items():
            row[column] = page_model.element_text(row["html"], *selector.split("."))
    assert_rows(extraction.extract_by_tag_and_class(spark, data_dir), expected)


def test_parses_all_nine_fields_from_complete_page(spark):
    assert collect_rows(
        extraction.parse_profiles(create_pages_df(spark, [page()]))
    ) == [
        {
            "number": 0,
            "name": "Alpha Fund",
            "rating": 93.0,
            "categories": "Food, Health",
            "website": "https://alpha.example.org",
            "address": "1 Main St Suite 2, Flint MI 48502",
            "phone": "555-0100",
            "mission": "Feed people",
            "review": "4",
            "nonprofit_status": "Nonprofit501c3",
            "verdict": "valid",
        }
    ]


def test_compat_mode_reproduces_four_legacy_bugs(spark):
    details = (
        '{"name":"A","mission":"A \\u0026 B","causes":[],'
        '"addressPhysical":{"street":"1 Main St","street2":"$undefined","city":"Flint"}}'
    )
    pages_df = create_pages_df(spark, [page(score=93.7, details=details)])
    columns = ["mission", "rating", "address", "website"]
    default_row = extraction.parse_profiles(pages_df).select(columns).first()
    compat_row = (
        extraction.parse_profiles(pages_df, compat=True).select(columns).first()
    )
    assert default_row == (
        "A & B",
        93.7,
        "1 Main St , Flint  ",
        "https://alpha.example.org",
    )
    assert compat_row == ("A u0026 B", 93.0, "1 Main St None, Flint  ", None)


@pytest.fixture(scope="module")
def damaged_pages():
    # Synthetic corruption: splice markup and JSON fragments in at random offsets.
    fragments = list("\"\\{}[],:'<>= \n\t1.e-")
    fragments += ['\\"', "null", "true", "</script>", "<!--", "-->", "", "é"]
    rng = random.Random(11)
    bodies = []
    for _ in range(6000):
        body = rng.choice([page(), page(escaped=False), rng.choice(EDGE_CASE_PAGES)])
        for _ in range(rng.randint(1, 3)):
            offset = rng.randrange(len(body))
            body = (
                body[:offset]
                + rng.choice(fragments)
                + body[offset + rng.randint(0, 2) :]
            )
        # A lone surrogate has no UTF-8 encoding that Spark and the reference could agree on.
        if "d83" not in body and "de0" not in body:
            bodies.append(body)
    return bodies


@pytest.mark.parametrize("compat", [False, True])
def test_malformed_page_fields_match_reference(spark, damaged_pages, compat):
    profiles_df = extraction.parse_profiles(
        create_pages_df(spark, damaged_pages), compat, ["block"]
    )
    fields = [page_model.fields(body, compat) for body in damaged_pages]
    assert_rows(
        profiles_df, [{"number": number, **row} for number, row in enumerate(fields)]
    )


def test_malformed_page_scripts_match_reference(spark, damaged_pages, tmp_path):
    captures = [
        {"seq": seq, "status": 200, "html": body}
        for seq, body in enumerate(damaged_pages)
    ]
    write_table(tmp_path, "page_captures", captures)
    assert_rows(
        extraction.extract_scripts(spark, str(tmp_path)), reference_scripts(captures)
    )


def test_large_and_pathological_pages_parse_in_linear_time(spark):
    # Synthetic pages designed to trigger backtracking, deep recursion and parser limits.
    long_text = 'word \\"q\\" ' * 50_000
    bodies = [
        page(details=f'{{"causes":[],"mission":"{long_text}"}}'),
        page(jsonld='{"name":"A","x":' + "[" * 100_000),
        page(details='{"causes":' + "[" * 100_000),
        page(jsonld='{"name":"' + '\\"' * 100_000),
        page(jsonld="{" + "1" * 200_000 + ":"),
        *[
            token * 100_000
            for token in ("<script ", "<script>", "<!--", "<h1 ", '<h1 a="', "<")
        ],
        "<h1>a" + " " * 200_000 + "b" + "<i " * 100_000 + "&#" + "9" * 9000 + ";</h1>",
    ]
    pages_df = create_pages_df(spark, bodies)
    start_time = time.monotonic()
    profiles = extraction.parse_profiles(pages_df).orderBy("number").collect()
    headings = extraction.parse_elements(
        pages_df, {"plain": "h1", "named": "h1.name"}
    ).collect()
    assert time.monotonic() - start_time < 60
    assert profiles[0].mission == 'word "q" ' * 50_000
    assert [row.verdict for row in profiles[:4]] == [
        "valid",
        "no_name",
        "parse_error",
        "no_name",
    ]
    assert len(headings) == len(bodies)


def test_nested_elements_end_at_matching_closing_tag(spark):
    bodies = [
        "<div>no</div><div class=a>1<div>2<div>3</div></div><style>p{}</style>4</div>5</div>",
        "<div class=a>1<div>2</div>",
        "<div class=a><divider>1</div>",
    ]
    texts_df = extraction.parse_elements(
        create_pages_df(spark, bodies), {"text": "div.a"}
    )
    assert dict(texts_df.collect()) == {0: "1234", 1: None, 2: "1"}


def test_parse_elements_rejects_unsupported_selector(spark):
    with pytest.raises(ValueError, match="neither a tag"):
        extraction.parse_elements(create_pages_df(spark, [""]), {"text": "div > p"})


def test_payload_markers_and_flag_names_are_configurable(spark, tmp_path):
    body = '<script>f("{\\"menu\\":1}")</script><script>orgDetails causes "a.b":"false"</script>'
    write_table(tmp_path, "page_captures", [{"seq": 1, "status": 200, "html": body}])
    menus_df = extraction.decode_payloads(spark, str(tmp_path), markers=["menu"])
    flags_df = extraction.extract_payload_flags(
        spark, str(tmp_path), {"found": "a.b", "other": "a.."}
    )
    assert menus_df.collect() == [(1, 0, True, '{"menu":1}')]
    assert flags_df.collect() == [(1, False, None)]


def test_profiles_are_parsed_once_in_jvm_without_shuffle(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/page_captures.parquet").select(
        "seq", "html"
    )
    valid_df = extraction.parse_profiles(pages_df).filter(
        (F.col("verdict") == "valid") & (F.col("rating") > 80)
    )
    plan = get_executed_plan(valid_df)
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all(html") == 1
