import random
import re
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.sql import functions as F

from almoner.llm import url_filters
from almoner.llm.url_filters import SITE_RULES, classify_urls, learn_vocabulary
from tests.llm.corpus import add_conflicting_columns
from tests.support import get_executed_plan, read_table

RULE_SCHEMA = "verdict string, host string, path string"
VOCABULARY_SCHEMA = "term string, is_strict boolean, weight double"


def reference_url_verdict(url, rules, vocabulary):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matched_rules = [
        (len(rule_host + path_prefix), len(rule_host), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host.lower()}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    if matched_rules:
        return max(matched_rules)[3], max(matched_rules)[2]
    matched_terms = [
        (is_strict, weight)
        for term, is_strict, weight in vocabulary
        if re.search(f"(?<![a-z]){re.escape(term)}(?![a-z])", unquote(url).lower())
    ]
    meets_threshold = (
        len(matched_terms) >= 2 and sum(weight for _, weight in matched_terms) >= 1
    )
    return None, (
        "block"
        if meets_threshold or any(is_strict for is_strict, _ in matched_terms)
        else "allow"
    )


@pytest.mark.parametrize("max_rule_bytes", [2**20, 5000])
def test_random_tables_match_brute_force(spark, monkeypatch, max_rule_bytes):
    monkeypatch.setattr(url_filters, "MAX_RULE_BYTES", max_rule_bytes)
    rng = random.Random(0)

    def sample_string(parts, separator, max_parts):
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    labels = ["a", "b", "ab", "c", "d", "e"]
    path_parts = ["/", "a", "b", "-", "%62", "/a"]
    urls = [
        f"x://{sample_string([*labels, 'B'], '.', 4)}/{sample_string(path_parts, '', 7)}"
        for _ in range(2000)
    ]
    rules = [
        (
            rng.choice(["allow", "block"]),
            sample_string(labels, ".", 2),
            "/" + sample_string(path_parts, "", 2)[1:],
        )
        for _ in range(30)
    ]
    rules += [("allow", "a.b", "/"), ("block", "b", "/aa")]
    rules += [("allow", "c.c", ""), ("block", "c.c", "")]
    vocabulary = [
        ("bb", True, 0.0),
        ("a", False, 0.5),
        ("b-a", False, 0.75),
        ("ab", False, 0.25),
    ]

    edge_case_rules = [
        ("block", None, "/"),
        (None, "a", "/"),
        ("maybe", "b", None),
        *rules[:3],
    ]
    edge_case_terms = [
        (None, True, 1.0),
        ("", True, 1.0),
        ("BB", False, 9.0),
        ("a", None, None),
    ]
    classified_df = classify_urls(
        spark.createDataFrame(zip(urls), "url string"),
        spark.createDataFrame(rules + edge_case_rules, RULE_SCHEMA),
        spark.createDataFrame(vocabulary + edge_case_terms, VOCABULARY_SCHEMA),
    )
    expected = [reference_url_verdict(url, rules, vocabulary) for url in urls]
    assert classified_df.select("rule", "verdict").collect() == expected
    assert {
        (None, "allow"),
        (None, "block"),
        ("a.b/", "allow"),
        ("c.c", "block"),
    } <= set(expected)


def test_plan_size_does_not_grow_with_rule_count(spark):
    pages_df = spark.createDataFrame([("http://www.site99999.org/a",)], "url string")

    def classify_with_rules(n_rules):
        host = F.format_string("site%d.org", "id")
        rules_df = spark.range(n_rules).select(F.lit("block"), host, F.lit("/"))
        return classify_urls(pages_df, rules_df.toDF("verdict", "host", "path"))

    one_rule_df = classify_with_rules(1)
    many_rules_df = classify_with_rules(100_000)
    assert len(get_executed_plan(many_rules_df)) < 1.1 * len(
        get_executed_plan(one_rule_df)
    ) and "Exchange" not in get_executed_plan(many_rules_df)
    assert (one_rule_df.first().verdict, many_rules_df.first().verdict) == (
        "allow",
        "block",
    )


def test_learn_vocabulary_counts_hosts_not_pages(spark):
    # These URLs are synthetic.
    rows = [(f"http://h{n}.org/roulette/news", "block") for n in range(30)]
    rows += [(f"http://g{n}.org/news", "allow") for n in range(200)]
    rows += [(None, "block"), ("x", None)]
    rows += [(f"http://big.org/recipe/{n}", "block") for n in range(100)]
    vocabulary_df = learn_vocabulary(
        spark.createDataFrame(rows, "url string, verdict string")
    )
    assert vocabulary_df.collect() == [("roulette", True, 31 / 32)]


def test_classify_urls_applies_rules_before_terms(spark):
    # These URLs are synthetic.
    expected = {
        "http://Example.COM/en/a?b#c": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://myexample.com/en/casino": (
            "myexample.com",
            "/en/casino",
            "com/",
            "allow",
        ),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "x://a.net/fr/?u=y://b.com/": ("a.net", "/fr/", "net/fr/", "block"),
        "http://a.net/FR/": ("a.net", "/FR/", None, "allow"),
        "http://CASINO777.org/": ("casino777.org", "/", None, "block"),
        "http://a.org/%63asino": ("a.org", "/%63asino", None, "block"),
        "http://specialist.org/essex-abets": (
            "specialist.org",
            "/essex-abets",
            None,
            "allow",
        ),
        "http://adult.org/adult/adult": ("adult.org", "/adult/adult", None, "allow"),
        "http://cheap-pills.org": ("cheap-pills.org", "", None, "block"),
        "http://É.org/free/track": ("É.org", "/free/track", None, "allow"),
        "http://a.org/?" + "x" * 200_000 + "=porn": ("a.org", "/", None, "block"),
        "casino.com/": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = spark.createDataFrame([(url,) for url in expected] * 2, "url string")
    classified_df = classify_urls(
        add_conflicting_columns(pages_df, "host", "soft_terms", "verdict"), SITE_RULES
    )
    rows = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert len(rows) == 2 * len(expected)
    assert {row[0]: row[1:] for row in rows} == expected


def test_url_verdicts_classifies_every_page(spark, sample_dir):
    urls = {
        row["page_id"]: urlsplit(row["url"] or "")
        for row in read_table(sample_dir, "pages")
    }
    verdicts_df = url_filters.url_verdicts(spark, sample_dir)
    assert (
        "html" not in get_executed_plan(verdicts_df)
        and get_executed_plan(verdicts_df).count("find_terms(") == 1
    )
    rows = verdicts_df.collect()
    assert {row.page_id: (row.host, row.path) for row in rows} == {
        page_id: (url.netloc.lower(), url.path) for page_id, url in urls.items()
    }
    assert {
        row.verdict for row in rows if row.rule is None and "casino" in row.host
    } == {"block"}


def test_accepts_empty_tables_and_rejects_oversized_vocabulary(spark, monkeypatch):
    pages_df = spark.createDataFrame([("http://casino.org",)], "url string")
    empty_vocabulary_df = spark.createDataFrame([], VOCABULARY_SCHEMA)
    assert (
        classify_urls(pages_df, vocabulary=empty_vocabulary_df).first().verdict
        == "allow"
    )
    assert classify_urls(pages_df.limit(0)).collect() == []
    monkeypatch.setattr(url_filters, "MAX_VOCABULARY_BYTES", 5000)
    with pytest.raises(ValueError, match="too large"):
        classify_urls(pages_df)
