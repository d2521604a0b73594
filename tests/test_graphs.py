import random
import re
from collections import defaultdict

from almoner.operators import graphs
from tests import page_model
from tests.support import PAGE_URL, assert_rows, read_table, write_table

SITE = "https://ratings.example.org"


def follow_redirects(data_dir):
    responses = {
        capture["url"]: capture for capture in page_model.distinct_captures(data_dir)
    }
    targets = {
        url: re.sub("^(?!https?://)", SITE, response["redirect_to"])
        for url, response in responses.items()
        if response["status"] in (301, 302, 303, 307, 308) and response["redirect_to"]
    }
    for url in targets:
        current_url, hops = url, 0
        while current_url in targets and hops < 30:
            current_url, hops = targets[current_url], hops + 1
        if current_url in targets:
            outcome = "too_many"
            current_url = None
            hops = None
        elif current_url not in responses:
            outcome = "uncaptured"
        else:
            outcome = (
                "page" if page_model.is_usable(responses[current_url]) else "failed"
            )
        yield {"url": url, "outcome": outcome, "final_url": current_url, "hops": hops}


def reference_link_bfs(data_dir):
    pages = {row["url"]: row["html"] for row in page_model.parsed_captures(data_dir)}
    visited = {row["ein"] for row in read_table(data_dir, "charities")}
    frontier = [ein for ein in visited if re.fullmatch("[0-9]{9}", ein or "")]
    hops = 0
    while frontier:
        sources = sorted(frontier)
        frontier = []
        hops = hops + 1
        for source in sources:
            page = pages.get(PAGE_URL + source, "").replace(
                f'href="{PAGE_URL}', 'href="/ein/'
            )
            for target in re.findall('href="/ein/([0-9]{9})"', page):
                if target not in visited:
                    visited.add(target)
                    frontier.append(target)
                    yield {"ein": target, "hops": hops, "via_ein": source}


def reference_connected_components(data_dir):
    adjacency = defaultdict(set)
    keyed_rows = [
        row for row in read_table(data_dir, "charities") if row["ein"] is not None
    ]
    for row in keyed_rows:
        phone = re.sub("[^0-9]", "", row["phone"] or "")
        site = (row["website"] or "").encode().lower().decode()
        site = re.sub("^https?://", "", site).removeprefix("www.").rstrip("/")
        match_keys = [("phone", phone)] if len(phone) == 10 and int(phone) else []
        match_keys += [("site", site)] if site not in ("", "social.example.com") else []
        for match_key in match_keys:
            adjacency[row["ein"]].add(match_key)
            adjacency[match_key].add(row["ein"])

    visited = set()
    for min_ein in sorted(row["ein"] for row in keyed_rows):
        component, frontier = set(), {min_ein} - visited
        while frontier:
            component |= frontier
            frontier = {
                neighbor for node in frontier for neighbor in adjacency[node]
            } - component
        visited |= component
        members = [node for node in component if isinstance(node, str)]
        yield from (
            {"ein": e, "group_ein": min_ein, "group_size": len(members)}
            for e in members
        )


def test_resolve_redirects_matches_reference(spark, data_dir):
    assert_rows(graphs.resolve_redirects(spark, data_dir), follow_redirects(data_dir))


def test_resolve_redirects_handles_long_chains_cycles_and_hubs(spark, tmp_path):
    edges = [(f"/chain/{n}", f"/chain/{n + 1}") for n in range(40)]
    edges += [
        ("/self", "/self"),
        ("/a", "/b"),
        ("/b", f"{SITE}/a"),
        ("/out", "http://other.test"),
    ]
    edges += [(f"/retired/{n}", "/chain/38") for n in range(50)]
    captures = [
        {"seq": seq, "url": SITE + path, "status": 308, "redirect_to": target}
        for seq, (path, target) in enumerate(edges)
    ]
    write_table(tmp_path, "page_captures", captures)
    expected = list(follow_redirects(str(tmp_path)))
    assert max(row["hops"] or 0 for row in expected) == 30
    assert_rows(graphs.resolve_redirects(spark, str(tmp_path)), expected)


def test_moved_charities_detects_redirects_to_another_ein(spark, data_dir):
    names = {row["ein"]: row["name"] for row in read_table(data_dir, "charities")}
    expected = []
    for path in follow_redirects(data_dir):
        if path["outcome"] == "page":
            old = path["url"].removeprefix(PAGE_URL)
            new = path["final_url"].removeprefix(PAGE_URL)
            if old in names and re.fullmatch("[0-9]{9} [0-9]{9}", f"{old} {new}"):
                ein_change = {"ein": old, "new_ein": new, "new_is_stored": new in names}
                expected.append({**ein_change, "name": names[old]})
    assert_rows(graphs.moved_charities(spark, data_dir), expected)


def test_discover_linked_keys_matches_reference_bfs(spark, data_dir):
    assert_rows(
        graphs.discover_linked_keys(spark, data_dir), reference_link_bfs(data_dir)
    )


def test_discover_linked_keys_prefers_shortest_path_then_lowest_source_ein(
    spark, tmp_path
):
    links = {1: [3, 2, 2, 1], 2: [4], 3: [4, 5], 4: [5, 6, 2], 6: [1, 7], 8: [9]}
    captures = [
        {
            "seq": source,
            "url": f"{PAGE_URL}{source:09d}",
            "status": 200,
            "html": "".join(f'<a href="/ein/{target:09d}">' for target in targets),
        }
        for source, targets in links.items()
    ]
    write_table(tmp_path, "page_captures", captures)
    write_table(tmp_path, "charities", [{"ein": "000000001"}, {"ein": None}])
    discovered_rows = graphs.discover_linked_keys(spark, str(tmp_path)).collect()
    assert sorted(tuple(map(int, row)) for row in discovered_rows) == [
        (2, 1, 1),
        (3, 1, 1),
        (4, 2, 2),
        (5, 2, 3),
        (6, 3, 4),
        (7, 4, 6),
    ]


def test_related_groups_match_reference_connected_components(spark, data_dir):
    assert_rows(
        graphs.related_charity_groups(spark, data_dir),
        reference_connected_components(data_dir),
    )


def test_long_chain_and_hub_each_form_one_component(spark, tmp_path):
    # Synthetic contact details: adjacent charities alternately share a phone number or a website.
    numbers = random.Random(2).sample(range(1, 10**6), 400)
    contacts = [(numbers[n // 2], numbers[(n + 1) // 2]) for n in range(300)]
    contacts += [(number, "hub") for number in numbers[200:]]
    charities = [
        {"ein": f"{n:09d}", "phone": f"{phone:010d}", "website": f"{site}.example"}
        for n, (phone, site) in enumerate(contacts)
    ]
    write_table(tmp_path, "charities", charities)
    groups_df = graphs.related_charity_groups(spark, str(tmp_path))
    assert_rows(groups_df, reference_connected_components(str(tmp_path)))
    assert {row.group_size for row in groups_df.collect()} == {200, 300}
