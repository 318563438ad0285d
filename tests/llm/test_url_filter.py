"""Test URL rules against hand-computed cases, and trust propagation against the exact PageRank solution."""

import numpy as np
import pytest

from edgetally.llm.host_ranks import rank_hosts
from edgetally.llm.queries import URL_RULES
from edgetally.llm.url_filter import Rule, filter_urls, extract_host_links
from edgetally.operators import lookups, materialize
from tests.comparison import assert_rows, physical_plan, rows
from tests.llm.corpus import table

PAGES_SCHEMA = "page_id long, url string, html string"
LINKS = "source string, target string"
SEEDS = "host string, is_trusted boolean"

CASES = [
    ("https://Shop.COM/Cart?x=/y#z", "shop.com", "/Cart", "com/", "allow"),
    ("http://example.com/en/1", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/1",
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?q=/en/", "example.com", "", None, "allow"),
    ("ftp://É.net/fr/a\nb://c.org", "É.net", "/fr/a\nb://c.org", "net/fr/", "block"),
    ("http://a.net/fr", "a.net", "/fr", None, "allow"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("://", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_anchor_tags(*hosts: str) -> str:
    return "".join(
        f'<a class="x" href="https://{host}/page">link</a>' for host in hosts
    )


def exact_pagerank(
    adjacency: np.ndarray, seeds: list[int], damping: float
) -> np.ndarray:
    restart = np.isin(np.arange(len(adjacency)), seeds) / len(seeds)
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / out_degrees.clip(min=1), restart
    )
    return np.linalg.solve(
        np.eye(len(adjacency)) - damping * transition_matrix.T, (1 - damping) * restart
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [*enumerate(CASES), (0, CASES[0]), (None, CASES[1])]
    result_df = filter_urls(
        table(
            spark, [(page_id, case[0], None) for page_id, case in cases], PAGES_SCHEMA
        ),
        URL_RULES,
    )
    assert_rows(
        result_df.drop("trust", "distrust"),
        [(page_id, *case[1:]) for page_id, case in cases],
    )
    assert not any(
        op in physical_plan(result_df)
        for op in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )


def test_block_rule_overrides_allow_rule_of_equal_length(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/x/")]
    assert rows(
        filter_urls(table(spark, [(1, "http://a.org/x/", "")], PAGES_SCHEMA), rules),
        "verdict",
    ) == [("block",)]


def test_extracts_links_from_anchor_tags_only(spark):
    html = (
        """<A HREF='HTTP://One.org'>1</A> <a\nid=x href=//two.org/p>2</a> <a href="/local"> <img src="http://no.org">
        <a data-href="http://no.org"> <a href="mailto:x@no.org"> <abbr href="http://no.org">"""
        + "<a " * 50_000
    )
    links_df = extract_host_links(
        table(spark, [(1, "http://s.org/", html), (2, None, html)], PAGES_SCHEMA)
    )
    assert_rows(links_df, [("s.org", "one.org"), ("s.org", "two.org")])


def test_hosts_linking_to_blocked_seed_are_blocked_unless_trust_outweighs_distrust(
    spark,
):
    # The hostnames are fictional.
    html_by_host = {
        "news.com": make_anchor_tags("library.org"),
        "library.org": make_anchor_tags("farm.org"),
        "big-casino.org": make_anchor_tags("victim.org"),
        "farm.org": make_anchor_tags("big-casino.org", "big-casino.org", "farm.org"),
        "feeder.org": make_anchor_tags("farm.org"),
        "victim.org": "",
        "casinos-history.org": "",
        "listed.org": "",
    }
    pages_df = table(
        spark,
        [(1, f"http://{host}/", html) for host, html in html_by_host.items()],
        PAGES_SCHEMA,
    )
    result_df = filter_urls(
        pages_df,
        URL_RULES,
        ["casino"],
        seeds=table(spark, [("Listed.org", False)], SEEDS),
    )
    blocked_hosts = {
        host
        for host, verdict in rows(result_df, "host", "verdict")
        if verdict == "block"
    }
    assert blocked_hosts == {"big-casino.org", "farm.org", "feeder.org", "listed.org"}


@pytest.mark.parametrize("broadcast_limit", [2**25, 500])
def test_ranks_match_exact_pagerank_even_when_hot_key_is_split(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(materialize, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(lookups, "ROWS_PER_LANE", 50)
    adjacency = np.random.default_rng(1).random((300, 300)) < 0.006
    adjacency[0, 1:] = adjacency[150:, 0] = True
    np.fill_diagonal(adjacency, False)
    links = [(str(source), str(target)) for source, target in np.argwhere(adjacency)]
    seeds = [
        ("0", True),
        ("1", True),
        ("2", False),
        ("2", True),
        ("3", False),
        (None, True),
        ("4", None),
    ]
    dirty_links = [*links, *links[:20], ("5", "5"), (None, "5"), ("5", None)]
    actual = rows(
        rank_hosts(
            table(spark, dirty_links, LINKS),
            table(spark, seeds, SEEDS),
            steps=8,
            damping=0.2,
        )
    )
    for column, seed_ids, graph in ((1, [0, 1], adjacency), (2, [2, 3], adjacency.T)):
        expected = exact_pagerank(graph, seed_ids, 0.2)
        assert [row[column] for row in actual] == pytest.approx(
            [expected[int(row[0])] for row in actual], abs=1e-6
        )
        assert sum(row[column] for row in actual) == pytest.approx(1)


def test_distrust_diluted_across_many_hosts_does_not_block_them(spark):
    links = [("portal", "bad"), *[(f"reader{i}", "portal") for i in range(200)]]
    ranks_df = rank_hosts(
        table(spark, links, LINKS), table(spark, [("bad", False)], SEEDS)
    )
    assert ranks_df.count() == 202
    assert_rows(ranks_df.where("is_blocked").select("host"), [("bad",), ("portal",)])


def test_empty_input_without_rules_returns_no_rows(spark):
    assert filter_urls(table(spark, [], PAGES_SCHEMA), []).isEmpty()
