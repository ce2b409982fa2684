"""Test URL rules against a reference implementation and trust propagation against a linear solve.

All hosts are synthetic.
"""

from __future__ import annotations

import re

import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows
from tiffin.llm import queries
from tiffin.llm.frames import read_table
from tiffin.llm.link_graph import propagate_trust
from tiffin.llm.url_filter import classify_urls, create_rules_df

VERDICT_COLUMNS = ("page_id", "host", "path", "rule", "verdict")


def run_url_filter(spark, rows, rules=queries.URL_RULES):
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, url string, html string", rows)
    )
    return classify_urls(pages_df, create_rules_df(spark, rules))


def reference_verdict(page_id: int | None, url: str | None) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_edge_case_urls_use_longest_matching_rule(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://example.com",
            "http://example.com?/en/",
        ),
        *("HTTP://WWW.Example.COM/en/a", "http://a.www.example.com/en/", "ftp://com/"),
        *(
            "http://xwww.example.com/en/#b",
            "http://example.com/EN/",
            "http://example.com:80/en/",
        ),
        *("http://a.net/es/?u=http://b.com/", "http://internet/fr/"),
        "http://É.net/fr/" + "a" * 10**6,
    ]
    rows = [
        (None, urls[6], None),
        (0, None, ""),
        *((n, url, None) for n, url in enumerate(urls)),
    ]
    assert collect_sorted_rows(run_url_filter(spark, rows), *VERDICT_COLUMNS) == [
        reference_verdict(*row[:2]) for row in rows
    ]


def test_corpus_verdicts_match_reference(spark, corpus):
    pages = collect_sorted_rows(read_table(spark, corpus, "pages"), "page_id", "url")
    assert collect_sorted_rows(
        queries.url_verdicts(spark, corpus), *VERDICT_COLUMNS
    ) == [reference_verdict(*p) for p in pages]


def test_tie_break_prefers_longer_host_then_block(spark):
    rules = [("block", "org", "/ab"), ("allow", "a.org", "/"), ("allow", None, "/abc")]
    rules += [("allow", "b.org", "/"), ("block", "B.org", "/")]
    rows = [(0, "http://a.org/abc", None), (1, "http://b.org/", None)]
    assert collect_sorted_rows(
        run_url_filter(spark, rows, rules), "rule", "verdict"
    ) == [
        ("a.org/", "allow"),
        ("b.org/", "block"),
    ]


def test_handles_many_rules_per_host(spark, no_broadcasts):
    rules_df = spark.range(0, 100_000, 2).selectExpr(
        "'block' AS verdict",
        "'forum.test' AS host",
        "concat('/user/', id, '/') AS path",
    )
    pages_df = spark.range(1000).selectExpr(
        "id AS page_id",
        "concat('http://m.forum.test/user/', id, '/posts') AS url",
        "'' AS html",
    )
    expected = [(n, None if n % 2 else f"forum.test/user/{n}/") for n in range(1000)]
    assert (
        collect_sorted_rows(classify_urls(pages_df, rules_df), "page_id", "rule")
        == expected
    )


def test_unmatched_hosts_are_classified_by_link_graph(spark, no_broadcasts):
    links = {
        "good": ["friend", "reporter"],
        "reporter": ["farm"],
        "farm": ["spam", "friend"],
        "feeder": ["farm", "farm"],
        "spam": ["victim"],
        "victim": [],
        "friend": [],
        "island": ["island"],
    }
    link_template = (
        "<p>" * 50_000 + "<A class=x HREF='//{}.TEST/a'>x</a> <a href=/home>"
    )
    rows = [
        (page_id, f"https://{host}.test/", "".join(map(link_template.format, targets)))
        for page_id, (host, targets) in enumerate(links.items())
    ]
    result_df = run_url_filter(
        spark, rows, [("allow", "good.test", "/"), ("block", "spam.test", "/")]
    )
    assert collect_sorted_rows(
        result_df.filter("verdict = 'block'"), "host", "distrust"
    ) == [
        ("farm.test", pytest.approx(0.85)),
        ("feeder.test", pytest.approx(0.85**2 / 2)),
        ("spam.test", 1),
    ]


def test_distrust_propagates_through_large_link_farm_to_hub(spark):
    farm_urls = [f"//farm{n}.test/" for n in range(3000)]
    rows = [(0, "http://hub.test/", "".join(f"<a href={url}>" for url in farm_urls))]
    rows += [(1, "http://spam.test/", "")]
    rows += [
        (n, f"http:{url}", "<a href=//spam.test/>")
        for n, url in enumerate(farm_urls, 2)
    ]
    result_df = run_url_filter(spark, rows, [("block", "spam.test", "/")])
    assert collect_sorted_rows(
        result_df.filter("page_id = 0 OR verdict = 'block'"), "distrust", "verdict"
    ) == [
        (pytest.approx(0.85**2), "block"),
        (1, "block"),
    ]


def test_propagation_solves_pagerank_equations(spark):
    adjacency = (np.random.default_rng(1).random((12, 12)) < 0.2) | (np.arange(12) == 5)
    edges = [
        (f"h{source:02}", f"h{target:02}") for source, target in np.argwhere(adjacency)
    ]
    seeds_df = create_df(
        spark, "host string, trusted boolean", [("h00", True), ("h05", False)] * 2
    )
    links_df = create_df(
        spark, "source string, target string", [*edges, *edges[:5], ("h00", None)]
    )
    scores = np.array(
        [
            row[1:]
            for row in collect_sorted_rows(
                propagate_trust(links_df, seeds_df, 0.5, 1e-3)
            )
        ]
    )
    np.fill_diagonal(adjacency, False)
    for column, seed, graph in ((0, 0, adjacency), (1, 5, adjacency.T)):
        transition = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(np.eye(12) - 0.5 * transition.T, np.eye(12)[seed])
        assert scores[:, column] == pytest.approx(expected, abs=2e-3)


def test_handles_empty_pages_and_empty_rules(spark):
    assert run_url_filter(spark, []).collect() == []
    assert collect_sorted_rows(
        run_url_filter(spark, [(0, "http://a/", "")], []), *VERDICT_COLUMNS
    ) == [reference_verdict(0, "http://a/")]
