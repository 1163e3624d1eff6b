"""Test URL rule matching and block propagation across aliases. All hosts and pages are synthetic."""

import random
import re
from collections import Counter
from html import unescape
from urllib.parse import urljoin

import pytest
from pyspark.sql import functions as F

from kgrank.llm import url_filter
from kgrank.llm.url_filter import (
    URL_RULES,
    extract_declared_aliases,
    filter_urls,
    url_verdicts,
)
from tests.llm.corpus import read_sample_rows
from tests.model import connected_components

PAGES_SCHEMA = "page_id bigint, url string, html string"
RULES_SCHEMA = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.com/en/",
        "://",
        "http://",
        "http://com",
        "http://com/",
        "x://a.net/es",
    ),
    *(
        "HTTP://WWW.Example.COM/en/x",
        "http://example.com/EN/",
        "http://notexample.com/en/",
    ),
    *(
        "http://a.www.example.com/en/?q#f",
        "http://example.com?x=/en/",
        "http://a.net#/es/",
    ),
    *(
        "http://a.net:80/fr/",
        "http://u@example.com/en/",
        "http://a.net./fr/",
        "http://.net/fr/",
    ),
    *(
        "a?b=http://a.net/fr/://c",
        "http://É.net/fr/\n1",
        "http://" + "a." * 20_000 + "net/es/",
    ),
]


def expected_rule_verdict(page_id, url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    rule, verdict = max(
        matching_rules, key=lambda match: len(match[0]), default=(None, "allow")
    )
    return page_id, host, path, rule, verdict, None


def canonical_link_tag(target):
    return f'<link rel="canonical" href="{target}">'


@pytest.mark.parametrize("urls", [EDGE_CASE_URLS * 2, []], ids=["odd", "empty"])
def test_rules_handle_edge_case_urls_and_empty_input(
    documents, table, urls, either_size
):
    pages = [(i % 7 or None, url, None) for i, url in enumerate(urls)]
    verdicts = filter_urls(
        documents(pages, PAGES_SCHEMA), table(URL_RULES, RULES_SCHEMA)
    ).collect()
    assert Counter(map(tuple, verdicts)) == Counter(
        expected_rule_verdict(*page[:2]) for page in pages
    )


def test_blocks_propagate_to_aliases_unless_one_is_allowlisted(
    documents, table, either_size
):
    rules = [
        ("bad.test", None, "block"),
        ("good.test", "/", "allow"),
        ("good.test", "/", "block"),
    ]
    pages = [
        (1, "http://mirror.test/a", canonical_link_tag("https://BAD.test/x#top")),
        (2, "https://mirror.test/b", '<meta http-equiv="refresh" content="0; url=a">'),
        (3, "http://short.test/0", None),
        (4, "http://mirror.test/a?other", ""),
        (5, "http://bad.test/y", canonical_link_tag("http://good.test/")),
        (6, "http://good.test/", ""),
        (7, "http://copy.test/", canonical_link_tag("//good.test/")),
        (8, "http://self.test/", canonical_link_tag("/")),
    ]
    redirect_rows = [
        (f"http://short.test/{n}", f"http://short.test/{(n + 1) % 9}") for n in range(9)
    ]
    redirect_rows += [
        ("http://short.test/5", "http://mirror.test/b"),
        (None, "http://bad.test/"),
    ]
    redirects = table(redirect_rows, "source string, target string")
    verdicts = filter_urls(
        documents(pages, PAGES_SCHEMA), table(rules, RULES_SCHEMA), redirects
    ).collect()
    blocked_by_alias = ("block", "bad.test/x")
    allowed = ("allow", None)
    assert {row.page_id: (row.verdict, row.blocked_alias) for row in verdicts} == {
        **dict.fromkeys([1, 2, 3], blocked_by_alias),
        **dict.fromkeys([4, 6, 7, 8], allowed),
        5: ("block", None),
    }


def test_extracts_aliases_only_from_canonical_and_refresh_tags(documents):
    html = [
        "<LINK href='/one?a=1&amp;b=2' REL=Canonical>",
        """<meta content="5;URL='two'" http-equiv="Refresh"/>""",
        f"<!-- {canonical_link_tag('/comment')} --><script>{canonical_link_tag('/script')}</script>",
        '<link rel="stylesheet" href="/style"><meta http-equiv="refresh" content="30">',
        canonical_link_tag("http://[broken") + "<!--" * 50_000,
    ]
    pages = documents(
        [(n, "http://a.test/dir/page", text) for n, text in enumerate(html)],
        PAGES_SCHEMA,
    )
    targets = {row.target for row in extract_declared_aliases(pages).collect()}
    assert targets == {"http://a.test/one?a=1&b=2", "http://a.test/dir/two", None}


def test_reference_resolution_matches_urljoin(documents, table):
    rng = random.Random(0)
    prefixes = [
        "",
        "/",
        "//b.test",
        "https://B.test:8",
        "http://b.test",
        "HTTP://b.test",
        "//",
    ]
    parts = [*"/ /x /x.html /. /.. ? ?a=1 &amp; &lt; # #f ;".split(), " ", "é"]
    bases = [
        "http://a.test/d/e?q",
        "https://a.test",
        "https://a.test?q",
        "ftp://a.test/d",
        "page",
    ]
    references = (
        rng.choice(prefixes) + "".join(rng.choices(parts, k=n % 5)) for n in range(4000)
    )
    links = [(rng.choice(bases), reference) for reference in references if reference]
    pages = documents(
        [(0, base, canonical_link_tag(reference)) for base, reference in links],
        PAGES_SCHEMA,
    )
    expected = Counter(
        (base, urljoin(base, unescape(ref).strip())) for base, ref in links
    )
    assert Counter(map(tuple, extract_declared_aliases(pages).collect())) == expected

    simple_links_df = table(
        [("https://b.test/x?a=1&amp;b=2",), ("//b.test",), ("/x.html#f",)],
        "link string",
    )
    resolved_df = simple_links_df.select(
        url_filter._resolve_simple_reference(F.lit(bases[0]), F.col("link"))
    )
    assert all(target for (target,) in resolved_df.collect())


def test_blocks_propagate_in_random_alias_graph_with_hub_and_long_chain(
    documents, table, as_if_huge
):
    rng = random.Random(0)
    hosts = rng.choices(["free.test", "bad.test", "good.test"], [20, 3, 1], k=300)
    hosts += ["free.test"] * 399 + ["bad.test"]
    addresses = [f"{host}/{n}" for n, host in enumerate(hosts)]
    targets = {n: rng.randrange(300) for n in rng.sample(range(300), 170)}
    targets |= dict.fromkeys(range(300, 550), 550) | {n: n + 1 for n in range(550, 699)}
    pages = [
        (
            n,
            f"http://{address}",
            canonical_link_tag(f"//{addresses[targets[n]]}") if n in targets else None,
        )
        for n, address in enumerate(addresses)
    ]
    rules = table(
        [("bad.test", "/", "block"), ("good.test", "/", "allow")], RULES_SCHEMA
    )
    verdicts = filter_urls(documents(pages, PAGES_SCHEMA), rules).collect()

    expected = {}
    for n, component in connected_components(range(700), targets.items()).items():
        blocked = [
            addresses[alias] for alias in component if hosts[alias] == "bad.test"
        ]
        can_inherit_block = hosts[n] == "free.test" and all(
            hosts[alias] != "good.test" for alias in component
        )
        blocked_alias = min(blocked, default=None) if can_inherit_block else None
        expected[n] = (
            "block" if blocked_alias or hosts[n] == "bad.test" else "allow"
        ), blocked_alias
    assert {
        row.page_id: (row.verdict, row.blocked_alias) for row in verdicts
    } == expected


def test_rejects_invalid_rules(documents, table):
    with pytest.raises(ValueError, match="2 rules"):
        filter_urls(
            documents([], PAGES_SCHEMA),
            table([(None, "/", "block"), ("a", "/", "deny")], RULES_SCHEMA),
        )


def test_query_applies_url_rules(spark, medium_tables):
    expected = [
        expected_rule_verdict(*page)
        for page in read_sample_rows(medium_tables, "pages", "page_id", "url")
    ]
    assert sorted(map(tuple, url_verdicts(spark, medium_tables).collect())) == sorted(
        expected
    )
