"""Test URL filtering by rules and path templates. All URLs are synthetic."""

import re

import pytest

from tabwright.llm import jobs
from tabwright.llm.url_filter import classify_urls
from tabwright.runtime import literal_frame
from tests.compare import assert_rows
from tests.llm.samples import with_colliding_columns
from tests.session import plan_of

SITE = "https://site.example.net"
NAMES = [first + second for first in "abcdef" for second in "uvwxy"]
LABELLED_URLS = [
    *((f"{SITE}/casino/{n}.html", n > 1) for n in range(30)),
    *(
        (f"{SITE}/{section}/{n}.html", n < 2)
        for section in ("news", "sport")
        for n in range(30)
    ),
    *((f"https://blog.example.net/{name}/ads", True) for name in NAMES),
    *((f"https://blog.example.net/{name}/posts", False) for name in NAMES),
    *(
        (f"https://even.example.net/{lang}/{n}", n < 3)
        for lang in ("en", "de")
        for n in range(20)
    ),
    *(
        (f"https://bad.example.com/{lang}/{n}", True)
        for lang in ("en", "fr")
        for n in range(20)
    ),
    ("https://once.example.net/page", True),
]
UNLABELLED_URLS = {
    f"{SITE}/casino/999.html?x=1": ("block", "/casino/*.html"),
    f"{SITE}/news/999.html": ("allow", "/news/*.html"),
    "https://blog.example.net/newcomer/ads": ("block", "/*/ads"),
    "https://blog.example.net/newcomer/posts": ("allow", "/*/posts"),
    "https://even.example.net/en/99": ("allow", "/*/*"),
    "https://bad.example.com/it/99": ("block", "/*/*"),
    "https://bad.example.com/fr/99": ("allow", "/*/*"),
    "https://other.example.net/casino/1.html": ("allow", "/*/*"),
}
EDGE_CASE_URLS = [
    None,
    None,
    "",
    "example.org/es/",
    "x://org",
    "x://Org/",
    "x://notorg/",
    "x://É.COM/de/#/",
]
EDGE_CASE_URLS += [
    "x://a.example.org/es/1",
    "x://example.org/en/19",
    "x://example.org/EN/1",
    "x://com?/de/",
]
EDGE_CASE_URLS += [
    "x://com/fr/?u=y://z",
    "x://a\n.com/de/\n",
    "x://deep.net" + "/a" * 2000,
]


def make_pages(spark, rows):
    schema = "page_id long, url string, is_bad boolean"
    return with_colliding_columns(
        literal_frame(spark, [(None, *row) for row in rows], schema)
    )


def by_rule(url):
    host, path = re.match(r"(?s)(?:.*?://([^/?#]*)([^?#]*))?", url or "").groups("")
    host = host.encode().lower().decode()
    matching_rules = [
        rule
        for rule in jobs.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda rule: len(rule.name), default=None)
    return host, path, *((rule.name, rule.verdict) if rule else (None, None))


@pytest.fixture(scope="module")
def judged(spark):
    rows = LABELLED_URLS + [(url, None) for url in [*UNLABELLED_URLS, *EDGE_CASE_URLS]]
    classified_df = classify_urls(make_pages(spark, rows), jobs.URL_RULES)
    assert not re.search("Python|Arrow|Cartesian", plan_of(classified_df))
    results = classified_df.collect()
    assert_rows([row[1:4] for row in results], [by_rule(url)[:3] for url, _ in rows])
    return {(row.host, row.path): row for row in results}


@pytest.mark.parametrize("url", UNLABELLED_URLS)
def test_unlabelled_url_uses_rule_or_falls_back_to_template(judged, url):
    row = judged[by_rule(url)[:2]]
    assert (row.verdict, row.template) == UNLABELLED_URLS[url]


def test_single_bad_label_does_not_block_template(judged):
    row = judged["once.example.net", "/page"]
    assert row.verdict == "allow" and 0.5 < row.purity < 0.6


def test_edge_case_urls_use_longest_matching_rule_or_default_to_allow(judged):
    for host, path, _, verdict in map(by_rule, EDGE_CASE_URLS):
        assert judged[host, path].verdict == (verdict or "allow")


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(make_pages(spark, [])).collect() == []


def test_job_classifies_every_page(spark, usual_dir):
    urls = jobs.read_table(spark, usual_dir, "pages").select("page_id", "url").collect()
    results = jobs.filter_urls(spark, usual_dir).collect()
    rule_verdicts = [(*row[:4], row.rule and row.verdict) for row in results]
    assert_rows(rule_verdicts, [(page_id, *by_rule(url)) for page_id, url in urls])
    assert {row.verdict for row in results} == {"allow", "block"}


def test_template_preserves_all_segments_of_deep_path(spark):
    path = "/loop" * 200_000
    rows = [(n, f"https://trap.example.net{path}", True) for n in range(8)]
    pages = literal_frame(spark, rows, "page_id long, url string, is_bad boolean")
    results = classify_urls(pages).collect()
    assert [(row.template == path, row.verdict) for row in results] == [
        (True, "block")
    ] * 8
