"""Address rules against trying every rule on every page."""

from __future__ import annotations

import random

from funnelcast.llm.url_rules import judge_urls

PAGES = "page_id long, url string, rule string, key string"
RULES = "host string, path string, verdict string"


def by_trying_all(url: str | None, rules: list[tuple]) -> tuple:
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host, path = rest[:cut].lower(), rest[cut:].split("#")[0].split("?")[0]
    fitting = [
        (len(h + p), len(h), h + p, verdict)
        for h, p, verdict in rules
        if (host == h or host.endswith(f".{h}") or not h) and path.startswith(p)
    ]
    return host, path, *(max(fitting)[2:] if fitting else (None, "allow"))


def test_equals_trying_every_rule(spark):
    draw = random.Random(5)
    host = lambda most: ".".join(draw.choice(["a", "b", "aa", "c-d"]) for _ in range(draw.randint(1, most)))
    path = lambda: "".join(draw.choice(["/", "x", "y/"]) for _ in range(draw.randint(0, 4)))
    rules = {(host(3), path()): draw.choice(["allow", "block"]) for _ in range(60)}
    rules = [(*where, verdict) for where, verdict in rules.items()]
    urls = [f"http://{host(5)}/{path()}{draw.choice(['', '?q=/x', '#/x'])}" for _ in range(2000)]
    pages = spark.createDataFrame([(i, url, "", "") for i, url in enumerate(urls)], PAGES)
    got = {row.page_id: tuple(row[1:]) for row in judge_urls(pages, spark.createDataFrame(rules, RULES)).collect()}
    assert got == {i: by_trying_all(url, rules) for i, url in enumerate(urls)}


def test_odd_rows(spark):
    urls = [None, "", "no scheme", "http://", "ftp://EXAMPLE.org?x", "http://a.example.org/p\nq?", "http://badexample.org/", "x://a://b/c"]
    rules = [("Example.org", "", "allow"), ("example.org", None, "block"), ("b", "/", None)]
    pages = spark.createDataFrame([(1, url, "", "") for url in urls + urls[-4:]], PAGES)
    got = sorted(tuple(row[1:]) for row in judge_urls(pages, spark.createDataFrame(rules, RULES)).na.fill("-").collect())
    once = [("badexample.org", "/", "-", "allow"), ("a.example.org", "/p\nq", "example.org", "block"),
            ("example.org", "", "example.org", "block"), ("a:", "//b/c", "-", "allow")]
    assert got == sorted([("", "", "-", "allow")] * 4 + once * 2)


def test_a_rule_for_every_host_and_no_rules(spark):
    pages = spark.createDataFrame([(1, "http://a.b/c", "", ""), (None, None, "", "")], PAGES)
    all_blocked = judge_urls(pages, spark.createDataFrame([(None, "", "block")], RULES))
    assert {row.verdict for row in all_blocked.collect()} == {"block"}
    none = spark.createDataFrame([], RULES)
    assert [(row.rule, row.verdict) for row in judge_urls(pages, none, "review").collect()] == [(None, "review")] * 2
    assert judge_urls(pages.limit(0), none).count() == 0
    assert judge_urls(pages.limit(0), spark.createDataFrame([("a", "", "block")], RULES)).count() == 0
