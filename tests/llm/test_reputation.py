"""Verdicts on made-up web addresses: rules against a plain version, reputations by their laws."""

import random

from tributary.llm.queries import URL_RULES
from tributary.llm.reputation import Rule, judge_urls

COLUMNS = "page_id long, url string, host string, verdict int, bad boolean"


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
    return host, rest[cut:].split("?")[0].split("#")[0]


def best_rule(host, path):
    fit = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fit, key=lambda r: len(r.host + r.path), default=None)


def test_rules_and_parts(spark):
    rng = random.Random(1)
    hosts = ["Example.net", "a.example.net", "aexample.net", "net", "x.org", "www.EXAMPLE.com", "ÄB.com", "u@x.net:80", ""]
    ends = ["", "/", "/en/x", "/en", "/de/?q=/fr/", "/fr/#a", "?/de/", "#x://y", "/EN/", "/de/\nnew?line"]
    urls = [f"{rng.choice(['http', '', 'a\nb'])}://{h}{e}" for h in hosts for e in ends] + [None, "", "example.net/en/", "a:/b", "x://"]
    found = judge_urls(spark.createDataFrame([(k, u, "x", 1, None) for k, u in enumerate(urls)], COLUMNS), URL_RULES).collect()
    assert len(found) == len(urls)
    for r in found:
        rule = best_rule(*split(urls[r.page_id]))
        assert (r.host, r.path) == split(urls[r.page_id])
        assert r.rule == (rule and rule.host + rule.path) and r.verdict in ("allow", "block")
        assert rule is None or r.verdict == rule.verdict


def test_reputation_needs_evidence_and_is_shared(spark):
    def pages(host, good, bad, unknown=1):
        return [(f"http://{host}/", x) for x in [False] * good + [True] * bad + [None] * unknown]

    rows = (pages("bad.farm.com", 1, 60) + pages("worse.farm.com", 0, 50) + pages("new.farm.com", 0, 0) + pages("one.shop.com", 0, 1)
            + [page for k in range(40) for page in pages(f"h{k}.site{k}.com", 12, k % 2)] + pages("big.site.org", 300, 30) + pages("", 0, 0))
    frame = spark.createDataFrame([(k, url, None, None, bad) for k, (url, bad) in enumerate(rows)], COLUMNS)
    found = {r.host: r for r in judge_urls(frame, [], bad="bad").collect()}
    assert {h for h, r in found.items() if r.verdict == "block"} == {"bad.farm.com", "worse.farm.com", "new.farm.com"}
    assert found["one.shop.com"].bound < found["new.farm.com"].bound < found["worse.farm.com"].bound


def test_hosts_go_that_rules_block_mostly(spark):
    urls = ["http://a.com/x"] * 40 + ["http://a.com/y", "http://b.org/x"] + ["http://b.org/y"] * 40 + ["http://c.net/y"] * 9 + [None]
    frame = spark.createDataFrame([(k, url, None, None, None) for k, url in enumerate(urls)], COLUMNS)
    assert {r.verdict for r in judge_urls(frame, []).collect()} == {"allow"}
    found = judge_urls(frame, [Rule("block", "com", "/x"), Rule("block", "org", "/x")]).collect()
    assert {(r.host, r.path, r.verdict) for r in found} == {
        ("a.com", "/x", "block"), ("a.com", "/y", "block"), ("b.org", "/x", "block"), ("b.org", "/y", "allow"), ("c.net", "/y", "allow"), ("", "", "allow")}
    assert judge_urls(frame.limit(0), [Rule("block", "com")]).count() == 0
