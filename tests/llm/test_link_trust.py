"""URL verdicts against plain rule matching and a dense PageRank."""

from __future__ import annotations

import re

import numpy as np
import pytest

from tickweave.llm import link_trust
from tickweave.llm.jobs import URL_RULES
from tickweave.llm.link_trust import Rule

# Made-up addresses.
URLS = [
    None, "", "no address", "http://", "HTTP://WWW.Example.ORG/es/1?x=/en/", "https://example.org/en/12", "https://example.org/en/2",
    "https://a.example.org/en/1", "https://badexample.org/es/1", "https://org", "https://org/", "https://x.com/fr/", "https://x.com/de/1#/fr/",
    "https://x.com/fr", "ftp://y.net/a://b.org/", "see\nhttp://z.org/1", "https://org.uk/", "https://ÄX.com/de/",
]


def plain(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best and ("allow" if best.allow else "block")


def test_rules_match_a_plain_search(spark):
    rows = [(i, u, None, "extra") for i, u in enumerate([*URLS, URLS[4]])]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, trust string").repartition(3)
    found = {r["page_id"]: r for r in link_trust.judge(pages, URL_RULES).collect()}
    assert len(found) == len(rows)
    for i, url, *_ in rows:
        host, path, rule, verdict = plain(url)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule)
        assert verdict is None or found[i]["verdict"] == verdict
    assert all(found[i]["verdict"] == "allow" for i in range(4))
    assert link_trust.judge(pages.limit(0), URL_RULES).collect() == []


def page(i, host, *targets):
    return i, f"http://{host}/{i}", "".join(f'<p><A class="x" HREF="{t}">ka</a>' for t in targets)


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    rules = [Rule("good.org", "/", True), Rule("bad.com", "/", False)]
    pages = [
        page(1, "good.org", "//fine.net/x", "https://FINE.net/y", "/own", "http://critic.net"), page(2, "fine.net", "http://good.org/", "http://other.net"),
        page(3, "farm.net", "http://bad.com/1", "http://shop.net/"), page(4, "farm.net", "http://bad.com/2"), page(5, "bad.com", "http://farm.net"),
        page(6, "shop.net", "http://fine.net"), page(7, "alone.net"), page(8, "critic.net", "http://bad.com/3", "http://good.org/"),
        *[page(10 + i, f"fan{i}.net", "http://critic.net") for i in range(3)],
    ]
    judged = link_trust.judge(spark.createDataFrame(pages, "page_id bigint, url string, html string"), rules).collect()
    found = {r["host"]: r for r in judged}
    assert {h for h, r in found.items() if r["verdict"] == "block"} == {"bad.com", "farm.net"}

    edges = {("good.org", "fine.net"): 1, ("good.org", "critic.net"): 1, ("fine.net", "good.org"): 1, ("fine.net", "other.net"): 1, ("farm.net", "bad.com"): 2, ("farm.net", "shop.net"): 1,
             ("bad.com", "farm.net"): 1, ("shop.net", "fine.net"): 1, ("critic.net", "bad.com"): 1, ("critic.net", "good.org"): 1,
             **{(f"fan{i}.net", "critic.net"): 1 for i in range(3)}}
    hosts = sorted({h for e in edges for h in e} | {"alone.net"})
    n = np.zeros((len(hosts), len(hosts)))
    for (a, b), k in edges.items():
        n[hosts.index(a), hosts.index(b)] = k
    for kind, seed, way in (("trust", "good.org", n), ("distrust", "bad.com", n.T)):
        moves = way / np.maximum(way.sum(1, keepdims=True), 1)
        start = np.array([float(h == seed) for h in hosts])
        want = np.linalg.solve(np.eye(len(hosts)) - link_trust.DAMPING * moves.T, start)
        for h, value in zip(hosts, want, strict=True):
            assert h not in found or found[h][kind] == pytest.approx(value, abs=0.02)
