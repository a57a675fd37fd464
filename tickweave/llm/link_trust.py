"""URL filters: listed rules first, and for all other pages what the links between hosts say.

Rules allow or block a host, its subdomains and the paths below one. A host is
trusted, or distrusted, as far as rules allow or block its pages. Trust follows
links: who is linked by trusted hosts gains some (personalised PageRank).
Distrust runs against them: who links to blocked hosts takes some over. A host
whose distrust exceeds its trust by a margin is blocked where no rule decides.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.texts import stored

#: Part of its trust or distrust that a host passes on.
DAMPING = 0.85
#: Steps after which what is still passed on is less than a hundredth.
STEPS = 30
#: Distrust beyond trust at which a host is blocked. A host all of whose pages rules block has 1 at least.
MARGIN = 0.2

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = "(?i)<a\\s[^>]*?href\\s*=\\s*[\"']?\\s*((?:https?:)?//[^\"'\\s>]+)"


class Rule(NamedTuple):
    """``host`` with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    allow: bool


def host(url: Column) -> Column:
    """The host in lower case (A-Z only); empty for a null or a text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def rules_of(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For every row of ``hosts`` the rules for it or a domain above it, found by joining on its domains."""
    labels = F.split("host", "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    listed = rules.select(F.col("host").alias("domain"), F.col("path").alias("below"), "allow")
    rule = F.struct(
        (F.char_length("domain") + F.char_length("below")).alias("length"),
        F.char_length("domain").alias("host_length"),
        (~F.col("allow")).alias("blocks"),
        F.concat("domain", "below").alias("rule"),
        "below",
    )
    found = hosts.select("host", F.explode(domains).alias("domain")).join(listed, "domain")
    return found.groupBy("host").agg(F.collect_list(rule).alias("rules"))


def links(pages: DataFrame) -> DataFrame:
    """Links between different hosts with the number of pages that hold them: source, target, n."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)), lambda u: host(F.regexp_replace(u, "^//", "http://"))))
    each = pages.select(host(F.col("url")).alias("source"), F.explode(targets).alias("target"))
    some = (F.col("source") != "") & (F.col("target") != "") & (F.col("source") != F.col("target"))
    return each.where(some).groupBy("source", "target").agg(F.count("*").alias("n"))


def propagate(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """``trust`` and ``distrust`` of every host that ``seeds`` (host, trust, distrust) reach over ``edges``.

    Each step passes on only what the one before brought, and the sum over all
    steps is the PageRank. Hosts without links keep theirs, which changes no
    ratio. A step is summed before it is shuffled and then stored, so neither a
    host with very many links nor a lost executor holds it up.
    """
    edges = stored(edges, "host-links")

    def flow(at: str, to: str, kind: str) -> DataFrame:
        every = edges.groupBy(at).agg(F.sum("n").alias("all"))
        return edges.join(every, at).select(F.lit(kind).alias("kind"), F.col(at).alias("host"), F.col(to).alias("to"), (F.col("n") / F.col("all")).alias("share"))

    flows = stored(flow("source", "target", "trust").unionByName(flow("target", "source", "distrust")), "host-flows")
    kinds = F.explode(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("mass")) for k in ("trust", "distrust")]))
    steps = [stored(seeds.select("host", kinds.alias("s")).select("host", "s.*").where(F.col("mass") > 0), "host-trust")]
    while len(steps) <= STEPS and not steps[-1].isEmpty():
        passed = steps[-1].join(flows, ["kind", "host"]).groupBy("kind", F.col("to").alias("host"))
        steps.append(stored(passed.agg((DAMPING * F.sum(F.col("mass") * F.col("share"))).alias("mass")), "host-trust"))
    total = reduce(DataFrame.unionByName, steps).groupBy("host")
    return total.agg(*[F.sum(F.when(F.col("kind") == k, F.col("mass")).otherwise(0.0)).alias(k) for k in ("trust", "distrust")])


def judge(pages: DataFrame, rules: list[Rule] | DataFrame) -> DataFrame:
    """Judge every page by the longest rule that fits its address, else by its host.

    Takes page_id, url and html; others are ignored. Returns page_id, host,
    path, rule (null if none fits), verdict (``allow`` or ``block``), trust and
    distrust of the host. Of equally long rules the one with the longer host
    counts, then one that blocks. A host that no rule and no link reaches is
    allowed; so are pages without a usable address. Repeated pages return each
    time, and no pages give no rows.
    """
    if not isinstance(rules, DataFrame):
        rules = pages.sparkSession.createDataFrame(rules, "host string, path string, allow boolean")
    placed = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    of_host = stored(rules_of(placed.select("host").distinct(), rules), "host-rules")
    fitting = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["below"])))
    ruled = stored(placed.join(of_host, "host", "left").select("page_id", "host", "path", fitting.alias("best")), "ruled-pages")

    def part(blocks: bool) -> Column:
        return F.avg(F.when(F.col("best.blocks") == blocks, 1.0).otherwise(0.0))

    seeds = ruled.where(F.col("host") != "").groupBy("host").agg(part(False).alias("trust"), part(True).alias("distrust"))
    known = stored(propagate(links(pages), seeds), "host-verdicts")
    blocked = F.coalesce("best.blocks", F.col("distrust") - F.col("trust") > MARGIN, F.lit(False))
    return ruled.join(known, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.when(blocked, "block").otherwise("allow").alias("verdict"),
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trust", "distrust")],
    )
