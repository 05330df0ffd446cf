"""Verdicts on URLs: rules for known hosts and paths, link-graph propagation for the others.

Where no rule fits, the host decides. Two ranks spread over the links between hosts:

* Trust is a personalised PageRank: a walk over links that begins at hosts whose
  pages the rules mostly allow. Held against the host's ordinary PageRank, it
  says which part of the host's rank comes from trusted hosts.
* Distrust spreads against the links from hosts whose pages the rules mostly block. It is
  the chance that a walk from the host ends at one of these, so a host with one bad
  link among fifty has hardly any.

A host is blocked when its distrust exceeds its own threshold, which rises from ``BLOCKED_FROM``
without trust to 1 for a host that only trusted hosts lead to.

A host is also linked with its parent domain, which the same owner controls, in both
directions. Public suffixes such as ``co.uk``, under which anybody can register, and IP
addresses are no parent domains.

Everything is DataFrame functions. Pages are reduced to host edges before the
first join; the ranks are written to the shared scratch folder every few steps.

Nulls and odd rows: a null URL or one without ``://`` has an empty host and path,
fits no rule and is allowed. Null pages have no links. Repeated rows are each
returned; other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.sources.scratch import materialize
from rentwise.sources.tables import read_table

#: (host and path, verdict): a rule holds for the host, its subdomains and every path that begins so; the longest wins.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))
TOLERANCE = 1e-3        # share of all walks that are longer than those counted
DAMPING = 0.85          # chance that a walk goes on at each host
STEPS_PER_TABLE = 4     # steps computed between two written tables
BLOCKED_FROM = 0.5      # distrust above which a host without trust is blocked
#: Labels under which countries register names for anybody (as in co.uk), and hosting domains that do the same.
REGISTRY_LABELS = ("ac", "co", "com", "edu", "go", "gob", "gov", "gouv", "govt", "gv", "ltd", "me", "mil", "ne", "net", "nhs", "nom", "or", "org", "plc", "sch")
SHARED_DOMAINS = ("appspot.com", "azurewebsites.net", "blogspot.com", "cloudfront.net", "github.io", "gitlab.io", "herokuapp.com", "netlify.app", "pages.dev", "tumblr.com", "vercel.app", "web.app", "wixsite.com", "wordpress.com")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?`` or ``#``, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of rule and verdict, or null."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def shared_suffix(domain: Column) -> Column:
    """Whether anybody can register names below ``domain``."""
    labels = F.split(domain, r"\.")
    registry = (F.size(labels) == 2) & (F.length(F.element_at(labels, -1)) == 2) & F.element_at(labels, 1).isin(*REGISTRY_LABELS)
    return (F.size(labels) < 2) | registry | domain.isin(*SHARED_DOMAINS)


def host_edges(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``weight``: links between the hosts of ``pages`` (host, html), and ties to parent domains."""
    targets = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    links = pages.where(F.col("html").contains("//")).select(F.col("host").alias("source"), targets.alias("target"))
    links = links.withColumn("target", F.translate("target", UPPER, LOWER)).where("source <> target and source <> ''").groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    hosts = pages.select("host").union(links.select("target")).where("host <> ''").distinct()
    parents = hosts.where(~F.col("host").rlike(r"^[0-9.]+(:[0-9]+)?$|^\[")).select(F.col("host").alias("source"), F.regexp_extract("host", r"^[^.]+\.(.+)$", 1).alias("target"))
    parents = parents.where(~shared_suffix(F.regexp_replace("target", ":[0-9]+$", "")))
    ties = [parents, parents.select(F.col("target").alias("source"), F.col("source").alias("target"))]
    every = reduce(DataFrame.unionByName, (t.withColumn("weight", F.lit(1.0)) for t in ties), links)
    return every.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def propagate(edges: DataFrame, seeds: DataFrame, *, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """``host``, ``rank``, ``trust`` and ``distrust`` from ``seeds`` (host, trusted, blocked), which has every host.

    ``rank`` is the ordinary PageRank, with one as the average of hosts that all have
    links; ``trust`` is the part of it from walks that begin at trusted hosts. ``distrust`` is
    1 at blocked hosts and the damped mean of a host's link targets elsewhere. Each
    step lengthens the walks by one link, up to the length that only ``tolerance`` of them exceed.
    """
    total = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    parts = edges.join(total, "source").select("source", "target", (damping * F.col("weight") / F.col("total")).alias("part"))
    back = parts.join(seeds.where("blocked > 0").select(F.col("host").alias("source")), "source", "left_anti")
    flows = [parts.withColumn("kind", F.explode(F.array(F.lit("rank"), F.lit("trust")))),
             back.select(F.col("target").alias("source"), F.col("source").alias("target"), "part", F.lit("distrust").alias("kind"))]
    flows = materialize(reduce(DataFrame.unionByName, flows), "host-flows")
    begin = F.create_map(F.lit("rank"), F.lit(1 - damping), F.lit("trust"), (1 - damping) * F.col("trusted"), F.lit("distrust"), F.col("blocked"))
    begin = materialize(seeds.select("host", F.explode(begin).alias("kind", "value")).where("value > 0"), "host-seeds")
    ranks, steps = begin, ceil(log(tolerance) / log(damping))
    for step in range(1, steps + 1):
        moved = ranks.withColumnRenamed("host", "source").join(flows, ["kind", "source"])
        moved = moved.select(F.col("target").alias("host"), "kind", (F.col("value") * F.col("part")).alias("value"))
        ranks = moved.unionByName(begin).groupBy("host", "kind").agg(F.sum("value").alias("value"))
        if step % STEPS_PER_TABLE == 0 or step == steps:
            ranks = materialize(ranks, "host-ranks")
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("value")).otherwise(0.0)).alias(kind)
    return ranks.groupBy("host").agg(of("rank"), of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, *, rules=RULES, blocked_from: float = BLOCKED_FROM) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row of ``pages`` (page_id, url, html)."""
    parsed = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    ruled = parsed.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules))
    part = lambda verdict: (F.avg(F.when(F.col("found.verdict") == verdict, 1.0).otherwise(0.0)) >= 0.5).cast("double")
    judged = ruled.where("host <> ''").groupBy("host").agg(part("allow").alias("trusted"), part("block").alias("blocked"))
    edges = materialize(host_edges(parsed), "host-edges")
    # Hosts without a page of their own are judged by what the rules say about their front page.
    linked = edges.select(F.explode(F.array("source", "target")).alias("host")).distinct().withColumn("found", fitting_rule(F.col("host"), F.lit("/"), rules))
    linked = linked.groupBy("host").agg(part("allow").alias("trusted"), part("block").alias("blocked"))
    known = F.max(F.struct("paged", "trusted", "blocked")).alias("known")
    seeds = judged.withColumn("paged", F.lit(1)).unionByName(linked.withColumn("paged", F.lit(0))).groupBy("host").agg(known).select("host", "known.*")
    ranks = propagate(edges, materialize(seeds, "host-rules"))
    threshold = blocked_from + (1 - blocked_from) * F.col("trust") / F.col("rank")
    blocked = materialize(ranks.where(F.col("distrust") > threshold).select("host", F.lit("block").alias("by_host")), "blocked-hosts")
    verdict = F.coalesce("found.verdict", "by_host", F.lit("allow"))
    return ruled.drop("html").join(blocked, "host", "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every URL of the ``pages`` table."""
    return judge_urls(read_table(spark, data_dir, "pages"))
