"""Link verdicts: ranks against a plain PageRank, and which hosts are blocked."""

import numpy as np
import pytest

from rentwise.llm import url_verdicts


def verdicts(spark, pages):
    """Verdict by host, from (host, hosts that its page links to)."""
    rows = [(k, f"http://{host}/", "".join(f'<a href="//{t}/">x</a>' for t in targets)) for k, (host, targets) in enumerate(pages)]
    return {r["host"]: r["verdict"] for r in url_verdicts.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}


def test_ranks_equal_a_plain_pagerank(spark):
    draw, n = np.random.default_rng(2), 12
    weights = draw.integers(0, 4, (n, n)) * (draw.random((n, n)) < 0.3)
    np.fill_diagonal(weights, 0)
    weights[3] = 0      # a host without links
    trusted, blocked = np.isin(np.arange(n), (0, 5)), np.isin(np.arange(n), (3, 7))
    edges = spark.createDataFrame([(f"h{a}", f"h{b}", float(weights[a, b])) for a, b in zip(*weights.nonzero())], "source string, target string, weight double")
    seeds = spark.createDataFrame([(f"h{k}", float(trusted[k]), float(blocked[k])) for k in range(n)], "host string, trusted double, blocked double")
    got = {r["host"]: (r["rank"], r["trust"], r["distrust"]) for r in url_verdicts.propagate(edges, seeds, tolerance=1e-4).collect()}
    part = 0.85 * weights / np.maximum(weights.sum(1, keepdims=True), 1)
    rank = np.linalg.solve(np.eye(n) - part.T, np.full(n, 0.15))
    trust = np.linalg.solve(np.eye(n) - part.T, 0.15 * trusted)
    distrust = np.linalg.solve(np.eye(n) - part * ~blocked[:, None], blocked.astype(float))
    for k in range(n):
        assert got[f"h{k}"] == pytest.approx((rank[k], trust[k], distrust[k]), abs=2e-3)


def test_one_bad_link_among_many_blocks_nobody(spark):
    """Seven news sites, each with fifty links to others and one to the next site; the last one links to a blocked host."""
    others = [f"site{k}.info" for k in range(50)]
    chain = [*(f"news{k}.info" for k in range(7)), "spam.net"]
    got = verdicts(spark, [(host, [*others, chain[k + 1]]) for k, host in enumerate(chain[:-1])] + [("spam.net", []), ("ring.info", ["spam.net"]), ("ring2.info", ["ring.info"])])
    assert {host for host, verdict in got.items() if verdict == "block"} == {"spam.net", "ring.info", "ring2.info"}


def test_hosts_below_a_public_suffix_are_strangers(spark):
    # bad.co.uk links only to a blocked host; the others share nothing with it but the suffix.
    got = verdicts(spark, [("bad.co.uk", ["spam.net"]), ("museum.co.uk", []), ("shop.bad.co.uk", []), ("me.github.io", []), ("you.github.io", ["spam.net"]), ("10.0.0.1", ["spam.net"]), ("11.0.0.1", [])])
    assert {host for host, verdict in got.items() if verdict == "allow"} == {"museum.co.uk", "me.github.io", "11.0.0.1"}
