"""URL rules and the spread of trust over made-up pages."""

import random

from retainlab.llm.hosts import DAMPING, judge_urls, spread

SCHEMA = "page_id long, url string, html string"
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "bad.com/")]


def verdicts(spark, rows):
    return {r["page_id"]: r for r in judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()}


def test_the_longest_fitting_rule_decides(spark):
    got = verdicts(spark, [
        (1, "https://WWW.Example.ORG/es/page?q=1", ""), (2, "http://example.org/en", None), (3, "http://example.org/es", ""),
        (4, "http://notexample.org/es/", ""), (5, "http://organic/", ""), (6, "http://a.bad.com/#x/y", "")])
    assert {k: (r["host"], r["path"], r["rule"], r["verdict"]) for k, r in got.items()} == {
        1: ("www.example.org", "/es/page", "example.org/es/", "block"), 2: ("example.org", "/en", "org/", "allow"),
        3: ("example.org", "/es", "org/", "allow"), 4: ("notexample.org", "/es/", "org/", "allow"),
        5: ("organic", "/", None, "allow"), 6: ("a.bad.com", "/", "bad.com/", "block")}


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    link = lambda host: f'<a href="http://{host}/x">x</a>'
    got = verdicts(spark, [
        (1, "http://good.org/", link("friend.net")), (2, "http://friend.net/", ""), (3, "http://bad.com/", ""),
        (4, "http://farm.net/", link("bad.com")), (5, "http://alone.net/", "")])
    assert [got[k]["verdict"] for k in (2, 4, 5)] == ["allow", "block", "allow"]
    assert got[2]["trust"] == 1 and got[4]["trust"] == 0 and got[5]["trust"] is None


def test_odd_rows(spark):
    rows = [(1, None, None), (2, "no scheme", "x"), (3, "http://", ""), (4, "http://x.org", None), (4, "http://x.org", None), (None, "http://x.org/", "")]
    pages = spark.createDataFrame([(*r, "a", 1) for r in rows], SCHEMA + ", host string, count int")
    got = judge_urls(pages, RULES).collect()
    assert sorted((str(r["page_id"]), r["host"], r["path"], r["rule"], r["verdict"]) for r in got) == sorted(
        [("1", "", "", None, "allow"), ("2", "", "", None, "allow"), ("3", "", "", None, "allow"), ("None", "x.org", "/", "org/", "allow")]
        + 2 * [("4", "x.org", "", None, "allow")], key=lambda r: (r[0], r[1]))
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_spread_equals_plain_pagerank(spark):
    rng, hosts = random.Random(8), range(30)
    edges, seeds = [], [("allow", "h0", 2.0), ("allow", "h3", 1.0), ("block", "h5", 4.0)]
    for kind in ("allow", "block"):
        for host in hosts:
            to = rng.sample([h for h in hosts if h != host], rng.randint(0, 3))
            edges += [(kind, f"h{host}", f"h{t}", 1 / len(to)) for t in to]
    found = spread(spark.createDataFrame(edges, "kind string, source string, target string, weight double"),
                   spark.createDataFrame(seeds, "kind string, host string, mass double"))
    held = {(k, h): m for k, h, m in seeds}
    for _ in range(300):
        new = {(k, h): m * (1 - DAMPING) for k, h, m in seeds}
        for kind, source, target, weight in edges:
            new[kind, target] = new.get((kind, target), 0) + DAMPING * weight * held.get((kind, source), 0)
        held = new
    got = {(r["kind"], r["host"]): r["mass"] for r in found.collect()}
    assert got.keys() == {k for k, m in held.items() if m > 0}
    for kind, total in (("allow", 3), ("block", 4)):
        assert sum(abs(got[k] - held[k]) for k in got if k[0] == kind) <= 0.001 * total


def test_trust_reaches_the_end_of_a_long_chain(spark):
    chain = ["good.org", *(f"site{k}.net" for k in range(20))]
    rows = [(k, f"http://{host}/", f'<a href="http://{to}/">x</a>') for k, (host, to) in enumerate(zip(chain, [*chain[1:], chain[-1]]))]
    got = verdicts(spark, rows)
    assert all(got[k]["trust"] == 1 and got[k]["verdict"] == "allow" for k in got) and len(got) == 21
