"""URL filtering by rules and, where no rule fits, by the company a host keeps.

Rules name a host and the beginning of a path and hold for the host and its
subdomains; the longest fitting rule decides.  Hosts whose pages the rules
allow seed trust, hosts whose pages they block seed distrust.  Both spread
over a graph of hosts as personalised PageRank: trust along links, distrust
against them, since linking to a bad host says something about the linking
one.  Hosts also link with the domain they belong to.  A page that no rule
fits is blocked when its host holds more distrust than trust.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
TOLERANCE = 0.001
ROUNDS_STORED = 4
# Every round runs a task for so many edges, since a small graph in many tasks is mostly shuffle files.
EDGES_PER_TASK = 200_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LINK = r"""(?i)\bhref\s*=\s*["']?[a-z][a-z0-9+.-]*://([^/?#"'\s>]*)"""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in small letters) and path of a URL; both empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), CAPITALS, SMALL), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; null where none does.  Of equally long rules a blocking one wins."""
    rule = verdict = F.lit(None).cast("string")
    for action, text in sorted(rules, key=lambda r: (len(r[1]), r[0] == "block", r[1])):
        domain, _, begin = text.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit("/" + begin))
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, action).otherwise(verdict)
    return rule, verdict


def host_edges(pages: DataFrame) -> DataFrame:
    """Edges (source, target, weight) between different hosts: links in pages, and a host with its parent domain both ways.

    The weights of a source add up to one.
    """
    found = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    links = (pages.where(F.contains("html", F.lit("://"))).select(F.col("host").alias("source"), found.alias("target"))
             .groupBy("source", F.translate("target", CAPITALS, SMALL).alias("target")).count())
    hosts = pages.select("host").union(links.select("target")).distinct()
    # Each host names all domains above it down to two labels, so parents that own no page are in the graph too.
    labels = F.split("host", r"\.")
    chain = hosts.select(F.explode(F.expr("transform(sequence(0, greatest(size(split(host, '[.]')) - 3, 0)), k -> struct("
                                          "array_join(slice(split(host, '[.]'), k + 1, 1000), '.') as child,"
                                          "array_join(slice(split(host, '[.]'), k + 2, 1000), '.') as parent))")).alias("x"), F.size(labels).alias("size"))
    family = chain.where("size > 2").select("x.child", "x.parent").distinct()
    both = family.select(F.col("child").alias("source"), F.col("parent").alias("target"), F.lit(1).alias("count"))
    edges = (links.unionByName(both).unionByName(both.select(F.col("target").alias("source"), F.col("source").alias("target"), "count"))
             .where("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.sum("count").alias("count")))
    totals = edges.groupBy("source").agg(F.sum("count").alias("total"))
    return edges.join(totals, "source").select("source", "target", (F.col("count") / F.col("total")).alias("weight"))


def spread(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE, damping: float = DAMPING) -> DataFrame:
    """Personalised PageRank of several kinds at once.

    ``edges`` has kind, source, target and weight, ``seeds`` kind, host and
    mass.  Returns kind, host and mass.  Mass moves on until what all further
    rounds could add is within ``tolerance`` of each kind's seeds.
    """
    # An edge without weight leads from each host to itself and keeps what it holds.
    hosts = edges.select("kind", "source").union(edges.select("kind", "target")).union(seeds.select("kind", "host")).distinct()
    steps = edges.select("kind", "source", "target", "weight").union(hosts.select("kind", "source", "source", F.lit(None).cast("double"))).checkpoint()
    tasks = 1 + steps.count() // EDGES_PER_TASK
    steps = steps.coalesce(tasks)
    totals = {r["kind"]: r["total"] for r in seeds.groupBy("kind").agg(F.sum("mass").alias("total")).collect()}
    start = F.col("mass") * (1 - damping)
    state = seeds.select("kind", "host", start.alias("moving"), start.alias("mass")).coalesce(tasks)
    moved = F.col("moving") * F.col("weight") * damping
    while True:
        for _ in range(ROUNDS_STORED):
            state = state.withColumnRenamed("host", "source").join(steps, ["kind", "source"]).select(
                "kind", F.col("target").alias("host"), F.coalesce(moved, F.lit(0.0)).alias("moving"), F.coalesce(moved, "mass").alias("mass")
            ).coalesce(tasks).groupBy("kind", "host").agg(F.sum("moving").alias("moving"), F.sum("mass").alias("mass"))
        state = state.coalesce(tasks).checkpoint()
        left = state.groupBy("kind").agg((F.sum("moving") * damping / (1 - damping)).alias("left")).collect()
        if all(r["left"] <= tolerance * totals[r["kind"]] for r in left):
            return state.where("mass > 0").select("kind", "host", "mass")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], least_trust: float = 0.5) -> DataFrame:
    """A verdict for every page: page_id, host, path, rule, verdict, trust.

    ``pages`` has page_id, url and html; ``rules`` lists ("allow" or "block",
    "host/path").  trust is the host's share of trust in all it holds, and
    null for a host that neither reaches; such a page is allowed.  Null URLs
    and URLs without ``://`` have no host, fit no rule and are allowed.  A
    repeated row gets a row of its own.
    """
    host, path = split_url(F.col("url"))
    judged = pages.select("page_id", "url", "html").select("page_id", "html", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "verdict": verdict})
    counts = judged.groupBy("host").agg(*(F.count_if(F.col("verdict") == v).alias(v) for v in ("allow", "block")))
    seeds = counts.select(F.expr("stack(2, 'allow', allow, 'block', block) as (kind, mass)"), "host").where("mass > 0 and host <> ''")
    links = host_edges(judged.select("host", "html")).checkpoint()
    back = links.groupBy("target").agg(F.sum("weight").alias("total")).join(links, "target").select(
        F.lit("block").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), (F.col("weight") / F.col("total")).alias("weight"))
    edges = links.select(F.lit("allow").alias("kind"), "source", "target", "weight").unionByName(back).checkpoint()
    held = spread(edges, seeds.select("kind", "host", F.col("mass").cast("double"))).groupBy("host").agg(
        (F.sum(F.when(F.col("kind") == "allow", F.col("mass")).otherwise(0.0)) / F.sum("mass")).alias("trust"))
    by_host = F.when(F.col("trust") < least_trust, "block").otherwise("allow")
    return judged.drop("html").join(held, "host", "left").select("page_id", "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), "trust")
