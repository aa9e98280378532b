"""Allowing and blocking pages by rules, and by what their host links to where no rule fits.

Trust spreads from hosts whose pages the rules mostly allow along links: a trusted host vouches for those it links
to. Distrust spreads from mostly blocked hosts against the links: who links to a bad host is suspect. Both are
PageRanks with restarts at their seeds, over links summed per pair of hosts.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortica.llm.tables import run_folder, written
from cohortica.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HREF = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """A verdict for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``pages`` (with ``url``) with ``host``, ``path``, and the longest ``rule`` that fits with its ``ruled`` verdict."""
    pages = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    longest = sorted(rules, key=lambda r: -len(r.host + r.path))
    found = F.coalesce(F.lit(None), *[
        F.when(r.fits(F.col("host"), F.col("path")), F.struct(F.lit(r.host + r.path).alias("rule"),
                                                              F.lit(r.verdict).alias("ruled"))) for r in longest])
    return pages.withColumn("found", found).select("*", "found.rule", "found.ruled").drop("found")


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``n``: links between different hosts.

    A link leads to another host only if it starts with a scheme or ``//``. An address further on, as in
    ``/go?to=http://...``, is a part of a link within the host.
    """
    links = pages.select(host_of(F.col("url")).alias("source"),
                         F.explode(F.regexp_extract_all("html", F.lit(HREF), 1)).alias("href"))
    target = F.translate(F.regexp_extract("href", r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1), UPPER, LOWER)
    return links.select("source", target.alias("target")).where(
        "source != '' AND target != '' AND source != target").groupBy("source", "target").agg(F.count("*").alias("n"))


def spread(links: DataFrame, seeds: DataFrame, folder: str, damping: float = 0.85, close: float = 1e-6) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, from ``seeds`` with the same columns.

    Each round passes ``damping`` of the ranks on, in proportion to the number of links, and the rest restarts at
    the seeds. All seeds together have a rank of 1, so rounds end when they change less than the part ``close`` of all
    ranks, on a web of any size. Ranks are summed per host before they are shuffled, so a host that many others link
    to is no burden.
    """
    onward = links.select("source", "target", "n", F.lit("trust").alias("kind"))
    against = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "n",
                           F.lit("distrust").alias("kind"))
    both = onward.union(against)
    total = both.groupBy("source", "kind").agg(F.sum("n").alias("total"))
    shares = written(both.join(total, ["source", "kind"]).select(
        "source", "kind", "target", (damping * F.col("n") / F.col("total")).alias("share")), f"{folder}/shares")
    kinds = F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust")).alias("kind", "rank")
    start = written(seeds.select("host", kinds).where("rank > 0"), f"{folder}/seeds")
    start = start.withColumn("rank", F.col("rank") / (start.agg(F.sum("rank")).head()[0] or 1.0))
    restart = start.withColumn("rank", F.col("rank") * (1 - damping))
    ranks, change = start, 1.0
    for number in itertools.count():
        if change < close or shares.isEmpty():
            break
        passed = ranks.join(shares, (F.col("host") == F.col("source")) & (ranks["kind"] == shares["kind"])).select(
            F.col("target").alias("host"), ranks["kind"], (F.col("rank") * F.col("share")).alias("rank"))
        rows = passed.union(restart).withColumn("old", F.lit(0.0)).union(
            ranks.select("host", "kind", F.lit(0.0).alias("rank"), F.col("rank").alias("old")))
        after = written(rows.groupBy("host", "kind").agg(F.sum("rank").alias("rank"), F.sum("old").alias("old")),
                        f"{folder}/ranks-{number}")
        change = after.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).head()[0] or 0.0
        ranks = after.select("host", "kind", "rank")
    part = {kind: F.sum(F.when(F.col("kind") == kind, F.col("rank")).otherwise(0.0)) for kind in ("trust", "distrust")}
    return ranks.groupBy("host").agg(*[value.alias(kind) for kind, value in part.items()])


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    The longest fitting rule decides. Where none fits, the page is blocked if its host has more distrust than trust.
    A host is a seed of trust or distrust if the rules allow or block more than half of its pages. A null url, or
    one without ``://``, has an empty host and is allowed; null html has no links; repeated rows are each judged.
    """
    folder = run_folder(pages.sparkSession, "host_trust")
    judged = by_rules(pages.select(F.col("page_id"), F.col("url").cast("string").alias("url")), rules).drop("url")
    share = {v: F.avg((F.coalesce("ruled", F.lit("")) == v).cast("int")) for v in ("allow", "block")}
    seeds = judged.where("host != ''").groupBy("host").agg(
        (share["allow"] > 0.5).cast("double").alias("trust"), (share["block"] > 0.5).cast("double").alias("distrust"))
    links = host_links(pages.select(F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html")))
    bad = spread(links, seeds, folder).where("distrust > trust").select(F.col("host").alias("bad_host"))
    verdict = F.coalesce("ruled", F.when(F.col("bad_host").isNotNull(), "block").otherwise("allow"))
    return judged.join(bad, F.col("host") == F.col("bad_host"), "left").select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"))


def host_trust_job(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page under the standing rules."""
    return judge_pages(read_table(spark, root, "pages"))
