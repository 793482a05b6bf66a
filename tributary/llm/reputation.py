"""Verdicts on web addresses: a rule's where one fits, else one from the reputation of the host.

A host's reputation is learned from labelled pages. A host with few of them says little by itself, so its share of bad
pages is drawn towards that of its registered domain, that one's towards its suffix's, and that towards the share
among all. How strongly, the data say: the less the members of a level differ, the more their common share counts.
A host is blocked only if its share lies above a limit with near certainty.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.batches import kept

#: Suffixes of two labels under which domains are registered, next to all of one label.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.kr", "or.kr", "com.br", "co.in", "co.nz", "com.cn")
#: A shared share weighs as much as this many pages, at least and at most.
LEAST_PRIOR, MOST_PRIOR = 1.0, 1000.0


class Rule(NamedTuple):
    """Blocks or allows the pages of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def fits(self) -> Column:
        host = F.col("host")
        return ((host == self.host) | host.endswith(f".{self.host}")) & F.col("path").startswith(self.path)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash; empty if there is no host's place."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _levels() -> dict[str, Column]:
    """The registered domain and the suffix of ``host``, which may have a user's name before it and a port behind."""
    labels = F.split(F.regexp_replace("host", r"^.*@|:\d*$", ""), r"\.")
    last = [F.array_join(F.slice(labels, F.greatest(F.size(labels) - k + 1, F.lit(1)), k), ".") for k in (1, 2, 3)]
    long = last[1].isin(*LONG_SUFFIXES)
    return {"domain": F.when(long, last[2]).otherwise(last[1]), "suffix": F.when(long, last[1]).otherwise(last[0])}


def _shrunk(counts: DataFrame) -> DataFrame:
    """Adds ``share``, the expected share of bad pages, and its ``variance``.

    ``counts`` has n labelled pages, ``bad`` ones among them, and ``prior``, share and variance of the level above. The prior's
    weight is that of the beta-binomial distribution whose variance the counts have.
    """
    counts = counts.withColumns({"unsure": F.col("prior.variance"), "prior": F.col("prior.share")})
    n, expected, one = F.col("n"), F.col("n") * F.col("prior"), F.col("prior") * (1 - F.col("prior"))
    surplus, scale = counts.agg(F.sum((F.col("bad") - expected) ** 2 - n * one), F.sum(n * (n - 1) * one)).first()
    alike = max(surplus, 0.0) / scale if scale else 0.0
    weight = min(max(1 / alike - 1, LEAST_PRIOR), MOST_PRIOR) if alike else MOST_PRIOR
    share = F.col("share")
    return (counts.withColumn("share", (F.col("bad") + weight * F.col("prior")) / (n + weight))
            .withColumn("variance", share * (1 - share) / (n + weight + 1) + (weight / (n + weight)) ** 2 * F.col("unsure")))


def reputations(outcomes: DataFrame, certainty: float = 2.0) -> DataFrame:
    """host, share and bound for every host of ``outcomes``, which has the columns host and bad (null: not labelled).

    ``bound`` lies ``certainty`` standard deviations below ``share``: the host's share of bad pages is hardly smaller.
    """
    counts = outcomes.groupBy("host").agg(F.count("bad").alias("n"), F.count_if("bad").alias("bad")).withColumns(_levels())
    hosts = kept(counts, "hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n, bad = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    overall = F.struct(F.lit(((bad or 0) + 1) / ((n or 0) + 2)).alias("share"), F.lit(0.0).alias("variance"))
    above = F.struct("share", "variance").alias("prior")
    suffixes = _shrunk(suffixes.withColumn("prior", overall))
    domains = _shrunk(domains.join(suffixes.select("suffix", above), "suffix"))
    hosts = _shrunk(hosts.join(domains.select("suffix", "domain", above), ["suffix", "domain"]))
    return hosts.select("host", "share", (F.col("share") - certainty * F.sqrt("variance")).alias("bound"))


def judge_urls(pages: DataFrame, rules: list[Rule], most_bad: float = 0.5, bad: str | None = None,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """page_id, host, path, rule, verdict and bound for every page.

    ``rules`` are an editor's list, some hundred at most; of several that fit, the longest decides. Other pages are blocked if their
    host's share of bad pages is above ``most_bad`` with near certainty (``bound``). Pages are labelled by the boolean column ``bad``
    where one is named (null: not labelled), and by the rules. Without that column a page that no rule blocks counts as a good
    one: who blocks a part of a host has left the rest open, so hosts are blocked of which rules block most.
    A null url has an empty host and path. Repeated rows are each judged, and count each.
    """
    label, open_ = (pages[bad], F.lit(None)) if bad else (F.lit(None), F.lit(False))
    rows = pages.select(pages[key].alias("page_id"), host_of(pages[url]).alias("host"), path_of(pages[url]).alias("path"),
                        label.cast("boolean").alias("bad"))
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):  # later ones take precedence
        rule = F.when(r.fits(), r.host + r.path).otherwise(rule)
        verdict = F.when(r.fits(), r.verdict).otherwise(verdict)
    ruled = rows.withColumns({"rule": rule, "ruled": verdict})
    known = reputations(ruled.select("host", F.coalesce("bad", F.col("ruled") == "block", open_).alias("bad")))
    judged = F.coalesce("ruled", F.when(F.col("bound") > most_bad, "block").otherwise("allow"))
    return ruled.join(known, "host", "left").select("page_id", "host", "path", "rule", judged.alias("verdict"), "bound")
