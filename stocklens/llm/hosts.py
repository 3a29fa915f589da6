"""Url filters: explicit rules, and the reputation of hosts.

A host's share of good pages is estimated from labelled pages. Few labels say
little, so each host starts from its registered domain's share, the domain from its
suffix's, and the suffix from that of all pages (beta-binomial priors). How
strongly a level pulls is itself estimated from how much its groups differ. A
host passes if the lower bound of its posterior share reaches a threshold.

A null url, or one without ``://``, has an empty host and path. Hosts without
labelled pages have their domain's, suffix's or the overall share. Without any
labels every host starts from ``FIRST``. Repeated pages are judged one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.llm.common import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Second-level labels under which countries register domains, such as co.uk.
SHARED = "ac co com edu gov net org".split()
FIRST = (0.8, 10.0)  # share of good pages and its weight in pages, before any label


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path, without query and fragment."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1)
    return (F.translate(host, CAPITALS, CAPITALS.lower()),
            F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1))


def host_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and suffix of a host."""
    parts = F.split(host, r"\.")
    shared = (F.length(F.element_at(parts, -1)) == 2) & (F.size(parts) > 2) & F.get(
        parts, F.size(parts) - 2).isin(SHARED)
    size = F.when(shared, 2).otherwise(1)
    tail = lambda n: F.array_join(F.slice(
        parts, F.greatest(F.lit(1), F.size(parts) - n + 1), n), ".")
    return tail(size + 1), tail(size)


def rule_of(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest fitting rule's text and verdict, else null. A rule fits
    its host and all subdomains where the path starts with the rule's."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for of, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == of) | host.endswith("." + of)) & path.startswith(start)
        name, verdict = F.when(fits, of + start).otherwise(name), F.when(fits, says).otherwise(verdict)
    return name, verdict


def outcomes_by_headline(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(url, good, labelled): pages that carry labelled documents."""
    title = F.regexp_extract(F.coalesce("html", F.lit("")), r"(?is)<h1[^>]*>(.*?)</h1>", 1)
    for escaped, plain in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        title = F.replace(title, F.lit(escaped), F.lit(plain))
    line = F.substring_index("text", "\n", 1)
    judged = labels.groupBy("doc_id").agg(
        F.min(((F.col("quality") == 1) & (F.col("toxic") == 0)).cast("double")).alias("good"))
    known = (docs.select("doc_id", F.xxhash64(F.trim(line)).alias("line")).join(judged, "doc_id")
             .groupBy("line").agg(F.avg("good").alias("good")))
    # Pages per headline and url first, so that a common headline is one row.
    return (pages.where(F.trim(title) != "").groupBy(F.xxhash64(F.trim(title)).alias("line"), "url")
            .count().join(known, "line")
            .select("url", (F.col("good") * F.col("count")).alias("good"),
                    F.col("count").alias("labelled")))


def _strength(groups: DataFrame, mean: str) -> float:
    """Weight, in pages, of a level's share for the groups below it: the
    moment estimate from how far the groups' shares spread."""
    p, n = F.col("good") / F.col("labelled"), F.col("labelled").cast("double")
    m = F.least(F.lit(0.999), F.greatest(F.lit(0.001), F.col(mean)))
    row = groups.agg(F.sum(n * (p - m) ** 2 / (m * (1 - m))).alias("spread"),
                     F.count("*").alias("k"), F.sum(n).alias("n"),
                     F.sum(n * n).alias("n2")).first()
    if not row.n or row.n <= row.k:
        return FIRST[1]
    alike = (row.spread - row.k) / max(1.0, row.n - row.k)
    return min(1000.0, max(2.0, 1 / alike - 1)) if alike > 0 else 1000.0


def reputations(outcomes: DataFrame) -> tuple[list[tuple[DataFrame, str]], float, float]:
    """Posterior share and weight of each suffix, domain and host, and the overall ones."""
    host, _ = url_parts(F.col("url"))
    domain, suffix = host_levels(F.col("host"))
    per_host = stored(outcomes.withColumn("host", host).groupBy("host")
                .agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled"))
                .withColumn("domain", domain).withColumn("suffix", suffix), "host-outcomes")
    whole = per_host.agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled")).first()
    weight = FIRST[1]
    overall = ((whole.good or 0) + FIRST[0] * weight) / ((whole.labelled or 0) + weight)
    above, levels = None, []
    for level, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        keys = [level] + ([parent] if parent else [])
        groups = per_host.groupBy(*keys).agg(F.sum("good").alias("good"),
                                             F.sum("labelled").alias("labelled"))
        groups = (groups.withColumn("prior", F.lit(overall)) if above is None else
                  groups.join(above.select(parent, F.col(f"{parent}_share").alias("prior")), parent))
        pull = _strength(groups, "prior")
        total = F.col("labelled") + pull
        above = groups.select(
            level, ((F.col("good") + pull * F.col("prior")) / total).alias(f"{level}_share"),
            total.alias(f"{level}_weight"))
        levels.append((above, level))
    return levels, overall, weight


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=(), least: float = 0.5,
               deviations: float = 1.645) -> DataFrame:
    """Host, path, fitting rule and verdict of every page.

    ``reputation`` is the posterior share of good pages, ``bound`` lies so many
    standard deviations below it; without a rule, a page passes if the bound
    reaches ``least``.
    """
    host, path = url_parts(F.col("url"))
    levels, overall, weight = reputations(outcomes)
    # One row per host carries the joins, however many pages a host has.
    seen = pages.select(host.alias("host")).distinct()
    domain, suffix = host_levels(F.col("host"))
    seen = seen.withColumn("domain", domain).withColumn("suffix", suffix)
    for table, level in levels:
        seen = seen.join(table, level, "left")
    share = F.coalesce("host_share", "domain_share", "suffix_share", F.lit(overall))
    total = F.coalesce("host_weight", F.least("domain_weight", F.lit(weight)), F.lit(weight))
    seen = seen.select("host", share.alias("reputation"), (
        share - deviations * F.sqrt(share * (1 - share) / (total + 1))).alias("bound"))
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .join(seen, "host").withColumn("rule", rule)
            .withColumn("verdict", F.coalesce(
                verdict, F.when(F.col("bound") >= least, "allow").otherwise("block"))))
