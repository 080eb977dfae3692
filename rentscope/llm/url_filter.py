"""Judge web addresses: written rules first, then templates learned from labelled pages.

The paths of a host form a tree of segments. Segments that few addresses share,
such as numbers and titles, become wildcards, so that the tree has few
branches. Branches that differ in one segment only and are labelled alike are
merged. A template is rejected if most of its labelled pages are bad, after
smoothing by the share of bad pages overall; without a bad page it never is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.llm.tables import written

#: Segments told apart; what follows the last of them counts as one segment.
LEVELS = 4
#: A segment stays in the tree if so many addresses, and this share of its branch, have it.
LEAST_ADDRESSES, LEAST_SHARE = 5, 0.01
#: Labelled pages that the overall share of bad pages counts for.
PRIOR_PAGES = 10.0
#: Standard errors within which two shares of bad pages are alike.
LIKENESS = 2.0
WILDCARD = "*"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case; empty if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or NULL. A rule is a host, subdomains included, and the start of a path."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        domain, slash, start = rule.partition("/")
        at_host = (host == domain) | F.endswith(host, F.lit(f".{domain}"))
        fits.append(F.when(at_host & F.startswith(path, F.lit(slash + start)), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def path_templates(pages: DataFrame) -> DataFrame:
    """Add ``template`` to pages with ``host`` and ``path``: the path's segments, rare ones as wildcards.

    The tree is built level by level: the branch of an address so far and its
    next segment are counted, and only frequent segments are joined back, of
    which a branch has at most ``1 / LEAST_SHARE``.
    """
    segments = F.split(F.regexp_replace("path", "^/", ""), "/", LEVELS)
    pages = pages.withColumn("_segments", segments).withColumn("template", F.array().cast("array<string>"))
    for level in range(LEVELS):
        segment = F.get("_segments", F.lit(level))
        pages = written(pages.withColumn("_segment", segment), "path-templates")
        counts = pages.where("_segment IS NOT NULL").groupBy("host", "template", "_segment").agg(F.count("*").alias("n"))
        totals = counts.groupBy("host", "template").agg(F.sum("n").alias("total"))
        frequent = counts.where(F.col("n") >= LEAST_ADDRESSES).join(totals, ["host", "template"]).where(F.col("n") >= LEAST_SHARE * F.col("total"))
        kept = frequent.select("host", "template", "_segment", F.lit(True).alias("_kept"))
        pages = pages.join(kept, ["host", "template", "_segment"], "left")
        following = F.when(F.col("_kept"), F.col("_segment")).when(F.col("_segment").isNotNull(), F.lit(WILDCARD))
        pages = pages.withColumn("template", F.when(following.isNull(), F.col("template")).otherwise(F.array_append("template", following))).drop("_kept")
    return written(pages.drop("_segments", "_segment"), "path-templates")


def merged_branches(templates: DataFrame) -> DataFrame:
    """Add ``merged`` to counted templates: the template with wildcards where branches are labelled alike.

    From the last segment to the first, a branch is compared with all branches
    of its host that differ from it in that segment only. Branches without
    labelled pages stay as they are.
    """
    merged = templates.withColumn("merged", F.col("template"))
    for level in reversed(range(LEVELS)):
        others = F.transform("merged", lambda segment, at: F.when(at == level, F.lit(WILDCARD)).otherwise(segment))
        merged = merged.withColumn("_others", others)
        branch, together = Window.partitionBy("host", "merged"), Window.partitionBy("host", "_others")
        n, bad = F.sum("labelled"), F.sum("bad")
        merged = merged.withColumns({"_n": n.over(branch), "_bad": bad.over(branch), "_all": n.over(together), "_all_bad": bad.over(together)})
        share = F.try_divide("_all_bad", "_all")
        error = F.sqrt(F.try_divide(share * (1 - share), F.col("_n")))
        alike = F.abs(F.try_divide("_bad", "_n") - share) <= LIKENESS * error  # NULL, so not alike, without labels
        merged = merged.withColumn("merged", F.when(alike & (F.col("_all") > F.col("_n")), F.col("_others")).otherwise(F.col("merged")))
        merged = merged.drop("_others", "_n", "_bad", "_all", "_all_bad")
    return merged


def template_verdicts(pages: DataFrame, most_bad: float = 0.5) -> DataFrame:
    """One row per host and template with ``rejected``: whether over ``most_bad`` of its pages are bad, as far as labels tell."""
    counted = pages.groupBy("host", "template").agg(F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    merged = written(merged_branches(counted), "merged-templates")
    overall = merged.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("labelled")), F.lit(0.0)).alias("overall"))
    pooled = merged.groupBy("host", "merged").agg(F.sum("labelled").alias("n"), F.sum("bad").alias("n_bad")).crossJoin(F.broadcast(overall))
    share = (F.col("n_bad") + PRIOR_PAGES * F.col("overall")) / (F.col("n") + PRIOR_PAGES)
    rejected = pooled.select("host", "merged", ((F.col("n_bad") > 0) & (share > most_bad)).alias("rejected"))
    return merged.join(rejected, ["host", "merged"]).select("host", "template", F.array_join("merged", "/").alias("pattern"), "rejected")


def judge_urls(pages: DataFrame, allowed: Sequence[str], blocked: Sequence[str]) -> DataFrame:
    """Judge the ``url`` of each row of ``pages``: ``allow`` or ``block``.

    ``pages`` has ``page_id``, ``url`` and ``bad``: 1 or 0 for labelled pages,
    NULL for others. The longest rule that fits decides, whose text is in
    ``rule``; without one the address's template does, which is in
    ``pattern``. A NULL url, or one without ``://``, has an empty host and path.
    Repeated rows are judged each; an empty table gives an empty one.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    pages = pages.select("page_id", "bad", host.alias("host"), path.alias("path"))
    pages = path_templates(pages.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allowed, *blocked])))
    pages = pages.join(template_verdicts(pages), ["host", "template"], "left")
    by_rule = F.when(F.col("rule").isin(list(allowed)), "allow").when(F.col("rule").isin(list(blocked)), "block")
    verdict = F.coalesce(by_rule, F.when(F.col("rejected"), "block").otherwise("allow"))
    return pages.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "pattern")
