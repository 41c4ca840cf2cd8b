"""Judging urls by host and path: stated rules first, learned path templates for the rest.

Templates form a tree per host. A path's segments become its branches, and
segments that vary (numbers, long codes, and any place where a host has many
different ones for its pages) become wildcards. Such a place has one wildcard
for branches without blocked labels and one for wholly blocked branches; mixed
ones keep their names, so no page is blocked for its neighbours. Branches whose labelled pages are blocked
about as often as their parent's are merged into it. A branch without labels is
merged with its place's blocked branches if it holds the same further segments
as they do and the allowed branches hold others. A template is blocked when
its smoothed share of blocked pages is high; without labels of its own or of
merged branches it stays allowed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pocketyield.operators.joins import lookup_join

# (host, path, verdict): a rule fits its host and all subdomains if the path starts with its path.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DEPTH = 4  # segments of a path that the tree tells apart
MOST_BRANCHES = 50  # a place with no more different segments is never a wildcard
VARIETY = 4  # times the root of a place's pages: with more different segments it is one
OTHERS, BLOCKED = "{any}", "{blocked}"  # its branches without blocked labels, and those with nothing else
LEAST_PURITY = 0.8  # smoothed share of blocked pages from which a template is blocked
PRIOR = (1.0, 3.0)  # pages that every template is taken to have beforehand: blocked, and all
SIMILAR = 1.96  # standard errors within which a branch counts as its parent's like
LEAST_SHARED = 0.5  # share of a branch's pages that blocked branches must have the like of


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty for null or without ``://``."""
    rest = F.when(F.locate("://", url) > 0, F.substring(url, F.locate("://", url) + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of rule (host and path) and verdict; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule_host, rule_path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = (host == rule_host) | F.endswith(host, F.lit("." + rule_host))
        value = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(fits & F.startswith(path, F.lit(rule_path)), value).otherwise(found)
    return found


def _segments(path: Column, depth: int) -> Column:
    """The first segments of a path, with numbers and long codes as wildcards and a mark where more follow."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    varied = F.transform(
        F.slice(parts, 1, depth), lambda s: F.when(s.rlike(r"^[0-9]+(\.[a-z]+)?$|[0-9].*[0-9].*[0-9].*[0-9]|^.{40}"), "*").otherwise(s)
    )
    return F.when(F.size(parts) > depth, F.concat(varied, F.array(F.lit("**")))).otherwise(varied)


def judge_urls(
    pages: DataFrame,
    rules: Sequence[tuple[str, str, str]] = RULES,
    depth: int = DEPTH,
    most_branches: int = MOST_BRANCHES,
    least_purity: float = LEAST_PURITY,
) -> DataFrame:
    """Judge every page: page_id, host, path, rule, verdict, template and purity.

    Reads page_id and url. Pages that a rule fits take its verdict and are the
    labelled pages from which templates learn; ``purity`` is a template's
    smoothed share of blocked ones. Repeated rows each return, an empty table
    gives none, and a url without a host is judged like any other. The tree is
    written to Spark's checkpoint folder.
    """
    host, path = url_parts(F.col("url").cast("string"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    judged = judged.withColumn("segments", _segments(F.col("path"), depth))
    blocked = F.count_if(F.col("found.verdict") == "block").alias("blocked")
    tree = judged.groupBy("host", "segments").agg(F.count(F.lit(1)).alias("pages"), F.count("found").alias("labelled"), blocked)

    # From the root down, turn places with many different segments into wildcards.
    tree = tree.withColumn("template", F.col("segments"))
    for level in range(1, depth + 1):
        place = F.slice("template", 1, level - 1)
        name = F.element_at("template", level)
        names = tree.where(F.size("template") >= level).groupBy("host", place.alias("place"), name.alias("name"))
        names = names.agg(F.sum("pages").alias("pages"), F.sum("blocked").alias("blocked"))
        # Mixed branches are few: each holds the end of some rule's path.
        mixed = F.collect_list(F.when((F.col("blocked") > 0) & (F.col("blocked") < F.col("pages")), F.col("name")))
        wide = names.groupBy(F.col("host").alias("_host"), F.col("place").alias("_place"))
        wide = wide.agg(F.count(F.lit(1)).alias("names"), F.sum("pages").alias("pages"), mixed.alias("_mixed"))
        wide = wide.where(F.col("names") > F.greatest(F.lit(most_branches), VARIETY * F.sqrt("pages"))).drop("names", "pages")
        tree = tree.join(wide, (F.col("host") == F.col("_host")) & (place == F.col("_place")) & (F.size("template") >= level), "left")
        wild = F.when(F.array_contains("_mixed", name), name).when(F.col("blocked") > 0, BLOCKED).otherwise(OTHERS)
        wild = F.concat(place, F.array(wild), F.slice("template", level + 1, depth + 1))
        tree = tree.withColumn("template", F.when(F.col("_host").isNotNull(), wild).otherwise(F.col("template")))
        tree = tree.drop("_host", "_place", "_mixed")

    tree = tree.checkpoint()  # far fewer rows than pages, and read several times from here on
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    templates = tree.groupBy("host", "template").agg(*sums)
    verdicts = _purity(templates).join(_like_blocked_branches(templates, depth), ["host", "template"], "left")
    verdicts = verdicts.select("host", "template", F.greatest("purity", "branch_purity").alias("purity"))
    learned = tree.select("host", "segments", "template").join(verdicts, ["host", "template"])
    joined = lambda c: F.concat(F.lit("/"), F.array_join(c, "/"))
    learned = learned.select("host", joined("segments").alias("segments"), joined("template").alias("template"), "purity")
    by_template = F.when(F.col("purity") >= least_purity, "block").otherwise("allow")
    judged = judged.withColumn("segments", joined("segments"))
    return lookup_join(judged, learned, ["host", "segments"], "inner", salt_from=["page_id", "path"]).select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce(F.col("found.verdict"), by_template).alias("verdict"),
        "template",
        "purity",
    )


def _purity(templates: DataFrame) -> DataFrame:
    """Smoothed share of blocked pages per host and template, similar branches taken together."""
    siblings = Window.partitionBy("host", F.size("template"), F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0))))
    all_labelled, all_blocked = F.sum("labelled").over(siblings), F.sum("blocked").over(siblings)
    share = (all_blocked + PRIOR[0]) / (all_labelled + PRIOR[1])
    error = F.sqrt(share * (1 - share) / F.greatest(F.col("labelled"), F.lit(1)))
    # A branch without labelled pages gives no ground to call it similar.
    alike = (F.col("labelled") > 0) & (F.abs(F.col("blocked") / F.greatest(F.col("labelled"), F.lit(1)) - share) <= SIMILAR * error)
    templates = templates.withColumn("alike", alike)
    merged = Window.partitionBy("host", F.size("template"), F.slice("template", 1, F.greatest(F.size("template") - 1, F.lit(0))), "alike")
    pool = lambda c: F.when(F.col("alike"), F.sum(c).over(merged)).otherwise(F.col(c))
    return templates.select("host", "template", ((pool("blocked") + PRIOR[0]) / (pool("labelled") + PRIOR[1])).alias("purity"))


def _like_blocked_branches(templates: DataFrame, depth: int) -> DataFrame:
    """Templates in unlabelled branches that resemble their place's blocked branches: host, template, branch_purity.

    Branches are compared by what follows them in their paths. Only places that
    also have allowed branches tell what sets the blocked ones apart.
    """
    level, branch, place = F.col("level"), ["host", "place", "name"], ["host", "place"]
    parts = templates.where(F.size("template") > 1).withColumn("level", F.explode(F.sequence(F.lit(1), F.size("template") - 1)))
    parts = parts.select(
        "*",
        F.slice("template", 1, level - 1).alias("place"),
        F.element_at("template", level).alias("name"),
        F.slice("template", level + 1, depth + 1).alias("rest"),
    )
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    kind = F.when(F.col("labelled") == 0, "open").when(F.col("blocked") == 0, "allowed")
    kind = kind.when(F.col("blocked") == F.col("labelled"), "blocked")
    kinds = parts.groupBy(*branch).agg(*sums).withColumn("kind", kind)
    of = lambda kind, count: F.sum(F.when(F.col("kind") == kind, F.col(count)).otherwise(0))
    places = kinds.groupBy(*place).agg(
        of("blocked", "pages").alias("blocked_pages"),
        of("allowed", "pages").alias("allowed_pages"),
        of("blocked", "blocked").alias("known"),
    )
    places = places.where((F.col("blocked_pages") > 0) & (F.col("allowed_pages") > 0))
    whole = kinds.select(*branch, "kind", F.col("pages").alias("branch_pages"))
    held = parts.select(*branch, "rest", "pages").join(whole, branch).join(places, place)
    shares = held.groupBy(*place, "rest").agg(
        (of("blocked", "pages") / F.max("blocked_pages")).alias("in_blocked"),
        (of("allowed", "pages") / F.max("allowed_pages")).alias("in_allowed"),
    )
    compared = held.where("kind = 'open'").join(shares, [*place, "rest"]).withColumn("share", F.col("pages") / F.col("branch_pages"))
    shared = lambda other: F.sum(F.least("share", other))
    alike = compared.groupBy(*branch).agg(
        shared("in_blocked").alias("like_blocked"), shared("in_allowed").alias("like_allowed"), F.max("known").alias("known")
    )
    alike = alike.where((F.col("like_blocked") >= LEAST_SHARED) & (F.col("like_allowed") <= F.col("like_blocked") / 2))
    purity = (F.col("known") + PRIOR[0]) / (F.col("known") + PRIOR[1])
    return parts.join(alike, branch).groupBy("host", "template").agg(F.max(purity).alias("branch_purity"))
