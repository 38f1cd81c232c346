"""Which URLs to crawl or keep: explicit rules first, then what is known about similar URLs.

Paths of a host form a tree of templates: segments that vary become wildcards, branches whose
labelled pages don't differ significantly from their host's are judged together with it, and a
template is rejected when too few of its labelled pages are good. Only built-in Spark expressions run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: (verdict, host and path). A rule also covers the host's subdomains; the longest that fits decides.
RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


@dataclass(frozen=True)
class TemplateLimits:
    """A segment becomes a wildcard if it holds a digit, or if its siblings number more than
    ``siblings`` with fewer than ``pages_each`` pages on average; deeper segments than ``depth`` are
    one wildcard. A branch stands alone if its share of good pages is ``deviations`` standard errors
    from its host's. ``prior`` is how many labelled pages the level above counts for, ``purity`` the
    least share of good pages."""

    depth: int = 3
    siblings: int = 20
    pages_each: float = 5.0
    deviations: float = 2.0
    prior: float = 5.0
    purity: float = 0.5


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str], ...] = RULES) -> Column:
    """The longest rule that fits as a struct (verdict, rule), or null."""
    tests = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)
        tests.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*tests)


def path_shape(path: Column, depth: int) -> Column:
    """The path's segments as an array: ``*`` for segments with a digit and for all below ``depth``."""
    parts = F.filter(F.split(path, "/"), lambda s: s != "")
    shape = F.transform(F.slice(parts, 1, depth), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    return F.when(F.size(parts) > depth, F.concat(shape, F.array(F.lit("**")))).otherwise(shape)


def path_templates(shapes: DataFrame, limits: TemplateLimits) -> DataFrame:
    """(host, shape, pages, ...) with ``template``: the shape after replacing segments that vary."""
    tree = shapes.withColumn("template", F.col("shape"))
    for level in range(1, limits.depth + 1):
        above = F.slice("template", 1, level - 1)
        nodes = tree.where(F.size("template") >= level).groupBy("host", above.alias("above"), F.col("template")[level - 1].alias("segment")).agg(F.sum("pages").alias("pages"))
        varied = nodes.groupBy("host", "above").agg(F.count("*").alias("n"), F.sum("pages").alias("pages")) \
            .where((F.col("n") > limits.siblings) & (F.col("pages") < limits.pages_each * F.col("n"))).select("host", "above", F.lit(True).alias("varies"))
        tree = tree.withColumn("above", above).join(varied, ["host", "above"], "left").withColumn("template", F.when(
            F.col("varies") & (F.size("template") >= level), F.concat(above, F.array(F.lit("*")), F.slice("template", level + 1, limits.depth + 1))
        ).otherwise(F.col("template"))).drop("above", "varies")
    return tree


def template_purity(tree: DataFrame, limits: TemplateLimits) -> DataFrame:
    """(host, template) with ``purity``, the smoothed share of good pages among the labelled ones."""
    branches = tree.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("good").alias("good"))
    hosts = branches.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    overall = hosts.agg((F.coalesce(F.sum("host_good"), F.lit(0)) + 1).alias("all_good"), (F.coalesce(F.sum("host_n"), F.lit(0)) + 1).alias("all_n")).first()
    base = overall.all_good / overall.all_n
    joined = branches.join(hosts, "host").withColumn("host_purity", (F.col("host_good") + limits.prior * base) / (F.col("host_n") + limits.prior))
    error = F.sqrt(F.col("host_purity") * (1 - F.col("host_purity")) / F.greatest("n", F.lit(1)))
    apart = F.abs(F.col("good") - F.col("n") * F.col("host_purity")) > limits.deviations * error * F.col("n")
    own = (F.col("good") + limits.prior * F.col("host_purity")) / (F.col("n") + limits.prior)
    return joined.select("host", "template", F.when(apart, own).otherwise(F.col("host_purity")).alias("purity"))


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", good_col: str = "good",
               rules: tuple[tuple[str, str], ...] = RULES, limits: TemplateLimits = TemplateLimits()) -> DataFrame:
    """Every page's URL judged: (id, host, path, rule, verdict, template, purity).

    ``good_col`` is true or false for labelled pages and null for all others. ``verdict`` is
    ``allow`` or ``block``: the rule's if one fits (``rule`` names it), else ``allow`` where the
    template's purity reaches the limit. URLs that are null or lack ``://`` have an empty host and
    path and share one template. One row comes back per input row.
    """
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), F.col(good_col).alias("good"))
    rows = rows.withColumn("shape", path_shape(F.col("path"), limits.depth))
    shapes = rows.groupBy("host", "shape").agg(F.count("*").alias("pages"), F.count("good").alias("labelled"), F.count_if("good").alias("good"))
    tree = path_templates(shapes, limits)
    judged = tree.select("host", "shape", "template").join(template_purity(tree, limits), ["host", "template"])
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return rows.join(judged, ["host", "shape"]).select(
        F.col("id").alias(id_col), "host", "path", rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(F.col("purity") >= limits.purity, "allow").otherwise("block")).alias("verdict"),
        F.concat(F.lit("/"), F.array_join("template", "/")).alias("template"), "purity")
