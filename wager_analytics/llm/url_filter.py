"""URL filtering by rules and by a tree of path templates, in Spark SQL functions only.

Rules that name a host and a path prefix come first.  The urls that they judge are the
labels of a template tree, which judges the rest: below each host, level by level, path
segments with many rare values become the wildcard ``*``, and so do branches that don't
differ statistically from their siblings.  Where a parent has too few urls to tell, and some
of them are bad, every branch stays on its own.  A template is rejected when enough of its
labelled urls are bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wager_analytics.llm.stored import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DEPTH = 3  # levels of the tree; a template covers everything below it
LITERAL_SHARE = 20  # a segment keeps its own branch if it has 1/20 of its parent's urls
MIN_URLS = 5
ENOUGH_URLS = LITERAL_SHARE * MIN_URLS  # of a parent, to show that its branches are alike
PRIOR_URLS = 2  # smoothing: so many labelled urls in addition, half of them bad
REJECT_PURITY = 0.8


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls.

    ``rules`` holds up to some hundred pairs of a verdict and ``host/path-prefix``; a rule
    covers its host and all subdomains.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        on_host, slash, below = text.partition("/")
        fits = ((host == on_host) | host.endswith(f".{on_host}")) & path.startswith(slash + below)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _differs(count: str) -> Column:
    """Whether a branch's share of ``count`` is over two standard errors from the share
    of its siblings taken together."""
    n, total = F.col("urls"), F.col("all_urls")
    x, whole = F.col(count), F.col(f"all_{count}")
    rest = total - n
    pooled = whole / total
    error = pooled * (1 - pooled) * (1 / n + 1 / rest)
    return F.when(rest > 0, F.pow(x / n - (whole - x) / rest, 2) > 4 * error).otherwise(True)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Verdict on every row's url.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` (``allow`` or ``block``),
    and the ``template`` of the path with its smoothed ``purity``.  A null url, or one
    without ``://``, has an empty host and path and is judged like any other.  Repeated
    rows are judged alike and count as often as they occur; other columns are ignored.
    """
    host, path = host_and_path(pages["url"].cast("string"))
    split = pages.select(
        F.col("page_id"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path")
    )
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    urls = split.select("*", rule.alias("rule"), verdict.alias("ruled")).select(
        "*",
        F.split(F.regexp_replace("path", "^/", ""), "/").alias("segments"),
        F.coalesce(F.col("ruled") == "block", F.lit(False)).cast("long").alias("bad"),
        F.coalesce(F.col("ruled") == "allow", F.lit(False)).cast("long").alias("good"),
        F.lit("").alias("template"),
    )
    counts = ["urls", "bad", "good", "deeper", "numeric"]
    for level in range(DEPTH):
        urls = stored(
            urls.withColumn("segment", F.get("segments", F.lit(level))).withColumn(
                "below", F.get("segments", F.lit(level + 1))
            ),
            "url_templates",
        )
        branches = (
            urls.where(F.col("segment").isNotNull())
            .groupBy("host", "template", "segment")
            .agg(
                F.count(F.lit(1)).alias("urls"),
                F.sum("bad").alias("bad"),
                F.sum("good").alias("good"),
                F.count("below").alias("deeper"),
                F.count(F.when(F.col("below").rlike("^[0-9]"), 1)).alias("numeric"),
            )
        )
        parents = branches.groupBy("host", "template").agg(*(F.sum(c).alias(f"all_{c}") for c in counts))
        own = branches.join(parents, ["host", "template"]).where(
            (F.col("all_bad") > 0) & (F.col("all_urls") < ENOUGH_URLS)
            | (F.col("urls") >= MIN_URLS)
            & (LITERAL_SHARE * F.col("urls") >= F.col("all_urls"))
            & (_differs("bad") | _differs("good") | _differs("deeper") | _differs("numeric"))
        )
        names = own.select("host", "template", "segment", F.col("segment").alias("literal"))
        step = F.when(F.col("segment").isNull(), "").otherwise(
            F.concat(F.lit("/"), F.coalesce("literal", F.lit("*")))
        )
        urls = urls.join(names, ["host", "template", "segment"], "left").select(
            "page_id", "host", "path", "rule", "ruled", "segments", "bad", "good",
            F.concat("template", step).alias("template"),
        )
    urls = stored(urls, "url_templates")
    labelled = F.sum("bad") + F.sum("good")
    purity = urls.groupBy("host", "template").agg(
        ((F.sum("bad") + PRIOR_URLS / 2) / (labelled + PRIOR_URLS)).alias("purity")
    )
    learned = F.when(F.col("purity") >= REJECT_PURITY, "block").otherwise("allow")
    return urls.join(purity, ["host", "template"]).select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "template", "purity"
    )
