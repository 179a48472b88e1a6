"""Judge URLs by rules for hosts and paths, such as `example.net/en/`.

A URL is expanded into every host suffix and path prefix that a rule could
name.  These expressions meet the rules by a short prefix of their digests;
the whole digest and the rest of the rule's path then confirm a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.session import cut_lineage, with_row_keys

#: What is said of URLs that no rule fits.
UNLISTED = "allow"
#: Hexadecimal digits of a digest that expressions are joined by.
SHORT_DIGITS = 8
#: Rules that take more memory are joined by a shuffle, with the same result.
BROADCAST_BYTES = 64 << 20


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The verdict on every row of `pages`: the id, `host`, `path`, `rule` and `verdict`.

    `rules` has the columns `host`, `path` and `verdict` (allow or block).  A
    rule fits its host and all subdomains where the URL's path starts with its
    path (a null one counts as empty).  The longest rule wins, then the one with
    the longer host, then `block`.  `rule` is host and path of the winner.  URLs
    that no rule fits have none and are allowed.  Rules without a host fit
    nothing.  The host (A-Z in lower case) stands after the first `://`; null
    texts and those without `://` have an empty host and path.  Rows are judged
    one by one, whatever their id.
    """
    rules = cut_lineage(
        rules.where("host <> ''").select(_lower(F.col("host")).alias("rule_host"),
                                         F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
        .withColumn("folder", F.regexp_extract("rule_path", "(?s)^(.*/)?", 0))
        .withColumn("digest", F.sha2(F.concat("rule_host", "folder"), 256))
        .withColumn("short", F.substring("digest", 1, SHORT_DIGITS)))
    # No URL needs longer expressions than the deepest rule has.
    most = rules.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
                     F.max(F.size(F.split("folder", "/")) - 1).alias("folders"),
                     F.sum(F.length("rule_host") + 2 * F.length("rule_path") + 120).alias("bytes")).first()
    if (most["bytes"] or 0) <= broadcast_bytes:
        rules = F.broadcast(rules)

    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    urls = with_row_keys(pages.select(
        F.col(id_col).alias("id"), _lower(F.regexp_extract(F.coalesce(url_col, F.lit("")), parts, 1)).alias("host"),
        F.regexp_extract(F.coalesce(url_col, F.lit("")), parts, 2).alias("path")), "row")
    expressions = (urls.select("row", "path", F.explode(_expressions(most["labels"] or 0, most["folders"] or 0)).alias("text"))
                   .select("row", "path", F.sha2("text", 256).alias("full"))
                   .withColumn("short", F.substring("full", 1, SHORT_DIGITS)))
    fitting = (expressions.join(rules, "short")
               .where((F.col("full") == F.col("digest")) & F.startswith("path", F.col("rule_path"))))
    rule = F.concat("rule_host", "rule_path")
    best = fitting.groupBy("row").agg(F.max(F.struct(
        F.length(rule).alias("length"), F.length("rule_host").alias("host_length"), "verdict",
        rule.alias("rule"))).alias("best"))
    return urls.join(best, "row", "left").select(
        F.col("id").alias(id_col), "host", "path", "best.rule",
        F.coalesce("best.verdict", F.lit(UNLISTED)).alias("verdict"))


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _expressions(labels: int, folders: int) -> Column:
    """Each of the host's last labels, up to so many, with each of the path's first folders."""
    names, steps = F.split("host", r"\."), F.split("path", "/")
    most = lambda n, limit: F.sequence(F.lit(1), F.greatest(F.least(n, F.lit(limit)), F.lit(1)))
    hosts = F.transform(most(F.size(names), labels), lambda n: F.array_join(F.slice(names, -n, n), "."))
    paths = F.concat(F.array(F.lit("")), F.when(F.size(steps) > 1, F.transform(
        most(F.size(steps) - 1, folders), lambda n: F.concat(F.array_join(F.slice(steps, F.lit(1), n), "/"), F.lit("/"))))
        .otherwise(F.array().cast("array<string>")))
    return F.flatten(F.transform(hosts, lambda host: F.transform(paths, lambda path: F.concat(host, path))))
