"""Allow and block rules for URLs, found by a sorted sweep over reversed hosts.

A host written label by label from the right (``net/example/blog/``) puts a
domain's subdomains into one interval of the sort order, right behind the
domain itself.  Sorting the rules' hosts and the URLs' hosts together and
walking through them therefore needs only a stack with one entry per number of
labels: a rule stays in its entry until the walk meets another of that length,
and it is active while the current host starts with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windsock.llm.text import lower_ascii
from windsock.sources.tables import read_table

# A domain's hosts are swept in so many independent parts.
PARTS = 16

URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host behind the first ``://`` and the path up to ``?`` or ``#``.

    Both are empty for null and for text without ``://``.
    """
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    return (lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _prefix(labels: Column, length: int) -> Column:
    return F.concat(F.array_join(F.slice(labels, 1, length), "/"), F.lit("/"))


def _active_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """``reversed, active`` for the hosts that lie below at least one rule's host."""
    labels = _labels(F.col("host"))
    own = rules.select(
        _prefix(labels, 2).alias("near"), F.concat(F.array_join(labels, "/"), F.lit("/")).alias("reversed"),
        F.size(labels).alias("level"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                 F.concat("host", "path").alias("rule"), "path", "verdict").alias("rule"))
    own = own.groupBy("near", "reversed", "level").agg(F.collect_set("rule").alias("rules"))
    deepest = own.agg(F.max("level")).first()[0] or 0

    swept = hosts.select(
        F.concat(F.array_join(labels, "/"), F.lit("/")).alias("reversed"),
        _prefix(labels, 1).alias("top"), _prefix(labels, 2).alias("domain"),
        F.pmod(F.xxhash64("host"), F.lit(PARTS)).alias("part")).distinct()
    parts = swept.select("top", "domain", "part").distinct().select(
        "domain", "part", F.explode(F.array_distinct(F.array("top", "domain"))).alias("near"))
    starts = parts.join(own, "near").select("domain", "part", "reversed", "level", "rules")
    events = starts.unionByName(swept.select("domain", "part", "reversed"), allowMissingColumns=True)

    walk = Window.partitionBy("domain", "part").orderBy("reversed", F.col("level").isNull())
    stack = F.array(*[
        F.last(F.when(F.col("level") == level, F.struct("reversed", "rules")), ignorenulls=True).over(walk)
        for level in range(1, deepest + 1)]) if deepest else F.array()
    if not deepest:
        return swept.limit(0).select("reversed", F.array().cast("array<string>").alias("active"))
    return (events.withColumn("stack", stack).where("level IS NULL")
            .select("reversed", F.flatten(F.transform(
                F.filter("stack", lambda entry: entry.isNotNull() & F.startswith("reversed", entry["reversed"])),
                lambda entry: entry["rules"])).alias("active"))
            .where(F.size("active") > 0))


def judge_urls(urls: DataFrame, rules: DataFrame, id_column: str = "page_id",
               url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """One row per URL: ``id_column, host, path, rule, verdict``.

    ``rules`` has ``host, path, verdict``.  A rule fits URLs whose host is its
    host or a subdomain of it and whose path starts with its path; the rule
    with the most characters wins, between equals the one with the longer
    host.  URLs without a fitting rule get a null rule and the verdict
    ``otherwise``.  Null and malformed URLs have an empty host and path, which
    no rule fits.  Repeated rows stay repeated, other columns are left out,
    and a rule's host or path may not be null.
    """
    host, path = host_and_path(F.col(url_column))
    parsed = urls.select(F.col(id_column), host.alias("host"), path.alias("path"))
    if rules.isEmpty():
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(otherwise)})
    active = _active_rules(parsed.select("host"), rules)
    keyed = parsed.withColumn("reversed", F.concat(F.array_join(_labels(F.col("host")), "/"), F.lit("/")))
    found = F.array_max(F.filter("active", lambda rule: F.startswith("path", rule["path"])))
    return (keyed.join(active, "reversed", "left").withColumn("found", found)
            .select(id_column, "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", F.lit(otherwise)).alias("verdict")))


def filter_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the site rules for every page."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return judge_urls(read_table(spark, folder, "pages"), rules)
