"""URL filter: allow and block rules by host and path, carried over to aliases.

Pages that redirect to each other or name a canonical address form a component; a page
without a rule of its own takes the decision of its component, and allow goes before block."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from volumecast.llm.components import connected_components

#: (verdict, host and path) of the default filter.
RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/"))
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL_TAG = r"(?is)(<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>)"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*?\burl\s*=\s*[\"']?([^\"'\s>]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(verdict, rule) of the longest rule that fits the host, or a domain above it, and the
    start of the path; null if none does."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow")):
        domain, slash, start = rule.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def url_address(url: Column) -> Column:
    """What identifies a page: host, path and query, without scheme and fragment. Null for a
    null or relative url."""
    path = url_path(url)
    return F.when(url.contains("://"), F.concat(url_host(url), F.when(path == "", "/").otherwise(path),
                                                F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)?", 1)))


def without_dots(path: Column) -> Column:
    """A path with its `.` and `..` segments resolved."""
    segments = F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/")

    def step(done: Column, segment: Column) -> Column:
        above = F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))
        return F.when(segment == ".", done).when(segment == "..", above).otherwise(F.concat(done, F.array(segment)))

    return F.array_join(F.aggregate(segments, F.array().cast("array<string>"), step), "/")


def linked_address(host: Column, path: Column, link: Column) -> Column:
    """The address that a link names on the page at `host` and `path`."""
    link_path = F.regexp_extract(link, r"^[^?#]*", 0)
    query = F.regexp_extract(link, r"^[^?#]*(\?[^#]*)", 1)
    folder = F.concat(F.regexp_extract(path, "(?s)^(.*)/", 1), F.lit("/"))
    return (F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), url_address(link))
            .when(link.startswith("//"), url_address(F.concat(F.lit("http:"), link)))
            .when(link.rlike("^([A-Za-z][A-Za-z0-9+.-]*:|#)"), F.lit(None))
            .when(link.startswith("?"), F.concat(host, F.when(path == "", "/").otherwise(path), query))
            .otherwise(F.concat(host, without_dots(F.when(link.startswith("/"), link_path)
                                                   .otherwise(F.concat(folder, link_path))), query)))


def alias_edges(pages: DataFrame) -> DataFrame:
    """(a, b): the address of a page and of each page that it redirects to or names as
    canonical."""
    url = F.col("url")
    links = F.array(F.regexp_extract(F.regexp_extract("html", CANONICAL_TAG, 1), HREF, 1),
                    F.regexp_extract("html", REFRESH, 1))
    return (pages.where(F.lower("html").rlike("canonical|refresh") & url.contains("://"))
            .select(url_address(url).alias("a"), url_host(url).alias("host"), url_path(url).alias("path"),
                    F.explode(links).alias("link"))
            .where("link != ''").withColumn("link", F.replace("link", F.lit("&amp;"), F.lit("&")))
            .select("a", linked_address(F.col("host"), F.col("path"), F.col("link")).alias("b")))


def filter_urls(spark: SparkSession, pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of `pages` (page_id, url, html).

    A page's own rule decides. Without one, an allow rule on any alias allows it, else a
    block rule on any alias blocks it, else it is allowed. Aliases count whether or not
    `pages` holds them. A null or relative url has an empty host and path, no aliases, fits
    no rule and is allowed; repeated pages each get their row."""
    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                          url_address(F.col("url")).alias("node"))
    judged = judged.withColumn("own", matching_rule(F.col("host"), F.col("path"), rules))
    aliases = connected_components(spark, alias_edges(pages))
    aliases = aliases.union(aliases.select(F.col("component").alias("node"), "component")).distinct()
    host, path = (F.regexp_extract("node", r"(?s)^([^/]*)([^?]*)", i) for i in (1, 2))
    decided = (aliases.select("component", matching_rule(host, path, rules)["verdict"].alias("verdict"))
               .groupBy("component").agg(F.min("verdict").alias("spread")))
    spread = aliases.join(decided, "component").select("node", "spread")
    return (judged.join(spread, "node", "left")
            .select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", "spread", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict of the default rules on every page."""
    return filter_urls(spark, spark.read.parquet(f"{tables_dir}/pages.parquet"))
