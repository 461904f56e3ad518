"""Judge URLs by host and path rules, and let aliases of a page share its verdict."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sokvik.llm.common import connected_components, lower_ascii, settled, table


class UrlRule(NamedTuple):
    """A verdict for a host, all its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str


RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """From the first ``://`` up to a slash, question mark, hash or the end, in lower case."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def page_key(url: Column) -> Column:
    """One name for addresses that lead to the same page by convention.

    Scheme, a leading ``www.`` or ``m.``, a closing slash, the fragment and tracking parameters
    make no difference. Null where there is no host.
    """
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: ~p.rlike("^(utm_[a-z]+|ref|gclid|fbclid)(=|$)") & (p != "")), "&")
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.lit("?"), kept))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def declared_links(pages: DataFrame) -> DataFrame:
    """``(a, b)`` page keys joined by a redirect or a canonical link that a page declares."""
    where = F.array(*[F.when(F.contains(F.lower("html"), F.lit(word)), F.regexp_extract("html", pattern, 1))
                      for word, pattern in (("canonical", CANONICAL), ("refresh", REFRESH))])
    to = pages.select("url", F.explode(where).alias("to")).where("to != ''")
    site = F.regexp_extract("url", r"^[^/?#]*://[^/?#]*", 0)
    target = F.when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to")).when(
        F.col("to").startswith("/"), F.concat(site, "to")).otherwise(F.col("to"))
    return to.select(page_key(F.col("url")).alias("a"), page_key(target).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")


def judge_urls(pages: DataFrame, rules=RULES, links: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every page.

    A page with a matching rule has that rule's verdict. Any other shares the verdict of its
    aliases: pages with the same key, or connected by redirects and canonical links, those that
    pages declare and those in ``links(a, b)``, two URLs each. One allowed alias allows them all,
    else one blocked alias blocks them; pages that no rule reaches are allowed. A null or
    malformed URL has an empty host and path, no alias, and is allowed.
    """
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), page_key(url).alias("_key"))
    judged = settled(judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules)))
    found = declared_links(pages)
    if links is not None:
        found = found.unionAll(links.select(page_key(F.col("a")), page_key(F.col("b"))))
    groups = connected_components(found)
    own = F.col("_rule.verdict")
    keys = judged.where("_key IS NOT NULL").groupBy("_key").agg(
        F.max(own == "allow").alias("_allow"), F.max(own == "block").alias("_block"))
    keys = keys.join(groups, keys["_key"] == groups["node"], "left").select(
        "_key", F.coalesce("component", "_key").alias("_group"), "_allow", "_block")
    keys = settled(keys)
    decided = keys.groupBy("_group").agg(
        F.when(F.max("_allow"), "allow").when(F.max("_block"), "block").alias("_shared"))
    shared = keys.join(decided, "_group").where("_shared IS NOT NULL").select(F.col("_key").alias("_of"), "_shared")
    return judged.join(shared, judged["_key"] == shared["_of"], "left").select(
        "page_id", "host", "path", F.col("_rule.rule").alias("rule"), F.coalesce(own, "_shared", F.lit("allow")).alias("verdict"))


def url_verdicts(spark, base_dir: str) -> DataFrame:
    """Whether each crawled page may be used, judged by its address and its aliases."""
    return judge_urls(table(spark, base_dir, "pages"))
