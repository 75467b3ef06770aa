"""Allow and block rules for URLs, matched by equi-joins on short hash prefixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_HEX_DIGITS = 8  # 32 bits of the SHA-256 digest


def url_host(url: Column) -> Column:
    """What follows the first '://' up to '/', '?', '#' or the end, A-Z lower-cased; else ''."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to '?', '#' or the end; '' without '://'."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_suffixes(host: Column) -> Column:
    """The host itself and every parent domain: a.b.com, b.com, com."""
    labels = F.split(host, r"\.", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of pages.

    rules has host, path and verdict ('allow' or 'block'). A rule fits its host and
    all subdomains when the URL's path starts with the rule's path; the longest rule
    wins (host and path together), then the longer host, then 'block'. Without a
    fitting rule, rule is null and verdict is default. Null URLs and URLs without
    '://' have an empty host and path. Columns of pages named like an added one are
    replaced; all others are kept, and so are repeated rows. Rules with a null field
    are ignored.

    Each distinct (host, path) is expanded into host-suffix and path-prefix
    expressions. Expressions meet the rules in an equi-join on the first 32 bits of
    their digests, and full digests confirm the match. The only thing that is
    collected is the set of distinct rule path lengths, which the longest path bounds.
    """
    rules = rules.select("host", "path", "verdict").dropna().withColumn("rule", F.concat("host", "path"))
    lengths = sorted(r[0] for r in rules.select(F.length("path")).distinct().collect())
    rules = (
        rules.groupBy("host", "path", "rule")
        .agg(F.max("verdict").alias("verdict"))  # 'block' sorts after 'allow'
        .withColumn("rule_digest", _digest(F.col("host"), F.col("path")))
        .select("rule", "verdict", "rule_digest", F.length("host").alias("host_length"),
                F.substring("rule_digest", 1, PREFIX_HEX_DIGITS).alias("short"))
    )
    rows = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    prefixes = F.transform(
        F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda n: n <= F.length("path")),
        lambda n: F.substring(F.col("path"), F.lit(1), n),
    )
    verdicts = (
        rows.select("host", "path").distinct()
        .withColumn("suffix", F.explode(host_suffixes(F.col("host"))))
        .withColumn("prefix", F.explode(prefixes))
        .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
        .withColumn("short", F.substring("digest", 1, PREFIX_HEX_DIGITS))
        .join(rules, "short")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "host_length", "verdict", "rule")).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    return rows.join(verdicts, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)
