"""URL filters: which rule of a large rule table decides about each URL.

A URL is expanded into its host suffixes (``a.b.com``, ``b.com``, ``com``) times the
directory prefixes of its path (``''``, ``/``, ``/en/``).  An expression joins the rules on a
short hash; the full digest and the rest of the rule's path confirm a hit.  All of it is
DataFrame functions, so the join stays an equi-join however many rules there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(_lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, r"(?s)^(.*/)?", 1)


def _digest(host: Column, directory: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), directory), 256)


def _short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def rule_table(rules: DataFrame) -> DataFrame:
    """Rules (host, path, verdict) keyed for the join.

    Rules with a null part are left out.  Of rules for the same host and path, ``block`` wins.
    """
    host = _lower(F.col("host"))
    return (rules.where("host is not null and path is not null and verdict is not null")
            .groupBy(host.alias("rule_host"), F.col("path").alias("rule_path"))
            .agg(F.max("verdict").alias("rule_verdict"))
            .withColumn("rule_digest", _digest(F.col("rule_host"), _directory(F.col("rule_path"))))
            .withColumn("key", _short(F.col("rule_digest"))))


def judge(urls: DataFrame, rules: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """(url, host, path, rule, verdict) for every distinct URL, null included.

    A rule fits its host and all subdomains when the URL's path starts with the rule's path.
    The longest host and path together wins, then the longer host.  Without a fitting rule
    ``rule`` is null and the verdict ``otherwise``.  A URL without ``://`` has an empty host,
    which only a rule with an empty host fits.  Each distinct URL is judged once, so a page
    that is listed a million times costs one expansion.
    """
    table = rule_table(rules)
    # No rule is deeper than these two numbers, so longer expressions could not match.
    deep = table.agg(F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
                     F.max(F.regexp_count("rule_path", F.lit("/"))).alias("dirs")).first()
    labels, dirs = deep["labels"] or 0, deep["dirs"] or 0
    parts = urls.select("url").distinct().withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    names, steps = F.split("host", r"\."), F.split("path", "/")
    n_names, n_dirs = F.size(names), F.size(steps) - 1
    suffixes = F.transform(F.sequence(F.lit(1), F.least(n_names, F.lit(max(labels, 1)))),
                           lambda k: F.array_join(F.slice(names, n_names - k + 1, k), "."))
    prefixes = F.transform(F.sequence(F.lit(0), F.least(n_dirs, F.lit(dirs))),
                           lambda k: F.when(k == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, k), "/"), F.lit("/"))))
    expressions = (parts.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes))
                   .withColumn("digest", _digest(F.col("suffix"), F.col("prefix")))
                   .withColumn("key", _short(F.col("digest"))))
    hits = (expressions.join(table, "key")
            .where((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
            .groupBy("url").agg(F.max(F.struct(
                (F.length("rule_host") + F.length("rule_path")).alias("long"), F.length("rule_host").alias("host_long"),
                F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"))).alias("best"))
            .withColumnRenamed("url", "hit_url"))
    return parts.join(hits, F.col("url").eqNullSafe(F.col("hit_url")), "left").select(
        "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
