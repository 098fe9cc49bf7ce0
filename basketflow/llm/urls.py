"""Block and allow rules for URLs, found through their rarest literal token.

A rule is a host and the beginning of a path.  Each becomes a regular
expression, indexed under the one of its literal tokens that the fewest URLs
have.  A URL is compared only with the rules indexed under its own tokens, so
the work per URL does not grow with the number of rules.  All steps are
DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Everything but letters, digits and signs beyond ASCII separates tokens.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Stands between host and path in what the expressions see.
JOINT = "\x00"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The rules applied to crawled pages: verdict, host and path.
PAGE_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(text, BETWEEN), lambda t: t != ""))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...]) -> DataFrame:
    """(verdict, host, path) rows as a DataFrame."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(h).alias("host"), F.lit(p).alias("path")) for v, h, p in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of their ``url``.

    ``rules`` has ``verdict``, ``host`` and ``path``.  A rule fits its host and
    all subdomains where the URL's path begins with the rule's; of several the
    longest wins (ties: the first in alphabetical order).  Pages that no rule
    fits get a null rule and ``default``.  Null URLs have an empty host and
    path.  Other columns stay; those named like the added ones are replaced.
    """
    added = {"host", "path", "rule", "verdict"}
    pages = pages.select([F.col(f"`{c}`") for c in pages.columns if c.lower() not in added])
    urls = pages.where(F.col("url").isNotNull()).select("url").distinct()
    seen = (urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
            .select("url", F.concat("host", F.lit(JOINT), "path").alias("address"))
            # The empty token leads to rules that have no token of their own.
            .select("url", "address", F.explode(F.array_union(tokens(F.col("address")), F.array(F.lit("")))).alias("token")))

    quoted = lambda c: F.regexp_replace(c, r"([\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E])", r"\\$1")
    # The last token of a path may go on in the URL, so it counts only if a separator follows it.
    whole = F.regexp_replace("path", r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+\z", "")
    known = rules.dropna().distinct().select(
        "verdict", F.concat("host", "path").alias("rule"),
        F.concat(F.lit(r"(?s)\A(?:[^\x00]*\.)?"), quoted(F.col("host")), F.lit(r"\x00"), quoted(F.col("path"))).alias("pattern"),
        tokens(F.concat("host", F.lit(JOINT), whole)).alias("tokens"))
    named = known.select("*", F.explode_outer("tokens").alias("token")).withColumn("token", F.coalesce("token", F.lit("")))
    often = (seen.join(named.select("token").distinct(), "token", "left_semi").groupBy("token").agg(F.count("*").alias("n")))
    index = (named.join(often, "token", "left").groupBy("verdict", "rule", "pattern")
             .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token")).getField("token").alias("token")))

    fits = seen.join(index, "token").where(F.expr("address rlike pattern"))
    best = fits.groupBy("url").agg(F.min(F.struct((-F.length("rule")).alias("size"), "rule", "verdict")).alias("best"))
    # The page's own columns travel in a struct, whatever their names.
    return (pages.select("url", F.struct("*").alias("page")).join(best, "url", "left")
            .select("page.*", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                    F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def page_verdicts_job(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on the URL of every crawled page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    return judge(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")
