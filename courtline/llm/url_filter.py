"""Accepting and rejecting URLs by rules and, where no rule fits, by how they are spelled.

URLs that a rule decides teach two character models, one of accepted and one of rejected URLs.  Each gives a
character's probability after the three before it, smoothed by the same after two, one and none, so that a rare context
counts as much as it was seen.  A URL's score is the difference of its log-likelihoods for each character.  Every fifth
URL decided by a rule is kept from the models; the score that parts these best is the limit for all others.

Everything is SQL functions.  A model knows at most ``len(SYMBOLS) ** ORDER`` sequences, whatever the number of URLs.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.llm.tables import written

#: Characters that the models tell apart: digits count as 0, "*" is any other character, "^" and "$" are begin and end.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./:?&=#%_-*^$"
ORDER = 4
#: How many sightings the shorter context is worth.
PRIOR = 4.0


class Rule(NamedTuple):
    """What to do with URLs of a host and its subdomains whose path starts with the rule's."""

    verdict: str  #: "allow" or "block"
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands after the first ``://``, up to the path, query or fragment, with A-Z in lower case; '' without one."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*+)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands after the host, up to the query or fragment; '' without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*+([^?#]*+)", 1), F.lit(""))


def _fits(rule: Rule) -> Column:
    return ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)


def _by_rule(rules: list[Rule], value: str) -> Column:
    """``value`` of the longest rule that fits; null if none does."""
    ordered = sorted(rules, key=lambda rule: len(rule.name), reverse=True)
    return F.coalesce(*[F.when(_fits(rule), F.lit(getattr(rule, value))) for rule in ordered], F.lit(None).cast("string"))


def _sequences(url: Column) -> Column:
    """Each character of a URL with the ones before it, ``ORDER`` characters in all."""
    plain = F.regexp_replace(F.translate(F.lower(F.coalesce(url, F.lit(""))), "123456789", "0" * 9), "[^a-z0./:?&=#%_-]", "*")
    padded = F.concat(F.lit("^" * (ORDER - 1)), plain, F.lit("$"))
    return F.regexp_extract_all(padded, F.lit("(?=(.{%d}))" % ORDER), F.lit(1))


def _log_ratios(counts: DataFrame) -> DataFrame:
    """(sequence, ratio): log-probability of each last character among accepted URLs less that among rejected ones.

    ``counts`` has a row for each sequence that any URL holds, with how often accepted and rejected ones do.
    """
    kinds = ("accepted", "rejected")
    sums = [F.sum(kind).alias(kind) for kind in kinds]
    orders = {ORDER: counts}
    for size in range(ORDER - 1, 0, -1):
        orders[size] = orders[size + 1].groupBy(F.substring("sequence", 2, size).alias("sequence")).agg(*sums)
    shorter = None
    for size, seen in sorted(orders.items()):
        # A context has at most one row for each symbol.
        context = Window.partitionBy(F.substring("sequence", 1, size - 1))
        rows = seen.select("sequence", *kinds, *[F.sum(kind).over(context).alias(f"{kind}_context") for kind in kinds])
        if shorter is None:
            before = {kind: F.lit(1 / len(SYMBOLS)) for kind in kinds}
        else:
            rows = rows.withColumn("end", F.substring("sequence", 2, size - 1)).join(shorter, "end")
            before = {kind: F.col(f"p_{kind}") for kind in kinds}
        smoothed = [((F.col(kind) + PRIOR * before[kind]) / (F.col(f"{kind}_context") + PRIOR)).alias(f"p_{kind}") for kind in kinds]
        shorter = rows.select(F.col("sequence").alias("end"), *smoothed)
    return shorter.select(F.col("end").alias("sequence"), (F.log("p_accepted") - F.log("p_rejected")).alias("ratio"))


def _limit(judged: DataFrame) -> float | None:
    """The score that parts held-out accepted and rejected URLs best, each kind weighing the same; null without both.

    Scores are counted in steps of a hundredth, so the search for the limit goes through a bounded table.  The limit lies
    in the middle between two steps that URLs have.
    """
    steps = judged.filter("held_out").groupBy(F.round("score", 2).alias("step")).agg(
        F.count_if(F.col("rule_verdict") == "allow").alias("good"), F.count_if(F.col("rule_verdict") == "block").alias("bad"))
    below, every = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    wrong = (F.coalesce(F.sum("good").over(below), F.lit(0)) / F.nullif(F.sum("good").over(every), F.lit(0))
             + 1 - F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.nullif(F.sum("bad").over(every), F.lit(0)))
    middle = (F.col("step") + F.coalesce(F.lag("step").over(Window.orderBy("step")), F.col("step") - 0.01)) / 2
    best = steps.select(middle.alias("middle"), wrong.alias("wrong")).filter(F.col("wrong").isNotNull()).orderBy("wrong", "middle").first()
    return None if best is None else best["middle"]


def judge_urls(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict, score) for every row of ``pages``, from page_id and url.

    ``rule`` names the longest rule that fits, null if none does, and its verdict stands.  All other URLs are allowed
    if their score reaches the limit.  Without both accepted and rejected URLs to learn from, all of them are allowed.
    A null URL is judged like an empty one.  Repeated rows and null ids are kept as they are.
    """
    split = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = split.select("*", _by_rule(rules, "name").alias("rule"), _by_rule(rules, "verdict").alias("rule_verdict"))
    rows = ruled.select("*", (F.col("rule").isNotNull() & (F.crc32(F.coalesce("url", F.lit(""))) % 5 == 0)).alias("held_out"))
    learned = F.when(~F.col("held_out"), F.col("rule_verdict"))
    counts = rows.select(learned.alias("verdict"), F.explode(_sequences(F.col("url"))).alias("sequence")).groupBy("sequence").agg(
        F.count_if(F.col("verdict") == "allow").alias("accepted"), F.count_if(F.col("verdict") == "block").alias("rejected"))
    # Broadcast: the number of sequences is bounded by the symbols.  Sums begin in the task that reads a URL.
    ratios = F.broadcast(written(_log_ratios(written(counts, "url-sequences")), "url-model"))
    same = ["row", "page_id", "host", "path", "rule", "rule_verdict", "held_out"]
    judged = (rows.withColumn("row", F.monotonically_increasing_id())
              .select(*same, F.explode(_sequences(F.col("url"))).alias("sequence")).join(ratios, "sequence")
              .groupBy(*same).agg(F.avg("ratio").alias("score")))
    limit = _limit(judged)
    passes = F.lit(True) if limit is None else F.col("score") >= limit
    verdict = F.coalesce("rule_verdict", F.when(passes, "allow").otherwise("block"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "score")


#: Rules for the table of captured pages.
PAGE_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"),
              Rule("allow", "org", "/fr/")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each captured page's URL is allowed or blocked, and the rule that says so, if any."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), PAGE_RULES)
