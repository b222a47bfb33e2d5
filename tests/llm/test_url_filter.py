"""URL verdicts against plain parsing, and the accuracy of the models on held-out URLs.  All URLs are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from courtline.llm import url_filter
from courtline.llm.url_filter import Rule

RULES = url_filter.PAGE_RULES


def _judge(spark, urls, rules=RULES):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {row["page_id"]: row for row in url_filter.judge_urls(pages, rules).collect()}


def _split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
    path = rest[end:]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
    return host, path[:min([i for i, c in enumerate(path) if c in "?#"], default=len(path))]


def test_hosts_paths_and_rules(spark):
    rng = random.Random(1)
    parts = ["http", "://", "/", "?", "#", "Example.NET", "example.com", ".", "net", "org", "www.", "/en/", "/de/", "/fr/", "É", "\n", " "]
    urls = ["".join(rng.choice(parts) for _ in range(rng.randrange(9))) for _ in range(1500)]
    urls += ["http://" + "".join(rng.choice(parts[4:]) for _ in range(rng.randrange(7))) for _ in range(1500)]
    urls += [None, "", "http://net/", "http://anet/", "http://a.net", "http://example.net/en/x", "http://notexample.net/en/x", "http://" + "a" * 20000]
    found = _judge(spark, urls)
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        host, path = _split(url)
        fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.name), default=None)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule and rule.name), url
        assert found[i]["verdict"] == rule.verdict if rule else found[i]["verdict"] in ("allow", "block")


def test_models_tell_unseen_urls_apart(spark):
    rng = random.Random(2)
    good, bad = ["recipes", "garden", "library", "history"], ["casino", "jackpot", "pills", "spins"]

    def url(words, zone):
        return f"https://{rng.choice(words)}-{rng.choice(words)}.{zone}/{rng.choice(words)}/{rng.randrange(999)}"

    urls = [url(good, "aa") for _ in range(300)] + [url(bad, "bb") for _ in range(300)]
    urls += [url(good, "cc") for _ in range(100)] + [url(bad, "cc") for _ in range(100)]
    found = _judge(spark, urls, [Rule("allow", "aa", "/"), Rule("block", "bb", "/")])
    right = [found[i]["verdict"] == ("allow" if i < 700 else "block") for i in range(600, 800)]
    assert sum(right) >= 195


def test_nothing_to_learn_from_and_no_rows(spark):
    found = _judge(spark, ["http://x.com/", "http://a.net/", None])
    assert [found[i]["verdict"] for i in range(3)] == ["allow", "block", "allow"]
    assert _judge(spark, []) == {}


def test_repeated_rows_and_other_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.org/fr/"), (1, "http://a.org/fr/"), (None, "http://b.com/")], "page_id long, url string")
    found = url_filter.judge_urls(pages.withColumn("rule", F.lit("x")).withColumn("HOST", F.lit("y")), RULES)
    assert sorted((row["page_id"] or 0, row["rule"]) for row in found.collect() if row["page_id"]) == [(1, "org/fr/")] * 2
    assert found.count() == 3
