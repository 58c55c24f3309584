"""URL filtering by rules and, where none applies, by character language models."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkledger.llm.common import join_groups
from sparkledger.session import materialize


class Rule(NamedTuple):
    """Allow or block a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


#: Words in a URL that mark unwanted sites; URLs with one are the examples of what to reject.
UNWANTED_WORDS = "adult porn xxx casino bets betting poker pills viagra spam ads payday escort warez".split()

#: Longest context of the models in characters.
ORDER = 5

#: Weight of the shorter context's chances, in characters seen.
SMOOTHING = 2.0

#: One in this many URLs is held out to set the threshold.
HELD_OUT = 5

#: Share of the held-out accepted URLs that the threshold may reject.
FALSE_REJECTIONS = 0.001


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, with A-Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; NULL if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def has_unwanted_word(url: Column) -> Column:
    return F.lower(url).rlike(rf"(?<![a-z])({'|'.join(UNWANTED_WORDS)})(?![a-z])")


def grams_of(url: Column) -> Column:
    """Every character of a URL with the ORDER characters before it, as a list.

    The models see a URL without scheme and query, in lower case and with any digit as 0. Blanks stand
    before its start, and a line end is its last character.
    """
    shown = F.regexp_extract(F.regexp_replace(url, r"(?s)^.*?://", ""), "^[^?#]*", 0)
    shown = F.translate(F.lower(shown), "123456789", "000000000")
    padded = F.concat(F.lit(" " * ORDER), shown, F.lit("\n"))
    return F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{ORDER + 1}}}))"), F.lit(1))


def weigh_grams(grams: DataFrame) -> DataFrame:
    """How much each n-gram's last character speaks for rejection after the characters before it.

    ``grams`` has one row per n-gram of ORDER + 1 characters, with how often it was seen in ``accepted`` and
    ``rejected`` URLs. Each kind has a variable-order Markov model: a character's chance after a context is
    interpolated with its chance after the next shorter one, down to equal chances for any character. The
    larger kind's counts are scaled down to the smaller's total, so that what neither has seen speaks for
    neither, and nothing is rejected without examples. Adds ``weight``, the difference of the log chances.
    """
    kinds = ("accepted", "rejected")
    totals = grams.agg(*(F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in kinds)).first()
    scale = {k: min(totals) / max(1, totals[k]) for k in kinds}
    shorter = None
    for size in range(1, ORDER + 2):
        # A context has one row for each character that ever followed it, so no group is large.
        seen = grams.groupBy(F.substring("gram", -size, size).alias("gram")).agg(*((F.sum(k) * scale[k]).alias(k) for k in kinds))
        context = Window.partitionBy(F.substring("gram", 1, size - 1))
        seen = seen.select("gram", *kinds, *(F.sum(k).over(context).alias(f"{k}_context") for k in kinds))
        if shorter is None:
            seen = seen.withColumns({f"{k}_before": F.lit(1 / 256) for k in kinds})
        else:
            seen = seen.join(shorter, F.substring("gram", 2, size) == F.col("ending"))
        chances = {k: (F.col(k) + SMOOTHING * F.col(f"{k}_before")) / (F.col(f"{k}_context") + SMOOTHING) for k in kinds}
        shorter = seen.select(F.col("gram").alias("ending"), *(chances[k].alias(f"{k}_before") for k in kinds))
    weights = shorter.select(F.col("ending").alias("gram"), F.log(F.col("rejected_before") / F.col("accepted_before")).alias("weight"))
    return grams.join(weights, "gram")


def score_urls(urls: DataFrame) -> DataFrame:
    """Score distinct URLs by two character models that learn from them; high scores speak for rejection.

    ``urls`` is a stored table of url_id, rejected (whether the URL is an example of what to reject) and
    held_out (not to be learned from). All n-grams are counted, so the models grow with the URLs. Returns
    url_id and score, the difference of the log-likelihoods per character.
    """
    each = urls.select("url_id", "rejected", "held_out", F.explode(grams_of(F.col("url"))).alias("gram"))
    learned = ~F.col("held_out")
    counted = each.groupBy("gram").agg(
        F.count_if(learned & ~F.col("rejected")).alias("accepted"), F.count_if(learned & F.col("rejected")).alias("rejected"), F.count("*").alias("seen")
    )
    weights = materialize(weigh_grams(materialize(counted)).select("gram", "seen", "weight"))
    # Nearly all URLs share some n-grams, such as the first characters of "www".
    weighed = join_groups(each.select("url_id", "gram"), weights, "gram", "seen")
    return weighed.groupBy("url_id").agg(F.avg("weight").alias("score"))


def filter_urls(pages: DataFrame, rules: list[Rule], rejected: Column) -> DataFrame:
    """Allow or block every page by its URL.

    ``rejected`` tells which rows of ``pages`` are examples of URLs to reject; all others are examples of
    accepted ones. One in ``HELD_OUT`` distinct URLs sets the threshold instead: the lowest score that rejects
    no more than ``FALSE_REJECTIONS`` of the accepted ones among them, and isn't below zero.

    Returns page_id, host, path, rule (such as ``example.net/en/``; NULL if none fits), verdict (the
    longest fitting rule's, else the models') and score (NULL where a rule decides). URLs that are NULL or
    empty have no score and are allowed. Repeated rows are each judged; an empty table gives no rows; other
    columns are ignored.
    """
    examples = pages.select("url", F.coalesce(rejected, F.lit(False)).alias("rejected")).where("url <> ''")
    urls = examples.groupBy("url").agg(F.max("rejected").alias("rejected"), F.count("*").alias("url_rows"))
    held_out = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    urls = materialize(urls.withColumns({"held_out": held_out, "url_id": F.monotonically_increasing_id()}))
    scored = materialize(urls.join(score_urls(urls), "url_id").select("url", "url_rows", "score", "held_out", "rejected"))
    limit = scored.where("held_out and not rejected").agg(F.percentile_approx("score", 1 - FALSE_REJECTIONS, 100_000)).first()[0]

    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = join_groups(pages.select("page_id", "url"), scored.select("url", "url_rows", "score"), "url", "url_rows")
    judged = judged.select("page_id", "score", host.alias("host"), path.alias("path"))
    judged = judged.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    by_score = F.when(F.col("score") > max(0.0, limit or 0.0), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", "found.rule", F.coalesce("found.verdict", by_score).alias("verdict"),
        F.when(F.col("found").isNull(), F.col("score")).alias("score"),
    )
