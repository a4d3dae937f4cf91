"""Filtering urls by rules and by the reputation of their hosts.

A host with few judged pages says little about itself, so its rate of bad pages
is drawn towards that of its registered domain, which is drawn towards its
suffix's, and that towards the overall rate. How strongly is estimated from the
pages: the less the rates differ beyond chance, the stronger. A host is blocked
only if even the lower bound of its rate is high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# (verdict, host, path) of hand-written rules; a rule also holds for all subdomains of its host.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
# A host is blocked if its rate of bad pages is above this with the given number of standard deviations to spare.
MAX_BAD_RATE = 0.5
DEVIATIONS = 2.0
# Pages of one host are taken to agree no more than this, so that the prior weighs as much as four pages at least.
MOST_ALIKE = 0.2
# Second-level labels under which names are registered, as in example.co.uk.
SECOND_LEVEL = "ac|co|com|edu|gov|net|org"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """Struct (length, rule, verdict) of the longest rule that fits, or null.

    Every rule becomes a part of the expression, so the list should stay short.
    """
    fits = [
        F.when(
            ((host == own) | host.endswith(f".{own}")) & path.startswith(start),
            F.struct(F.lit(len(own + start)).alias("length"), F.lit(own + start).alias("rule"), F.lit(verdict).alias("verdict")),
        )
        for verdict, own, start in rules
    ]
    return F.array_max(F.array(*fits))


def _shrunk(level: DataFrame, prior: Column) -> DataFrame:
    """Add ``strength``, ``rate`` and ``deviation`` of the posterior to counts (n, bad) and their prior rate.

    The strength comes from the moments of the beta-binomial distribution: the
    squared differences from the prior, beyond what chance gives.
    """
    chance = prior * (1 - prior)
    beyond = (F.sum(F.pow(F.col("bad") - F.col("n") * prior, 2) / F.col("n") / chance) - F.count(F.lit(1))) / F.sum(F.col("n") - 1)
    correlation = level.where(chance > 0).select(F.greatest(F.lit(0.001), F.least(F.lit(MOST_ALIKE), F.coalesce(beyond, F.lit(0.001)))).alias("c"))
    strength = 1 / correlation.scalar() - 1
    shown = level.withColumn("strength", strength)
    total = F.col("strength") + F.col("n")
    shown = shown.withColumn("rate", (F.col("strength") * prior + F.col("bad")) / total)
    return shown.withColumn("deviation", F.sqrt(F.col("rate") * (1 - F.col("rate")) / (total + 1)))


def host_reputations(outcomes: DataFrame) -> DataFrame:
    """(host, n, bad, rate, deviation) from judged pages (host, is_bad).

    Rows with a null host or outcome are left out. Without any row there is no reputation.
    """
    hosts = outcomes.where("host is not null and is_bad is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_bad").alias("bad")
    )
    # Few rows that are read at every level; the pages are read once.
    hosts = hosts.checkpoint(eager=True)
    registered = rf"([^.]+\.(?:(?:{SECOND_LEVEL})\.[a-z][a-z]|[^.]+))\z"
    domain = F.coalesce(F.nullif(F.regexp_extract("host", registered, 1), F.lit("")), F.col("host"))
    hosts = hosts.withColumn("domain", domain).withColumn("suffix", F.regexp_replace("domain", r"\A[^.]*\.", ""))
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    overall = hosts.select((F.sum("bad") + 0.5) / (F.sum("n") + 1)).scalar()

    suffixes = _shrunk(suffixes.withColumn("prior", overall), F.col("prior"))
    domains = _shrunk(domains.join(suffixes.select("suffix", F.col("rate").alias("prior")), "suffix"), F.col("prior"))
    hosts = _shrunk(hosts.join(domains.select("domain", F.col("rate").alias("prior")), "domain"), F.col("prior"))
    return hosts.select("host", "n", "bad", "rate", "deviation")


def judge_urls(pages: DataFrame, reputations: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_rate_bound) for every row of ``pages``.

    A rule's verdict holds; without one the host's reputation decides. Urls
    that are null or have no ``://`` have an empty host and path, and hosts
    without judged pages have no bound: such pages are allowed.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = split.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    bounds = reputations.select(
        F.col("host").alias("known"), (F.col("rate") - F.lit(DEVIATIONS) * F.col("deviation")).alias("bad_rate_bound")
    )
    own = F.when(F.col("bad_rate_bound") > MAX_BAD_RATE, "block").otherwise("allow")
    return ruled.join(bounds, F.col("host") == F.col("known"), "left").select(
        "page_id", "host", "path", "match.rule", F.coalesce("match.verdict", own).alias("verdict"), "bad_rate_bound"
    )


def page_outcomes(pages: DataFrame, min_words: int = 20, max_symbol_share: float = 0.05) -> DataFrame:
    """(host, is_bad) of each page by its visible text: too few words, or too many symbols among its characters.

    A null page has no words.
    """
    visible = F.regexp_replace(F.coalesce("html", F.lit("")), r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    text = pages.select(url_host(F.col("url")).alias("host"), visible.alias("text"))
    symbols = F.length("text") - F.length(F.translate("text", "#*$%|", ""))
    few = ~F.col("text").rlike(rf"(?s)(?:\S+\s+){{{min_words - 1}}}\S")
    return text.select("host", (few | (symbols > F.length("text") * max_symbol_share)).alias("is_bad"))
