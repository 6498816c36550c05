"""URL filter: allow and block rules, and for all other URLs a logistic regression on character n-grams.

A rule names a host, with all its subdomains, and the start of a path.  The regression
learns from a small table of labelled URLs which runs of characters in hosts and paths
go with unwanted pages.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAMS = (3, 4, 5)
# One URL in three is unwanted in the labelled table, but few are among those judged: only a clear case is blocked.
CLEARLY = 0.7
BUCKETS = 1 << 15

# (verdict, host/path): the longest fitting one wins
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


# Words of host names that tell what a site is for.
UNWANTED = """
casino slots slot jackpot roulette poker blackjack baccarat bingo bet bets betting bookmaker odds wager gamble gambling
lotto lottery sweepstakes prize prizes win winner winners reward rewards bonus bonuses spins
adult sex sexy porn porno xxx nude nudes erotic escort escorts cams webcams hookup fetish milf hentai strip
pills pill viagra cialis pharmacy meds steroids tramadol xanax slimming diet weightloss detox miracle enlargement
loan loans payday cash credit debt refinance forex crypto bitcoin airdrop pump trading profits millionaire income
cheap cheapest discount deals coupon coupons replica replicas knockoff outlet wholesale free gift gifts giveaway
ads ad adserver adclick banner banners popup popunder click clicks clickbait track tracker tracking pixel beacon affiliate
spam spammer bulk mailer backlinks linkfarm farm seo traffic followers likes
torrent torrents warez crack cracked keygen serial nulled pirate pirated malware virus trojan phishing hack hacks cheats
verify unlock suspended refund claim urgent
"""
ORDINARY = """
library museum gallery archive archives news daily times weekly herald journal magazine radio television blog diary
weather forecast climate sport football cricket tennis cycling running chess university college school kindergarten
physics chemistry biology mathematics history geography philosophy economics law medicine nursing dentist hospital clinic
docs guide manual wiki encyclopedia dictionary grammar language translation recipes kitchen bread cooking coffee tea bakery
restaurant hotel travel railway airport harbour ferry bicycle hiking mountain river forest garden flowers birds ocean
astronomy planets stars space science research laboratory statistics maps atlas parliament council government town village
court police fire church mosque temple community forum club society union charity foundation books novels poetry letters
theatre cinema music orchestra choir piano guitar painting sculpture design architecture building carpenter plumber
electric solar energy water farmhouse orchard dairy market bank insurance accounting office engineering software database
compiler python linux hardware robotics family children parents mother father northern southern western eastern central
bibliothek zeitung wetter schule stadt musee ecole jardin voyage cuisine biblioteca noticias escuela ciudad viaje
"""
SUBDOMAINS = ["", "www.", "", "m.", "blog."]
ENDS = [".example", ".test", ".invalid"]
PATHS = ["", "en/104", "de/7021.html", "fr/355/", "es/26#top", "en/9150?page=2&ref=x", "about"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path up to a query or fragment; both empty for null and without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, pattern, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits, null if none does; of equally long ones the first in the list."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(reversed(rules), key=lambda r: len(r[1])):
        own_host, slash, own_path = text.partition("/")
        fits = ((host == own_host) | host.endswith(f".{own_host}")) & path.startswith(slash + own_path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def grams(host: Column, path: Column) -> Column:
    """All character n-grams of host and path, with marks for their ends."""
    text = F.concat(F.lit("^"), host, F.lit("$"), path)
    each = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))), lambda at, n=n: F.substr(text, at, F.lit(n))) for n in GRAMS]
    return F.concat(*each)


def with_features(urls: DataFrame) -> DataFrame:
    """Add hashed n-gram counts of ``host`` and ``path`` as ``features``."""
    hashed = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features")
    return hashed.transform(urls.withColumn("grams", grams(F.col("host"), F.col("path")))).drop("grams")


def labelled_urls(spark: SparkSession, unwanted: list[str] | None = None, ordinary: list[str] | None = None) -> DataFrame:
    """A small table of made-up URLs (url, blocked) from words that tell unwanted sites and ordinary ones.

    The lists here are a start; give your own words, or train on URLs that people have labelled.  Each word stands in several host names, with and without another word of its class;
    subdomains, paths and queries go round alike for both classes, so they say nothing.
    Wanted sites are listed twice as often, as most URLs are.
    """
    rows = []
    for blocked, words, turns in ((1.0, unwanted or UNWANTED.split(), 6), (0.0, ordinary or ORDINARY.split(), 12)):
        for at, word in enumerate(words):
            for turn in range(turns):
                other = words[(at * 5 + turn * 11 + 1) % len(words)]
                name = (word, f"{word}-{other}", f"{other}-{word}")[turn % 3]
                n = len(rows)
                rows.append((f"http://{SUBDOMAINS[n % 5]}{name}{ENDS[n % 3]}/{PATHS[n % 7]}", blocked))
    return spark.createDataFrame(rows, "url string, blocked double")


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the regression to labelled URLs (url, blocked)."""
    host, path = host_and_path(F.col("url"))
    rows = with_features(labelled.select(host.alias("host"), path.alias("path"), "blocked")).coalesce(1).cache()
    model = LogisticRegression(labelCol="blocked", regParam=0.0001, maxIter=50, standardization=False).fit(rows)
    rows.unpersist()
    return model


def judge(pages: DataFrame, model: LogisticRegressionModel, rules: list[tuple[str, str]] = RULES, clearly: float = CLEARLY) -> DataFrame:
    """(page_id, host, path, rule, verdict, blocked_score) of every page (page_id, url).

    ``verdict`` is allow or block: that of the longest rule that fits, else block where
    the regression gives at least ``clearly``.  Repeated rows come back repeated.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    score = vector_to_array("probability")[1]
    return model.transform(with_features(split)).select(
        "page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, F.when(score >= clearly, "block").otherwise("allow")).alias("verdict"), score.alias("blocked_score")
    )
