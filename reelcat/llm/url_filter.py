"""Verdicts on web addresses: rules first, then a classifier, all with Spark's own functions.

A rule names a host with its subdomains and the start of a path; the longest
rule that fits decides. All other addresses are judged by logistic regression
on hashed character n-grams of host and path, trained from a small labelled
table. A null address, and one without ``://``, has an empty host and path,
fits no rule and is allowed by the classifier's intercept like any address
without known n-grams.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcat.session import read_table

# (verdict, host, path)
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

# Host names made up for training, each with and without paths and subdomains below
BLOCKED_NAMES = ["casino-royal", "online-casino", "win-big-casino", "free-bets", "sports-bets", "best-bets-free", "poker-win", "slots-win", "lottery-win",
                 "cheap-pills", "pills-online", "cheap-meds", "diet-pills", "spam-farm", "link-farm", "spam-links", "content-farm", "ads-track", "ads-server",
                 "click-track", "track-ads", "adult-x", "adult-cams", "x-adult-video", "payday-loans", "cheap-loans", "fake-watches", "free-prizes"]
ALLOWED_NAMES = ["library", "city-news", "thenorth", "weather", "university", "museum", "recipes", "gardening", "history", "science-daily", "bookshop",
                 "thread", "mathematics", "notation", "research", "travel-notes", "station", "another", "theatre", "school", "interest", "weathering",
                 "bicycles", "kitchen", "printing", "astronomy", "painting", "railways", "hospital", "festival", "orchestra", "languages", "geology",
                 "river-thames", "architecture", "winter", "tablets", "farmhouse", "alphabet", "racetrack", "freedom", "entertain", "onion", "reading"]
SUFFIXES = [".example.com/en/1", ".example.org/fr/article/2.html", ".example.net/", ".example.org/de/3?page=4"]
FEATURES = 1 << 14


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """The lower-cased host of an address, and its path up to the query or fragment."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    return _lower(part("^(?s:.*?)://([^/?#]*)")), part("^(?s:.*?)://[^/?#]*([^?#]*)")


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The training table: ``url``, and ``label`` 1 for addresses to block."""
    names = F.array(*(F.struct(F.lit(name).alias("name"), F.lit(label).alias("label"))
                      for label, group in ((1.0, BLOCKED_NAMES), (0.0, ALLOWED_NAMES)) for name in group))
    table = spark.range(1).select(F.inline(names)).select("label", "name", F.explode(F.array(*map(F.lit, SUFFIXES))).alias("suffix"))
    return table.select("label", F.concat(F.lit("https://"), "name", "suffix").alias("url"))


def _pieces(mark: str, text: Column, size: int) -> Column:
    """All pieces of ``size`` characters of a text, marked by where they come from."""
    starts = F.filter(F.sequence(F.lit(1), F.length(text) + 1), lambda i: i + size - 1 <= F.length(text))
    return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))


def _n_grams(host: Column, path: Column) -> Column:
    """Character n-grams of three to five characters, apart for host and path."""
    whole = F.concat(F.lit("."), host, F.lit("/"))
    return F.concat(*(_pieces(mark, text, size) for mark, text in (("h", whole), ("p", path)) for size in (3, 4, 5)))


HASHING = {"numFeatures": FEATURES, "binary": True, "inputCol": "n_grams", "outputCol": "features"}


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """Fit the classifier on ``url`` and ``label``."""
    host, path = host_and_path("url")
    parts = labelled.select("label", host.alias("host"), path.alias("path"))
    table = HashingTF(**HASHING).transform(parts.select("label", _n_grams(F.col("host"), F.col("path")).alias("n_grams")))
    return LogisticRegression(regParam=0.01, maxIter=100).fit(table)


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits, with its ``rule`` text and ``verdict``; null if none does."""
    fitting = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        fitting = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fitting)
    return fitting


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, page_id: str = "page_id", url: str = "url",
               rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """Per page: its id, ``host``, ``path``, the ``rule`` that decided or null, and the ``verdict``, allow or block."""
    host, path = host_and_path(url)
    table = pages.select(F.col(page_id).alias("id"), host.alias("host"), path.alias("path"))
    table = table.withColumn("fitting", fitting_rule(F.col("host"), F.col("path"), rules)).withColumn("n_grams", _n_grams(F.col("host"), F.col("path")))
    judged = model.transform(HashingTF(**HASHING).transform(table))
    by_model = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select(F.col("id").alias(page_id), "host", "path", F.col("fitting.rule").alias("rule"), F.coalesce("fitting.verdict", by_model).alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to take, judged by their address."""
    return judge_urls(read_table(spark, tables_dir, "pages"), train(labelled_urls(spark)))
