"""Allowing and blocking URLs: listed rules first, a learned model for the rest.

The model is a logistic regression on hashed character n-grams of host and path, trained
from a small labelled table. Everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohort_analytics.llm.text import bind, lower_ascii

FEATURES = 1 << 16
SIZES = (3, 4, 5)
WANTED_WEIGHT = 3.0

#: (verdict, host and path prefix); the longest rule that fits decides.
RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
         ("block", "net/es/"), ("block", "net/fr/"))

#: The default labelled table: hosts, some with a path, of sites a corpus does not want ...
UNWANTED = """
casino-club.org online-casino.info casino-bonus.biz/slots lucky-casino.org royal-casino.net
sports-bets.net best-bets.info bets-today.biz free-spins.net slots-winner.org win-big.info
poker-room.info jackpot-wins.net free-money.biz free-loans.org cheap-meds.net cheap-watches.org
buy-pills.info diet-pills.biz pills-online.net pharma-deals.net/pills adult-chat.org adult-video.net
adult-dating.info xxx-cams.net x-rated.org porn-tube.net/adult escort-girls.info spam-mail.org
link-farm.info seo-farm.biz content-farm.net spam-links.net click-farm.org ads-server.net
banner-ads.net popup-ads.org tracking-pixel.info click-tracker.biz/track track-visitors.net
free-download.biz payday-loans.org cheap-replica.org keygen-cracks.net warez-files.info
""".split()
#: ... and of sites it does.
WANTED = """
history-museum.org city-library.net weather-report.info daily-news.org/world garden-tips.net
university.org/research science-journal.net travel-notes.info cooking-school.org/recipes
open-source.org/docs local-theatre.net music-review.info health-advice.org/children
kernel-archive.org/list math-forum.net language-course.info/lessons chess-club.org
bird-watching.net/atlas railway-times.info parliament.org/debates court-records.net
blog.mountain.org m.newspaper.net www.encyclopedia.info/article blog.gardener.net/post
www.education.org/teachers national-park.net/en translation.info/de conservation.org/es/12
northern-lights.net/photos another-story.org/en/7 the-anthology.net methods.org/statistics
www.geography.info/maps earthquake.net/today ethics-institute.org/papers m.theatre.org/season
orchestra.net/concerts farmers-market.org/autumn physics.info/lectures/3 anthropology.net
city-council.org/minutes blog.carpenter.info/shed sailing.net/en/44.html www.astronomy.org/stars
mathematics.org/en/301 photography.net/fr/9 old-maps.info river-water.org/levels www.botany.net
public-radio.org/schedule handwriting.info hiking-trails.net/es/18 medicine.org/journals/2
""".split()


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def with_grams(sites: DataFrame, host: str = "host", path: str = "path") -> DataFrame:
    """Adds ``grams``, the character n-grams of host and path, and their hashed counts."""
    def cut(text: Column, n: int) -> Column:
        return F.when(F.length(text) >= n, F.transform(
            F.sequence(F.lit(1), F.length(text) - n + 1), lambda i: F.substring(text, i, F.lit(n)))
        ).otherwise(F.array().cast("array<string>"))

    site = F.concat(F.lit("."), F.col(host), F.regexp_replace(F.col(path), "[0-9]+", "0"))
    grams = bind(site, lambda s: F.concat(*(cut(s, n) for n in SIZES)))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams",
                     outputCol="features").transform(sites.withColumn("grams", grams))


def fit_url_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Train on (host, path, label) rows; label 1 stands for unwanted.

    Labelled tables hold about as many unwanted sites as wanted ones, the web does not. Wanted
    rows therefore weigh more, and a site that nothing speaks against is allowed.
    """
    rows = with_grams(labelled).select("features", F.col("label").cast("double").alias("label"), F.when(
        F.col("label") == 0, WANTED_WEIGHT).otherwise(1.0).alias("weight"))
    return LogisticRegression(regParam=0.002, maxIter=60, standardization=False,
                              weightCol="weight").fit(rows)


def seed_table(spark: SparkSession) -> DataFrame:
    """The built-in labelled table as (host, path, label)."""
    rows = [(site.partition("/")[0], "/" + site.partition("/")[2], label)
            for label, sites in ((1, UNWANTED), (0, WANTED)) for site in sites]
    return spark.createDataFrame(rows, "host string, path string, label int").coalesce(1)


def fitting_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is this one or a parent domain, and whose path begins it."""
    out = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        out = F.when(fits, F.lit(rule)).otherwise(out)
    return out


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules=RULES,
               threshold: float = 0.5) -> DataFrame:
    """page_id, host, path, rule, verdict ('allow' or 'block') and score for every row.

    A fitting rule decides; else the url is blocked from ``threshold`` on. Null urls and
    urls without ``://`` have an empty host and path, fit no rule and are scored as such.
    """
    host, path = host_and_path(F.col("url"))
    sites = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), rules))
    scored = model.transform(with_grams(sites))
    listed = F.lit(None).cast("string")
    for verdict, rule in rules:
        listed = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(listed)
    score = vector_to_array("probability")[1]
    return scored.select("page_id", "host", "path", "rule", F.coalesce(
        listed, F.when(score >= threshold, "block").otherwise("allow")).alias("verdict"),
        score.alias("score"))


def page_url_verdicts(spark, data_dir: str, labelled: DataFrame | None = None) -> DataFrame:
    """The verdict on the url of every page of a folder's tables.

    ``labelled`` has the (host, path, label) rows to learn from, else the built-in table.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return judge_urls(pages, fit_url_model(seed_table(spark) if labelled is None else labelled))
