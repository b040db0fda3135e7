"""URL filtering: a short rule list first, a trained classifier for the rest.

Rules allow or block a domain with all its subdomains, optionally below a path;
the longest fitting rule wins. URLs that no rule fits are judged by logistic
regression on hashed character n-grams of host and path, trained on the small
labelled list below. Judging is a projection of built-in functions and Spark
ML transformers, without a shuffle and without Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from siteatlas.llm.columns import char_ngrams, lower_ascii
from siteatlas.sources.tables import read_table

# (verdict, host and path prefix), the site owner's own list.
DEFAULT_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)

# Invented site names that stand for the two kinds of site the classifier tells apart.
WANTED_NAMES = (
    "city-library", "news.harbourtimes", "blog.gardenfriend", "history", "docs.opentools", "www.riverside-school",
    "recipes.kitchenhand", "m.weathernow", "www.museum-of-science", "forum.woodworkers", "www.thenorthern",
    "therapist-journal", "thinkers", "blog.nations", "www.shoreline", "en.stories", "www.thestandard",
    "static.research", "wiki.birdwatch", "www.townhall", "legal.handbook", "music.conservatory",
    "www.hospital-trust", "tech.inventors", "travel.islands", "m.gazette", "poems.archive", "blog.teacher",
    "theatre", "ants.biology", "www.thereader", "another", "hearth", "blog.thread", "www.earthen", "m.athlete",
    "other", "weather", "blog.station", "www.brother", "nothing", "thousand", "method", "www.thunder", "relation",
    "blog.months", "www.clothing", "breath", "author", "python", "marathon", "motion", "northeast", "m.smooth",
    # Innocent names that hold letter groups of unwanted ones.
    "winter-sports", "winter-garden", "www.windows-and-doors", "wind-energy", "sports-club", "www.watersports",
    "alphabet", "elizabeth", "better-homes", "blog.tibet-travel", "diabetes-help", "betty-bakes", "roads-and-bridges",
    "uploads", "www.headstart", "beads-craft", "adulthood-studies", "www.adult-education", "spinach-recipes", "spanish-lessons",
    "slot-cars", "camera-club", "www.cambridge", "caterpillars", "pillows", "farm-museum", "www.farmers-market",
    "family-farm", "links-golf", "watches-history", "freedom", "free-library", "student-loans-advice", "racetrack", "track-and-field",
    "prize-essays", "crackers-bakery", "medsci", "www.servers-guide", "phone-repair", "money-museum",
)
UNWANTED_NAMES = (
    "www.casino-royal", "best-casino", "win-casino-online", "casino-bets", "bet-casino", "casino-spin", "free-bets-today",
    "m.sportbets", "bets-and-win", "win-prizes", "win-free-phone", "poker-win", "cheap-pills-shop", "www.pills-online",
    "cheap-meds", "pills-cheap", "cheap-loans", "cheap-watches", "spam-mailer", "seo-spam", "spam-links", "link-farm",
    "click-farm", "farm-of-links", "ads-server", "track-clicks", "m.ads-tracker", "www.adserve-track", "ads-click",
    "blog.ads-pixel", "adult-dates", "adult-xxx", "m.adult-video", "xxx-cams", "free-money", "free-slots",
    "slots-free", "www.jackpot-spin", "free-followers", "torrent-crack", "blog.warez-free", "www.free-keygen",
)
# Endings seen with every name, so that neither the domain nor a plain path tells anything.
PLAIN_ENDINGS = (".com/en/12", ".org/de/345.html", ".net/fr/9/", ".example.com/es/77", ".example.org/en/5", ".example.net/de/8/")
# Invented paths of pages that are wanted, and of pages that are not, on whatever site they stand.
WANTED_PATHS = (
    "/", "/roses", "/about", "/news/winter-sports.html", "/blog/better-bread", "/articles/roads-and-bridges", "/shop/pillows",
    "/wiki/Alphabet", "/history/elizabeth", "/uploads/report.pdf", "/sports/track-and-field", "/recipes/spinach-pie",
    "/courses/adult-education", "/docs/windows/install", "/travel/cambridge", "/farm/animals", "/links.html", "/free-concerts",
    "/health/diabetes", "/reviews/camera", "/articles/caterpillars", "/topics/freedom-of-speech", "/jobs/teacher", "/index.php",
    "/products/garden-tools", "/archive/march/letters", "/people/betty-smith", "/science/wind-energy", "/contact", "/help/phone",
)
UNWANTED_PATHS = (
    "/casino/", "/casino/free-spins", "/online-casino-bonus", "/free-pills", "/cheap-pills/buy-now", "/buy-cheap-meds", "/xxx/videos",
    "/free-xxx-cams", "/adult-xxx/", "/win-prizes", "/win-free-phone.html", "/poker/bonus", "/free-slots/jackpot", "/slots-casino",
    "/payday-loans", "/cheap-loans/apply", "/sportbets/today", "/best-bets-bonus", "/free-money-now", "/keygen-crack", "/torrent/warez",
    "/adult-dates/", "/cheap-watches/replica", "/seo-spam/links", "/free-followers", "/ads/track-clicks", "/pills/xxx", "/casino-bets.html",
)


def labelled_urls() -> list[tuple[str, float]]:
    """The training table: (URL, 1 if unwanted).

    Every name stands with every plain ending; every path stands on several
    wanted sites, so that an unwanted page is known by its path alone.
    """
    names = [(n, 0.0) for n in WANTED_NAMES] + [(n, 1.0) for n in UNWANTED_NAMES]
    rows = [(f"https://{name}{ending}", label) for name, label in names for ending in PLAIN_ENDINGS]
    paths = [(p, 0.0) for p in WANTED_PATHS] + [(p, 1.0) for p in UNWANTED_PATHS]
    for i, (path, label) in enumerate(paths):
        hosts = [WANTED_NAMES[(7 * i + 13 * k) % len(WANTED_NAMES)] for k in range(8)]
        rows += [(f"https://{host}{domain}{path}", label) for host, domain in zip(hosts, (".com", ".org", ".net", ".example.org") * 2)]
    return rows


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return lower_ascii(F.regexp_extract(url, pattern, 1)), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules=DEFAULT_RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict, or two NULLs."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for says, text in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, below = text.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + below)
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _ngrams(host: Column, path: Column, sizes=(3, 4, 5)) -> Column:
    """Character n-grams, marked by the part they come from; digits count as one character class."""
    def marked(mark: str, part: Column) -> list[Column]:
        return [F.transform(char_ngrams(part, n), lambda gram: F.concat(F.lit(mark), gram)) for n in sizes]

    parts = marked("h", F.concat(F.lit("."), host, F.lit("/"))) + marked("p", F.regexp_replace(path, "[0-9]+", "0"))
    return F.array_distinct(F.concat(*parts))


def train(spark: SparkSession, urls: list[tuple[str, float]] | None = None, features: int = 1 << 15) -> PipelineModel:
    """Fit the classifier on a small list of labelled URLs; probability 1 means unwanted."""
    rows = spark.createDataFrame(urls or labelled_urls(), "url string, label double")
    return Pipeline(stages=[
        HashingTF(inputCol="_grams", outputCol="_features", numFeatures=features, binary=True),
        LogisticRegression(featuresCol="_features", probabilityCol="_probability", rawPredictionCol="_raw",
                           predictionCol="_class", regParam=0.01, maxIter=50),
    ]).fit(rows.select(_ngrams(*url_parts(F.col("url"))).alias("_grams"), "label").coalesce(1))


def judge_urls(pages: DataFrame, model: PipelineModel, url_col: str = "url", rules=DEFAULT_RULES,
               threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``spam_score`` and ``verdict`` to every row.

    ``rule`` is NULL where the classifier decided; it blocks from ``threshold``
    on. A missing URL or one without ``://`` has an empty host and path and is
    judged by the classifier. Input columns of these names are replaced.
    """
    host, path = url_parts(F.col(url_col))
    rows = pages.withColumns({"host": host, "path": path})
    rows = rows.withColumn("_grams", _ngrams(F.col("host"), F.col("path")))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    return (
        model.transform(rows)
        .withColumns({"rule": rule, "spam_score": vector_to_array("_probability")[1]})
        .withColumn("verdict", F.coalesce(verdict, F.when(F.col("spam_score") >= threshold, "block").otherwise("allow")))
        .drop("_grams", "_features", "_raw", "_probability", "_class")
    )


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page of ``pages`` by its URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, train(spark)).select("page_id", "host", "path", "rule", "verdict", "spam_score")
