"""A small labelled URL table to start the URL classifier with: made-up addresses under reserved names.

A site's name joins a topic with a word that sites of every kind use, so the classifier learns the topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Topics of sites whose pages are advertising, link farms or machine-made.
BLOCKED_TOPICS = """
casino jackpot slots poker betting bets roulette lottery gambling bingo
viagra pills cialis pharmacy steroids weightloss replica
payday loans fastcash earnmoney getrich forex cryptoprofit
adserver adclick tracker popup banner affiliate clickbait
spam linkfarm backlinks seofarm doorway
porn xxx adult escort sexcams hookup singles
warez cracked keygen torrent freegift prizes giveaway
""".split()

# Topics of ordinary sites.
ALLOWED_TOPICS = """
library museum university school college science research physics chemistry biology astronomy mathematics
history archive atlas travel hotel railway airport harbour mountain river garden weather climate
news journal gazette magazine radio theatre orchestra music painting photo film poetry novel essay
recipes bakery farm kitchen coffee cycling running football chess sailing fishing woodwork sewing
hospital clinic dentist medicine nursing law court council parliament embassy charity church
software hardware database network compiler forum wiki docs dictionary grammar translation
bank insurance builder plumber electric furniture bookshop letters people family children
""".split()

# Words that sites of every kind put before or after their topic.
_BEFORE = ("best-", "the", "my-", "online-", "free-", "new", "city-", "")
_AFTER = ("-online", "-club", "world", "-24", "", "-shop", "hub", "-guide", "s")

# Host beginnings, suffixes and paths that both kinds share.
_STARTS = ("", "www.", "blog.", "m.")
_ENDS = ("example.com", "example.net", "example.org")
_PATHS = ("/en/1", "/de/25/", "/fr/300.html", "/es/4", "/", "")
SITES_PER_TOPIC = 6


def url_labels(spark: SparkSession) -> DataFrame:
    """Rows (url, blocked): several sites of every topic."""
    rows = [(None, 0), ("", 0)]
    for blocked, topics in ((1, BLOCKED_TOPICS), (0, ALLOWED_TOPICS)):
        for i, topic in enumerate(topics):
            for j in range(SITES_PER_TOPIC):
                n = i + j
                site = _BEFORE[n % len(_BEFORE)] + topic + _AFTER[(n + i) % len(_AFTER)]
                host = f"{_STARTS[n % len(_STARTS)]}{site}.{_ENDS[n % len(_ENDS)]}"
                rows.append((f"https://{host}{_PATHS[(n + j) % len(_PATHS)]}", blocked))
    return spark.createDataFrame(rows, "url string, blocked int").coalesce(1)
