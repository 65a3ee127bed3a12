"""Forum comments: community averages and leaders, daily activity, the
weekend effect, ratings mined from text and score profiles.

Comments repeat exactly (the same id is always the same row), so jobs that
count comments count distinct ids, while score averages count every delivered
row as the original jobs did.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from ..functions.calendar import epoch_seconds, is_weekend, iso_week, iso_year, utc_date
from ..functions.text import first_rating, words
from ..operators import stats, summaries
from ..operators.joins import relative_to_mean
from ..operators.network import link_rank
from ..operators.ranking import group_max_rows, materialize
from ..sources.files import write_csv, write_jsonl
from ..tables import load


def _comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "comments")


# --- community averages -----------------------------------------------------


def average_scores(comments: DataFrame) -> DataFrame:
    """Mean score per community (case-sensitive name); a null name forms no group."""
    return (
        comments.where(F.col("subreddit").isNotNull())
        .groupBy("subreddit")
        .agg(F.avg("score").alias("avg_score"))
    )


def community_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean comment score per community."""
    return average_scores(_comments(spark, data_dir))


COMMUNITY_AVERAGES_SQL = """
SELECT subreddit, avg(score) AS avg_score FROM comments WHERE subreddit IS NOT NULL GROUP BY subreddit
"""


def write_community_averages(comments: DataFrame, out: str) -> None:
    """Write the averages twice as CSV: by name to ``out-subreddit`` and by
    ascending score to ``out-score``. The averages are computed once and kept
    for the second write."""
    avgs = average_scores(comments).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv(avgs.orderBy("subreddit"), f"{out}-subreddit")
        write_csv(avgs.orderBy("avg_score", "subreddit"), f"{out}-score")
    finally:
        avgs.unpersist()


# --- best authors -----------------------------------------------------------


def top_relative_authors(comments: DataFrame) -> DataFrame:
    """Distinct (subreddit, author, rel_score) of the comments whose score over
    the community mean is the community's largest; only communities with a
    positive mean take part, and ties are all kept."""
    rel = relative_to_mean(
        comments.where(F.col("subreddit").isNotNull()).select("subreddit", "author", "score"),
        "subreddit",
        "score",
        "rel_score",
    )
    best = group_max_rows(rel, ["subreddit"], "rel_score")
    return best.select("subreddit", "author", "rel_score").distinct()


def best_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author(s) of each community's comment with the highest relative score."""
    return top_relative_authors(_comments(spark, data_dir))


BEST_AUTHORS_SQL = """
WITH m AS (SELECT subreddit, avg(score) AS mean FROM comments WHERE subreddit IS NOT NULL
           GROUP BY subreddit HAVING avg(score) > 0),
r AS (SELECT c.subreddit, c.author, c.score / m.mean AS rel_score FROM comments c JOIN m USING (subreddit)),
x AS (SELECT subreddit, max(rel_score) AS mx FROM r GROUP BY subreddit)
SELECT DISTINCT r.subreddit, r.author, r.rel_score FROM r JOIN x ON r.subreddit = x.subreddit AND r.rel_score = x.mx
"""


def write_best_authors(comments: DataFrame, out: str) -> None:
    """Write (subreddit, author, rel_score) as JSON lines, replacing ``out``."""
    write_jsonl(top_relative_authors(comments), out)


# --- daily activity and the weekend effect ---------------------------------


def daily_counts(comments: DataFrame) -> DataFrame:
    """Distinct comments per (UTC day, community); rows without integer epoch
    seconds are dropped. A count-distinct is planned as two hash aggregates
    (first on the id), so a hot community is still reduced map-side."""
    secs = epoch_seconds("created_utc")
    return (
        comments.select(utc_date(secs).alias("date"), "subreddit", "id")
        .where(F.col("date").isNotNull())
        .groupBy("date", "subreddit")
        .agg(F.count_distinct("id").alias("comment_count"))
    )


def daily_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct comments per community and UTC calendar day."""
    return daily_counts(_comments(spark, data_dir))


DAILY_COMMENT_COUNTS_SQL = """
SELECT CAST(to_timestamp(TRY_CAST(created_utc AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS date,
       subreddit, count(DISTINCT id) AS comment_count
FROM comments WHERE TRY_CAST(created_utc AS BIGINT) IS NOT NULL
GROUP BY ALL
"""


def community_days(comments: DataFrame, community: str = "canada", years=(2012, 2013)) -> DataFrame:
    """Daily counts of one community in the given years, with the weekend flag."""
    d = daily_counts(comments.where(F.col("subreddit") == community))
    return d.where(F.year("date").isin(*years)).select(
        "date", "comment_count", is_weekend("date").alias("weekend")
    )


def canada_weekly_means(spark: SparkSession, data_dir: str, community: str = "canada") -> DataFrame:
    """Mean daily comment count per ISO week of one community, weekdays and weekends apart."""
    days = community_days(_comments(spark, data_dir), community)
    return days.groupBy(
        iso_year("date").alias("iso_year"), iso_week("date").alias("week"), "weekend"
    ).agg(F.count(F.lit(1)).alias("days"), F.avg("comment_count").alias("mean_count"))


CANADA_WEEKLY_MEANS_SQL = """
WITH d AS (
  SELECT CAST(to_timestamp(TRY_CAST(created_utc AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS date,
         count(DISTINCT id) AS n
  FROM comments WHERE subreddit = 'canada' AND TRY_CAST(created_utc AS BIGINT) IS NOT NULL
  GROUP BY 1)
SELECT CAST(isoyear(date) AS INTEGER) AS iso_year, CAST(week(date) AS INTEGER) AS week,
       isodow(date) >= 6 AS weekend, count(*) AS days, avg(n) AS mean_count
FROM d WHERE year(date) IN (2012, 2013) GROUP BY ALL
"""


def weekend_effect(spark: SparkSession, data_dir: str, community: str = "canada") -> DataFrame:
    """Twelve tests of weekday against weekend daily comment counts.

    Raw counts, their square roots and weekly means (per ISO year, week and
    weekend flag) each get D'Agostino-Pearson normality tests per group and a
    Levene test; raw and weekly data get a pooled t test; raw data a
    Mann-Whitney U test (U of the weekday sample). One row per test.
    """
    days = community_days(_comments(spark, data_dir), community).persist(StorageLevel.MEMORY_AND_DISK)
    raw = days.select(F.when(F.col("weekend"), "weekend").otherwise("weekday").alias("g"), F.col("comment_count").cast("double").alias("v"))
    sq = raw.select("g", F.sqrt("v").alias("v"))
    weekly = (
        days.groupBy(iso_year("date").alias("y"), iso_week("date").alias("w"), "weekend")
        .agg(F.avg("comment_count").alias("v"))
        .select(F.when(F.col("weekend"), "weekend").otherwise("weekday").alias("g"), "v")
    )

    def pick(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.lit(name).alias("test"), F.col("statistic").cast("double"), F.col("p_value").cast("double"))

    def normality(data: DataFrame, g: str) -> DataFrame:
        return stats.normality_test(data, "v", ["g"]).where(F.col("g") == g)

    specs = [
        ("t_raw", lambda: stats.t_test(raw, "v", "g", "weekday", "weekend")),
        ("t_weekly", lambda: stats.t_test(weekly, "v", "g", "weekday", "weekend")),
    ]
    for label, data in (("raw", raw), ("sqrt", sq), ("weekly", weekly)):
        for g in ("weekday", "weekend"):
            specs.append((f"normality_{g}_{label}", lambda data=data, g=g: normality(data, g)))
        specs.append((f"levene_{label}", lambda data=data: stats.levene_test(data, "v", "g")))
    specs.append(("mann_whitney_raw", lambda: stats.mann_whitney(raw, "v", "g", "weekday", "weekend")))
    # Some tests compute part of their plan when built (ranks, medians); building
    # them from several driver threads lets those small Spark jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(specs)) as pool:
        built = list(pool.map(lambda spec: spec[1](), specs))
    parts = [pick(df, name) for (name, _), df in zip(specs, built)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A test without any data still has its row.
    tests = spark.createDataFrame([(name,) for name, _ in specs], "test string")
    return tests.join(out, "test", "left")


# --- communities that share commenters --------------------------------------


def author_overlap(comments: DataFrame, deleted: str = "[deleted]") -> DataFrame:
    """Common authors and Jaccard similarity of every pair of communities that share one.

    Comments are first reduced to distinct (author, community) pairs. Authors
    of the same set of communities are then counted together, so the pairs that
    are formed follow the number of different sets, not of authors.
    """
    member = comments.where((F.col("author") != deleted) & F.col("subreddit").isNotNull()).select("author", "subreddit")
    sets = (
        member.distinct().groupBy("author").agg(F.array_sort(F.collect_list("subreddit")).alias("_set"))
        .groupBy("_set").agg(F.count(F.lit(1)).alias("_authors"))
    )
    sets = materialize(sets)
    first = sets.select("_authors", "_set", F.posexplode("_set").alias("_i", "community1"))
    pairs = first.select(
        "_authors", "community1", F.explode(F.slice("_set", F.col("_i") + 2, F.size("_set"))).alias("community2")
    )
    shared = pairs.groupBy("community1", "community2").agg(F.sum("_authors").alias("shared"))
    sizes = sets.select("_authors", F.explode("_set").alias("_c")).groupBy("_c").agg(F.sum("_authors").alias("_n"))
    of_first = sizes.select(F.col("_c").alias("community1"), F.col("_n").alias("authors1"))
    of_second = sizes.select(F.col("_c").alias("community2"), F.col("_n").alias("authors2"))
    union = F.col("authors1") + F.col("authors2") - F.col("shared")
    return shared.join(of_first, "community1").join(of_second, "community2").select(
        "community1", "community2", "authors1", "authors2", "shared", (F.col("shared") / union).alias("jaccard")
    )


def community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which communities share their commenters, and how far."""
    return author_overlap(_comments(spark, data_dir))


COMMUNITY_OVERLAP_SQL = """
WITH m AS (SELECT DISTINCT author, subreddit FROM comments
           WHERE author <> '[deleted]' AND subreddit IS NOT NULL),
n AS (SELECT subreddit, count(*) AS authors FROM m GROUP BY subreddit),
s AS (SELECT a.subreddit AS community1, b.subreddit AS community2, count(*) AS shared
      FROM m a JOIN m b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY ALL)
SELECT community1, community2, n1.authors AS authors1, n2.authors AS authors2, shared,
       shared / (n1.authors + n2.authors - shared) AS jaccard
FROM s JOIN n n1 ON n1.subreddit = community1 JOIN n n2 ON n2.subreddit = community2
"""


# --- ratings mined from text -----------------------------------------------


def mined_ratings(comments: DataFrame, maximum: float = 20.0) -> DataFrame:
    """(id, created_utc, rating) of comments whose first 'n/10' is at most ``maximum``.

    Ratings are extracted before duplicates are removed, so only the few
    rated rows are shuffled for the per-id de-duplication.
    """
    r = comments.select(
        "id", F.col("created_utc").try_cast("bigint").alias("created_utc"), first_rating("body").alias("rating")
    ).where(F.col("rating").isNotNull() & (F.col("rating") <= maximum))
    return r.dropDuplicates(["id"])


def comment_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric ratings such as 13/10 mined from comment bodies, one per comment."""
    return mined_ratings(_comments(spark, data_dir))


COMMENT_RATINGS_SQL = r"""
SELECT DISTINCT id, TRY_CAST(created_utc AS BIGINT) AS created_utc,
       CAST(regexp_extract(body, '([0-9]+(\.[0-9]+)?)/10', 1) AS DOUBLE) AS rating
FROM comments
WHERE regexp_matches(body, '([0-9]+(\.[0-9]+)?)/10')
  AND CAST(regexp_extract(body, '([0-9]+(\.[0-9]+)?)/10', 1) AS DOUBLE) <= 20
"""


def _trend_points(comments: DataFrame) -> DataFrame:
    return mined_ratings(comments).where(F.col("created_utc").isNotNull())


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of mined ratings against time, with its p-value."""
    return stats.linear_trend(_trend_points(_comments(spark, data_dir)), "created_utc", "rating")


RATING_TREND_SQL = r"""
WITH p AS (
  SELECT DISTINCT id, TRY_CAST(created_utc AS BIGINT) AS x,
         CAST(regexp_extract(body, '([0-9]+(\.[0-9]+)?)/10', 1) AS DOUBLE) AS y
  FROM comments WHERE regexp_matches(body, '([0-9]+(\.[0-9]+)?)/10'))
SELECT regr_count(y, x)::BIGINT AS n, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       corr(y, x) AS r,
       sqrt((regr_syy(y, x) - regr_sxy(y, x) ^ 2 / regr_sxx(y, x)) / ((regr_count(y, x) - 2) * regr_sxx(y, x))) AS stderr,
       NULL::DOUBLE AS p_value
FROM p WHERE y <= 20 AND x IS NOT NULL
"""


def rating_residual_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of residuals around the rating trend line."""
    pts = _trend_points(_comments(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    fit = stats.linear_trend(pts, "created_utc", "rating")
    slope = fit.select("slope").scalar()
    intercept = fit.select("intercept").scalar()
    resid = pts.select((F.col("rating") - (intercept + slope * F.col("created_utc"))).alias("residual"))
    return summaries.histogram(resid, "residual", bins)


# --- score profiles ---------------------------------------------------------


def community_score_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample deviation, min, exact quartiles and max of score per community."""
    return summaries.describe(_comments(spark, data_dir), "score", ["subreddit"])


COMMUNITY_SCORE_PROFILE_SQL = """
SELECT subreddit, count(score) AS count, avg(score) AS mean, stddev_samp(score) AS std, min(score) AS min,
       quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS median, quantile_cont(score, 0.75) AS q3,
       max(score) AS max
FROM comments GROUP BY subreddit
"""


def community_score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate score quartiles per community within 1% rank error, exact n."""
    return summaries.approx_quartiles(_comments(spark, data_dir), "score", ["subreddit"], rank_error=0.01)


# --- words that mark a community ---------------------------------------------


def marking_words(comments: DataFrame, top: int = 10, deleted: str = "[deleted]") -> DataFrame:
    """The ``top`` words of each community that are most over-represented against all other communities.

    ``keyness`` is the log-likelihood ratio of the word's two frequencies. Everything
    follows from one count per community and word; communities and words are
    then added up from those counts, so no text is read twice.
    """
    once = comments.where(F.col("body") != deleted).select("id", "subreddit", "body").dropDuplicates(["id"])
    found = once.select("subreddit", F.explode(words("body")).alias("word")).where("word <> ''")
    counts = materialize(found.groupBy("subreddit", "word").agg(F.count(F.lit(1)).alias("a")))
    here = counts.groupBy("subreddit").agg(F.sum("a").alias("c"))
    everywhere = counts.groupBy("word").agg(F.sum("a").alias("_with"))
    total = counts.agg(F.coalesce(F.sum("a"), F.lit(0))).first()[0]
    both = counts.join(everywhere, "word").join(here, "subreddit")
    both = both.withColumn("b", F.col("_with") - F.col("a")).withColumn("d", F.lit(total) - F.col("c"))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    more_here = both.where(wide("a") * wide("d") > wide("b") * wide("c"))
    expected = lambda size: F.col(size) * (F.col("_with") / F.lit(total).cast("double"))
    other = F.when(F.col("b") > 0, F.col("b") * F.ln(F.col("b") / expected("d"))).otherwise(0.0)
    scored = more_here.withColumn("keyness", 2 * (F.col("a") * F.ln(F.col("a") / expected("c")) + other))
    order = Window.partitionBy("subreddit").orderBy(F.desc("keyness"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("subreddit", "rank", "word", F.col("a").alias("occurrences"), "keyness")


def community_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten words that most set each community's comments apart from all others."""
    return marking_words(_comments(spark, data_dir))


COMMUNITY_KEYWORDS_SQL = r"""
WITH o AS (SELECT DISTINCT id, subreddit, body FROM comments WHERE body <> '[deleted]'),
w AS (SELECT subreddit, unnest(regexp_split_to_array(lower(body), '[ \t\n\x0B\f\r!"#$%&''()*+,\-./:;<=>?@\[\\\]^_`{|}~]+')) AS word FROM o),
n AS (SELECT subreddit, word, count(*) AS a FROM w WHERE word <> '' GROUP BY ALL),
t AS (SELECT *, sum(a) OVER (PARTITION BY word) - a AS b, sum(a) OVER (PARTITION BY subreddit) AS c, sum(a) OVER () AS total FROM n),
k AS (SELECT *, 2 * (a * ln(a / (c * (a + b) / total))
             + CASE WHEN b > 0 THEN b * ln(b / ((total - c) * (a + b) / total)) ELSE 0 END) AS keyness
      FROM t WHERE a * (total - c) > b * c),
r AS (SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY round(keyness, 9) DESC, word) AS rank FROM k)
SELECT subreddit, rank, word, a AS occurrences, keyness FROM r WHERE rank <= 10
"""


# --- who is replied to --------------------------------------------------------


def reply_links(comments: DataFrame, deleted: str = "[deleted]") -> DataFrame:
    """``source`` answered ``target`` ``weight`` times; answers to oneself and from or to deleted accounts are left out."""
    once = comments.select("id", "author", "parent_id").dropDuplicates(["id"]).where(F.col("author") != deleted)
    asked = once.select(F.concat(F.lit("t1_"), F.col("id")).alias("parent_id"), F.col("author").alias("target"))
    replies = once.where(F.col("parent_id").startswith("t1_")).join(asked, "parent_id").where("author <> target")
    return replies.groupBy(F.col("author").alias("source"), "target").agg(F.count(F.lit(1)).alias("weight"))


def author_reply_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies sent and received by every author, and a rank by replies from authors who are replied to."""
    links = materialize(reply_links(_comments(spark, data_dir)))
    ends = F.array(
        F.struct(F.col("source").alias("author"), F.col("weight").alias("sent"), F.lit(0).cast("long").alias("received")),
        F.struct(F.col("target").alias("author"), F.lit(0).cast("long").alias("sent"), F.col("weight").alias("received")),
    )
    counts = links.select(F.inline(ends)).groupBy("author").agg(F.sum("sent").alias("replies_sent"), F.sum("received").alias("replies_received"))
    ranks = link_rank(links).select(F.col("node").alias("author"), F.col("rank").alias("reply_rank"))
    return counts.join(ranks, "author")
