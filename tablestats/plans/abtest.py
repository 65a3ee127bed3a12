"""A/B test of a search box: users with an odd uid saw the new design.

Both questions (did more users search? did they search more?) are answered
for everyone and for instructors in one pass: each user row is tagged with
the populations it belongs to, and the tests are grouped by population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import stats
from ..sources.files import write_csv
from ..tables import load


def with_arm(users: DataFrame) -> DataFrame:
    """Arm 'new' for an odd uid (non-negative remainder), else 'old'."""
    return users.withColumn("arm", F.when(F.pmod(F.col("uid"), F.lit(2)) == 1, "new").otherwise("old"))


def ab_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """χ² (Yates) on arm × searched-at-all and Mann-Whitney U on search counts
    (U of the new arm), for 'all' users and for 'instructors'."""
    users = with_arm(load(spark, data_dir, "ab_users"))
    pops = F.when(F.col("is_instructor"), F.array(F.lit("all"), F.lit("instructors"))).otherwise(F.array(F.lit("all")))
    tagged = users.select(
        F.explode(pops).alias("population"),
        (F.col("arm") == "new").alias("is_new"),
        (F.col("search_count") > 0).alias("searched"),
        F.col("search_count").cast("double").alias("search_count"),
        "arm",
    )
    chi = stats.chi_square_2x2(tagged, "is_new", "searched", ["population"]).select(
        "population", F.col("statistic").alias("chi2"), F.col("p_value").alias("chi2_p")
    )
    mw = stats.mann_whitney(tagged, "search_count", "arm", "new", "old", ["population"]).select(
        "population", F.col("statistic").alias("u"), F.col("p_value").alias("u_p")
    )
    # Both populations have a row, with nulls where one has no users.
    populations = spark.createDataFrame([("all",), ("instructors",)], "population string")
    return populations.join(chi, "population", "left").join(mw, "population", "left").select(
        "population", "chi2", "chi2_p", "u", "u_p"
    )


def ab_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per (arm, searched at all): exactly four rows, 0 for an empty cell."""
    users = with_arm(load(spark, data_dir, "ab_users")).where(F.col("search_count").isNotNull())
    searched = F.col("search_count") > 0
    new = F.col("arm") == "new"
    cells = users.agg(
        F.count(F.when(new & searched, 1)).alias("a"),
        F.count(F.when(new & ~searched, 1)).alias("b"),
        F.count(F.when(~new & searched, 1)).alias("c"),
        F.count(F.when(~new & ~searched, 1)).alias("d"),
    )
    return cells.select(
        F.explode(
            F.array(
                F.struct(F.lit("new").alias("arm"), F.lit(True).alias("searched"), F.col("a").alias("users")),
                F.struct(F.lit("new").alias("arm"), F.lit(False).alias("searched"), F.col("b").alias("users")),
                F.struct(F.lit("old").alias("arm"), F.lit(True).alias("searched"), F.col("c").alias("users")),
                F.struct(F.lit("old").alias("arm"), F.lit(False).alias("searched"), F.col("d").alias("users")),
            )
        ).alias("cell")
    ).select("cell.arm", "cell.searched", "cell.users")


AB_CONTINGENCY_SQL = """
WITH g AS (SELECT a.arm, s.searched FROM (VALUES ('new'), ('old')) a(arm), (VALUES (true), (false)) s(searched)),
u AS (SELECT CASE WHEN uid % 2 <> 0 THEN 'new' ELSE 'old' END AS arm, search_count > 0 AS searched
      FROM ab_users WHERE search_count IS NOT NULL)
SELECT g.arm, g.searched, count(u.arm) AS users
FROM g LEFT JOIN u ON g.arm = u.arm AND g.searched = u.searched GROUP BY ALL
"""


def bucket_summary(users: DataFrame, buckets: int = 10) -> DataFrame:
    """Summed searches, mean logins and row count per non-negative uid remainder."""
    return (
        users.groupBy(F.pmod(F.col("uid"), F.lit(buckets)).alias("bucket"))
        .agg(
            F.sum("search_count").alias("sum_search_count"),
            F.avg("login_count").alias("mean_login_count"),
            F.count(F.lit(1)).alias("users"),
        )
        .orderBy("bucket")
    )


def uid_bucket_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten modulo buckets of users, ordered by bucket."""
    return bucket_summary(load(spark, data_dir, "ab_users"))


UID_BUCKET_SUMMARY_SQL = """
SELECT CAST(((uid % 10) + 10) % 10 AS BIGINT) AS bucket, CAST(sum(search_count) AS BIGINT) AS sum_search_count,
       avg(login_count) AS mean_login_count, count(*) AS users
FROM ab_users GROUP BY 1
"""


def write_uid_bucket_summary(users: DataFrame, out: str) -> None:
    """Write the ordered buckets as CSV in a single file, replacing ``out``."""
    write_csv(bucket_summary(users), out, files=1)
