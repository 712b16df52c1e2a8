"""Reporting jobs over the serving table (scored_tweets)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse import session as ss
from fanpulse.operators import reports as rp
from fanpulse.sinks import versions
from fanpulse.sinks.html_report import write_daily_pages
from fanpulse.sources import tables as tb


def sentiment_summary(spark: SparkSession, base: str) -> DataFrame:
    return rp.sentiment_summary(tb.scored_tweets(spark, base))


def latest_by_sentiment(spark: SparkSession, base: str, sentiment: float = 1.0,
                        k: int = rp.LATEST_K) -> DataFrame:
    return rp.latest_by_sentiment(tb.scored_tweets(spark, base), sentiment, k)


def latest_for_team(spark: SparkSession, base: str, team: str = "River Otters",
                    k: int = rp.LATEST_K) -> DataFrame:
    return rp.latest_for_team(tb.scored_tweets(spark, base), team, k)


def latest_for_team_min_followers(spark: SparkSession, base: str, team: str = "River Otters",
                                  min_followers: int = 0, k: int = rp.LATEST_K) -> DataFrame:
    return rp.latest_for_team_min_followers(tb.scored_tweets(spark, base), team,
                                            min_followers, k)


def topic_counts(spark: SparkSession, base: str) -> DataFrame:
    return rp.topic_counts(tb.scored_tweets(spark, base))


def topic_counts_membership(spark: SparkSession, base: str) -> DataFrame:
    return rp.topic_counts_membership(tb.scored_tweets(spark, base), tb.team_tags(spark, base))


def modal_topics(spark: SparkSession, base: str) -> DataFrame:
    return rp.modal_topics(topic_counts(spark, base))


def topics_by_count(spark: SparkSession, base: str) -> DataFrame:
    return rp.topics_by_count(topic_counts(spark, base))


def topic_sentiment(spark: SparkSession, base: str) -> DataFrame:
    return rp.topic_sentiment(tb.scored_tweets(spark, base))


def topic_sentiment_membership(spark: SparkSession, base: str) -> DataFrame:
    return rp.topic_sentiment_membership(tb.scored_tweets(spark, base), tb.team_tags(spark, base))


def sentiment_by_team_day(spark: SparkSession, base: str) -> DataFrame:
    return rp.sentiment_by_team_day(tb.scored_tweets(spark, base), tb.team_tags(spark, base))


def publish_compacted(spark: SparkSession, base: str, root: str | None = None, fmt: str | None = None) -> DataFrame:
    """Publish one row per post as the table's next version, and give that version.

    The versioned table is `root`, else the one that `spark.fanpulse.servingTable`
    names and reports read, else a new one.  Readers keep the version before until
    this one is complete; rows that are appended meanwhile stay.
    """
    served = spark.conf.get("spark.fanpulse.servingTable", None)
    root = root or served or ss.run_dir(spark, "serving_table")
    replaces = versions.current_version(spark, root) if root == served else None
    stored = versions.read(spark, root, replaces) if replaces else tb.scored_tweets(spark, base)
    return versions.read(spark, root, versions.publish(rp.dedupe_serving_table(stored), root, fmt, replaces))


def dedupe_serving_table(spark: SparkSession, base: str) -> DataFrame:
    """The compacted serving table, published as its next version."""
    return publish_compacted(spark, base)


def refresh_serving_reports(spark: SparkSession, base: str, root: str | None = None, fmt: str | None = None) -> DataFrame:
    """Compact the serving table, publish it, and report each topic from the published version beside its stored rows."""
    stored = tb.scored_tweets(spark, base).groupBy("teams").agg(F.count("*").alias("stored_rows"))
    # One row per topic, kept before the table changes under the setting's name.
    ss.ensure_checkpoint_dir(spark)
    stored = stored.checkpoint(eager=True)
    published = publish_compacted(spark, base, root, fmt)
    counts = published.groupBy("teams").agg(
        F.count("*").alias("posts"), *[F.count_if(F.col("prediction") == v).alias(c) for c, v in (("positive", 1.0), ("negative", 0.0))])
    return (stored.join(counts.withColumnRenamed("teams", "topic"), F.col("teams").eqNullSafe(F.col("topic")), "left")
            .select(F.col("teams").alias("topic"), "stored_rows",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("posts", "positive", "negative")]))


def fan_profiles(spark: SparkSession, base: str) -> DataFrame:
    return rp.fan_profiles(tb.scored_tweets(spark, base), tb.team_tags(spark, base))


def daily_fan_report(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The fans' daily report, also written to `path` as one HTML page per day."""
    ss.ensure_checkpoint_dir(spark)
    # A row per day and team.
    report = rp.daily_fan_report(tb.scored_tweets(spark, base), tb.team_tags(spark, base)).checkpoint(eager=True)
    write_daily_pages(report, path or ss.run_dir(spark, "fan_report"), "Fan report")
    return report


def running_stored_total(spark: SparkSession, base: str) -> DataFrame:
    return rp.running_stored_total(tb.scored_tweets(spark, base))


# ------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views) stating what each report returns.

# Post creation text to a UTC timestamp, as the reports order by it.
_CREATED_TS_SQL = "try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y')"

SENTIMENT_SUMMARY_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE prediction = 1.0) AS positive,
       count(*) FILTER (WHERE prediction = 0.0) AS negative
FROM scored_tweets
"""

TOPIC_COUNTS_SQL = "SELECT teams AS topic, count(*) AS counts FROM scored_tweets GROUP BY teams"

MODAL_TOPICS_SQL = f"""
WITH c AS ({TOPIC_COUNTS_SQL})
SELECT topic, counts FROM c WHERE counts = (SELECT max(counts) FROM c)
"""

TOPICS_BY_COUNT_SQL = f"""
WITH c AS ({TOPIC_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY counts, topic) AS INTEGER) AS rank, topic, counts FROM c
"""

TOPIC_SENTIMENT_SQL = """
SELECT teams AS topic, count(*) AS posts, count(*) FILTER (WHERE prediction = 1.0) AS positive,
       count(*) FILTER (WHERE prediction = 0.0) AS negative,
       count(*) FILTER (WHERE prediction = 1.0) / count(*) AS positive_share
FROM scored_tweets GROUP BY teams
"""

TOPIC_COUNTS_MEMBERSHIP_SQL = """
WITH s AS (SELECT row_number() OVER () AS rid, text FROM scored_tweets),
hits AS (SELECT DISTINCT s.rid, t.topic FROM s JOIN team_tags t ON contains(s.text, t.tag)),
topics AS (
  SELECT topic FROM hits
  UNION ALL
  SELECT 'Some Team' FROM s WHERE rid NOT IN (SELECT rid FROM hits)
)
SELECT topic, count(*) AS counts FROM topics GROUP BY topic
"""

TOPIC_SENTIMENT_MEMBERSHIP_SQL = """
WITH s AS (SELECT row_number() OVER () AS rid, text, prediction FROM scored_tweets),
hits AS (SELECT DISTINCT s.rid, t.topic FROM s JOIN team_tags t ON contains(s.text, t.tag)),
topics AS (
  SELECT h.topic, s.prediction FROM hits h JOIN s USING (rid)
  UNION ALL
  SELECT 'Some Team', prediction FROM s WHERE rid NOT IN (SELECT rid FROM hits)
)
SELECT topic, count(*) AS posts, count(*) FILTER (WHERE prediction = 1.0) AS positive,
       count(*) FILTER (WHERE prediction = 0.0) AS negative,
       count(*) FILTER (WHERE prediction = 1.0) / count(*) AS positive_share
FROM topics GROUP BY topic
"""

DEDUPE_SERVING_TABLE_SQL = """
SELECT DISTINCT ON (id) id, screen_name, text, followers, created_at, teams, prediction, batch_time
FROM scored_tweets ORDER BY id, batch_time DESC
"""

RUNNING_STORED_TOTAL_SQL = """
WITH b AS (SELECT batch_time, count(*) AS rows_in_batch FROM scored_tweets GROUP BY batch_time)
SELECT batch_time, rows_in_batch,
       CAST(sum(rows_in_batch) OVER (ORDER BY batch_time) AS BIGINT) AS running_total
FROM b
"""


def _latest_sql(predicate: str, k: int = rp.LATEST_K) -> str:
    return f"""
WITH m AS (SELECT *, {_CREATED_TS_SQL} AS created_ts FROM scored_tweets WHERE {predicate})
SELECT CAST(row_number() OVER (ORDER BY created_ts DESC NULLS LAST, id DESC, batch_time DESC)
            AS INTEGER) AS rank,
       id, screen_name, text, followers, created_at, teams,
       (SELECT count(*) FROM m) AS match_count
FROM m ORDER BY created_ts DESC NULLS LAST, id DESC, batch_time DESC LIMIT {k}
"""


LATEST_POSITIVE_SQL = _latest_sql("prediction = 1.0")
LATEST_FOR_TEAM_SQL = _latest_sql("teams = 'River Otters'")
LATEST_FOR_TEAM_MIN_FOLLOWERS_SQL = _latest_sql("teams = 'River Otters' AND followers >= 0")

SENTIMENT_BY_TEAM_DAY_SQL = f"""
WITH latest AS (
  SELECT DISTINCT ON (id) id, text, created_at, prediction FROM scored_tweets
  ORDER BY id, batch_time DESC),
dated AS (SELECT *, CAST(timezone('UTC', {_CREATED_TS_SQL}) AS DATE) AS day FROM latest
          WHERE {_CREATED_TS_SQL} IS NOT NULL),
hits AS (SELECT DISTINCT d.id, t.topic FROM dated d JOIN team_tags t ON contains(d.text, t.tag)),
exploded AS (
  SELECT d.day, h.topic, d.prediction FROM dated d JOIN hits h ON d.id = h.id
  UNION ALL
  SELECT day, 'Some Team', prediction FROM dated WHERE id NOT IN (SELECT id FROM hits))
SELECT day, topic, count(*) AS posts, count(*) FILTER (WHERE prediction = 1.0) AS positive,
       count(*) FILTER (WHERE prediction = 0.0) AS negative,
       count(*) FILTER (WHERE prediction = 1.0) / count(*) AS positive_share
FROM exploded GROUP BY day, topic
"""

REFRESH_SERVING_REPORTS_SQL = f"""
SELECT teams AS topic, stored_rows, coalesce(posts, 0) AS posts, coalesce(positive, 0) AS positive,
       coalesce(negative, 0) AS negative
FROM (SELECT teams, count(*) AS stored_rows FROM scored_tweets GROUP BY teams)
LEFT JOIN (SELECT teams AS topic, count(*) AS posts, count(*) FILTER (WHERE prediction = 1.0) AS positive,
                  count(*) FILTER (WHERE prediction = 0.0) AS negative
           FROM ({DEDUPE_SERVING_TABLE_SQL}) GROUP BY teams) ON teams IS NOT DISTINCT FROM topic
"""

_LATEST_POSTS_SQL = f"""
latest AS MATERIALIZED (SELECT *, timezone('UTC', {_CREATED_TS_SQL}) AS ts FROM ({DEDUPE_SERVING_TABLE_SQL})),
hits AS MATERIALIZED (SELECT DISTINCT l.id, t.topic FROM latest l JOIN team_tags t ON contains(l.text, t.tag))
"""

FAN_PROFILES_SQL = f"""
WITH {_LATEST_POSTS_SQL},
teams AS (SELECT DISTINCT ON (screen_name) screen_name, topic FROM (
            SELECT screen_name, topic, count(*) AS n FROM latest JOIN hits USING (id) GROUP BY ALL)
          ORDER BY screen_name, n DESC, topic)
SELECT l.screen_name, count(*) AS posts, count(*) FILTER (WHERE prediction = 1.0) / count(*) AS positive_share,
       min({_CREATED_TS_SQL}) AS first_post, max({_CREATED_TS_SQL}) AS last_post,
       first(followers ORDER BY ts DESC NULLS LAST, id DESC) FILTER (WHERE followers IS NOT NULL) AS followers,
       any_value(topic) AS favourite_team
FROM latest l LEFT JOIN teams t ON l.screen_name IS NOT DISTINCT FROM t.screen_name GROUP BY l.screen_name
"""

DAILY_FAN_REPORT_SQL = f"""
WITH {_LATEST_POSTS_SQL},
named AS (SELECT CAST(ts AS DATE) AS day, coalesce(topic, 'Some Team') AS topic, l.*
          FROM latest l LEFT JOIN hits h ON l.id = h.id WHERE ts IS NOT NULL),
daily AS (SELECT day, topic, count(*) AS posts, count(*) FILTER (WHERE prediction = 1.0) / count(*) AS share FROM named GROUP BY ALL),
top AS (SELECT DISTINCT ON (day, topic) * FROM named ORDER BY day, topic, followers DESC NULLS LAST, id DESC)
SELECT d.day, d.topic, d.posts, d.share AS positive_share, d.posts - coalesce(e.posts, 0) AS posts_change,
       d.share - e.share AS share_change, t.id AS top_id, t.screen_name AS top_screen_name, t.text AS top_text
FROM daily d JOIN top t USING (day, topic) LEFT JOIN daily e ON e.topic = d.topic AND e.day = d.day - 1
"""
