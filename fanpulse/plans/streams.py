"""Streaming jobs run over the message table replayed as a stream.

Each function reads the message files as a stream, runs the job until the
available input is consumed, and returns the job's result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.plans import posts, text
from fanpulse.plans.sentiment import saved_model
from fanpulse.sources import tables as tb
from fanpulse.streaming import jobs
from fanpulse.streaming.sources import file_messages


def _messages(spark: SparkSession, base: str) -> DataFrame:
    return file_messages(spark, tb.table_path(base, "tweet_messages"))


def live_topic_counts(spark: SparkSession, base: str) -> DataFrame:
    run = jobs.StreamRun(spark, "live_topic_counts")
    return jobs.live_topic_counts(spark, _messages(spark, base), tb.team_tags(spark, base), run)


def posts_per_window(spark: SparkSession, base: str,
                     seconds: int = jobs.WINDOW_SECONDS) -> DataFrame:
    run = jobs.StreamRun(spark, "posts_per_window")
    return jobs.posts_per_window(spark, _messages(spark, base), run, seconds)


def author_counts_per_window(spark: SparkSession, base: str,
                             seconds: int = jobs.WINDOW_SECONDS) -> DataFrame:
    run = jobs.StreamRun(spark, "author_counts_per_window")
    return jobs.author_counts_per_window(spark, _messages(spark, base), run, seconds)


def top_authors_per_window(spark: SparkSession, base: str, seconds: int = jobs.WINDOW_SECONDS,
                           k: int = 5) -> DataFrame:
    return jobs.top_authors(author_counts_per_window(spark, base, seconds), k)


def watched_authors_per_window(spark: SparkSession, base: str,
                               seconds: int = jobs.WINDOW_SECONDS, threshold: int = 1,
                               prefix: str = "rm") -> DataFrame:
    return jobs.watched_authors(author_counts_per_window(spark, base, seconds), threshold, prefix)


def word_frequency_per_window(spark: SparkSession, base: str,
                              seconds: int = jobs.WINDOW_SECONDS) -> DataFrame:
    run = jobs.StreamRun(spark, "word_frequency_per_window")
    return jobs.word_frequency_per_window(spark, _messages(spark, base), run, seconds)


def trending_nouns_per_window(spark: SparkSession, base: str,
                              seconds: int = jobs.TREND_WINDOW_SECONDS) -> DataFrame:
    run = jobs.StreamRun(spark, "trending_nouns_per_window")
    return jobs.trending_nouns_per_window(spark, _messages(spark, base),
                                          tb.lexicon(spark, base), run, seconds)


def score_stream(spark: SparkSession, base: str) -> DataFrame:
    model = saved_model(spark, base)
    run = jobs.StreamRun(spark, "score_stream")
    return jobs.score_stream(spark, _messages(spark, base), tb.team_tags(spark, base), model, run)


def reset_and_reload(spark: SparkSession, base: str, since: str | None = None,
                     run: jobs.StreamRun | None = None) -> DataFrame:
    """Empty the serving table, refill it from past messages, and let live scoring carry on.

    Messages that arrived before `since` (a UTC time; by default the middle of the
    topic's time) come in one batch, the others as a stream; the result,
    one row per post with its latest message, is the same for any such time.
    """
    past = tb.tweet_messages(spark, base)
    if since is None:
        since = past.selectExpr("timestamp_micros((min(unix_micros(arrival_ts)) + max(unix_micros(arrival_ts))) div 2)"
                                " AS middle").select(F.coalesce(F.col("middle").cast("string"), F.lit("1970-01-01"))).first()[0]
    table = jobs.live_scoring_job(
        spark, _messages(spark, base), tb.team_tags(spark, base), saved_model(spark, base),
        run or jobs.StreamRun(spark, "reset_and_reload"), reset=True, past=past, since=since, available_now=True)
    return jobs.newest_posts(table)


def live_scoring_job(spark: SparkSession, base: str) -> DataFrame:
    model = saved_model(spark, base)
    run = jobs.StreamRun(spark, "live_scoring_job")
    return jobs.live_scoring_job(spark, _messages(spark, base), tb.team_tags(spark, base), model,
                                 run, available_now=True)


def capture_topic_to_files(spark: SparkSession, base: str) -> DataFrame:
    run = jobs.StreamRun(spark, "capture_topic")
    return jobs.capture_topic(spark, _messages(spark, base), run)


# ------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views) stating what each stream job
# returns once the whole topic has been read.  Windows are 60-second tumbling
# windows aligned to the epoch, on the post's creation time.

def _windowed_posts_sql(seconds: int) -> str:
    return f"""
SELECT *, to_timestamp(floor(epoch(created_ts) / {seconds}) * {seconds}) AS window_start
FROM ({posts.DECODE_MESSAGES_SQL}) WHERE created_ts IS NOT NULL
"""


POSTS_PER_WINDOW_SQL = f"""
SELECT window_start, window_start + INTERVAL 60 SECOND AS window_end, count(*) AS posts
FROM ({_windowed_posts_sql(60)}) GROUP BY window_start
"""

AUTHOR_COUNTS_PER_WINDOW_SQL = f"""
SELECT window_start, screen_name, count(*) AS posts
FROM ({_windowed_posts_sql(60)}) GROUP BY window_start, screen_name
"""

TOP_AUTHORS_PER_WINDOW_SQL = f"""
SELECT window_start, rank, screen_name, posts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start
                                    ORDER BY posts DESC, screen_name ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({AUTHOR_COUNTS_PER_WINDOW_SQL}))
WHERE rank <= 5
"""

WATCHED_AUTHORS_PER_WINDOW_SQL = f"""
SELECT window_start, screen_name, posts FROM ({AUTHOR_COUNTS_PER_WINDOW_SQL})
WHERE posts > 1 OR starts_with(lower(screen_name), 'rm')
"""

WORD_FREQUENCY_PER_WINDOW_SQL = f"""
SELECT window_start, word, count(*) AS count
FROM (SELECT window_start, unnest(string_split(text, ' ')) AS word
      FROM ({_windowed_posts_sql(60)}))
GROUP BY window_start, word
"""

LIVE_TOPIC_COUNTS_SQL = f"""
SELECT t.teams AS topic, count(*) AS counts
FROM ({posts.TAG_TEAMS_SQL}) t JOIN ({posts.FILTER_ADS_SQL}) f USING (msg_offset)
GROUP BY t.teams
"""

TRENDING_NOUNS_PER_WINDOW_SQL = f"""
WITH nn AS (SELECT list(word) AS words FROM lexicon WHERE pos_tag = 'NN'),
p AS (SELECT * FROM ({_windowed_posts_sql(20)}) WHERE NOT contains(text, 'https')),
m AS (SELECT window_start,
             unnest(list_filter(regexp_extract_all({text._STRIP_SQL.replace('SentimentText', 'text')},
                                                   '[\\p{{L}}\\p{{N}}_]+'),
                                lambda w: list_contains(nn.words, w))) AS word
      FROM p, nn)
SELECT window_start, word, count(*) AS mentions,
       CAST(row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, word ASC)
            AS INTEGER) AS rank
FROM m GROUP BY window_start, word
"""
