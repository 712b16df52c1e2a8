"""Jobs over the message topic: decoding, filtering, tagging, tracking.

Each job takes the session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fanpulse.functions import text as tx
from fanpulse.operators import ingest as ig
from fanpulse.operators import posts as po
from fanpulse.sources import tables as tb

# Newest posts kept per tracked topic in a recent search.
RECENT_SEARCH_N = 1000


def decode_messages(spark: SparkSession, base: str) -> DataFrame:
    return po.decode_messages(tb.tweet_messages(spark, base))


def filter_ads(spark: SparkSession, base: str) -> DataFrame:
    return po.filter_ads(decode_messages(spark, base)).select("msg_offset", "id", "text")


def tag_teams(spark: SparkSession, base: str) -> DataFrame:
    tagged = po.tag_teams(decode_messages(spark, base), tb.team_tags(spark, base))
    return tagged.select("msg_offset", "id", "teams", "team_list")


def track_filter(spark: SparkSession, base: str, languages: list[str] | None = None) -> DataFrame:
    kept = po.track_filter(decode_messages(spark, base), tb.tracked_terms(spark, base), languages)
    return kept.select("msg_offset", "id", "matched_topics")


def tracking_list(spark: SparkSession, base: str) -> DataFrame:
    return po.tracking_list(tb.tracked_terms(spark, base))


def recent_search_per_topic(spark: SparkSession, base: str, n: int = RECENT_SEARCH_N,
                            languages: list[str] | None = None) -> DataFrame:
    """Newest n English posts per tracked topic, re-sent copies counted once.

    Copies of one post share id and creation time, so a dense rank puts them on
    one rank; the rank filter plans as a window group limit that keeps at most
    n candidates per topic on each task before the shuffle, which bounds the
    shuffle even when one topic holds most posts.
    """
    kept = po.track_filter(decode_messages(spark, base), tb.tracked_terms(spark, base),
                           languages)
    per_topic = kept.select(F.explode("matched_topics").alias("topic"), "id", "screen_name",
                            "text", "created_ts")
    order = [F.col("created_ts").desc_nulls_last(), F.col("id").desc()]
    ranked = (per_topic
              .withColumn("_r", F.dense_rank().over(Window.partitionBy("topic").orderBy(*order)))
              .where(F.col("_r") <= n)
              .dropDuplicates(["topic", "id"]))
    return (ranked
            .withColumn("rank", F.row_number().over(
                Window.partitionBy("topic").orderBy(*order)).cast("int"))
            .select("topic", "rank", "id", "screen_name", "text", "created_ts"))


def json_lines_scan(spark: SparkSession, base: str) -> DataFrame:
    """Decoded post payloads read back as JSON lines with an inferred schema.

    The payloads are written once as a JSON-lines text folder under the shared
    folder, then read with schema inference, as a JSON-lines dump of posts
    would be read.
    """
    from fanpulse import session as ss
    decoded = po.with_decoded(tb.tweet_messages(spark, base)).where(F.col("is_post"))
    out = ss.run_dir(spark, "json_lines_scan")
    decoded.select("payload").write.mode("overwrite").text(out)
    return spark.read.json(out)


def ingest_quality_report(spark: SparkSession, base: str, limit: str = "1 hour") -> DataFrame:
    """Per arrival day: messages, posts, other objects, unreadable ones, and posts with links, sent again or late."""
    return ig.daily_quality(ig.message_kinds(tb.tweet_messages(spark, base), limit))


# ------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views) stating what each job returns.

_UNWRAP_SQL = """CASE WHEN regexp_matches({v}, '^[ \\t\\n\\r]*"') AND regexp_matches({v}, '"[ \\t\\n\\r]*$')
               AND json_valid({v}) THEN json_extract_string({v}, '$') ELSE {v} END"""

DECODE_MESSAGES_SQL = f"""
WITH l0 AS (SELECT msg_offset, arrival_ts, value AS v0 FROM tweet_messages),
l1 AS (SELECT *, {_UNWRAP_SQL.format(v='v0')} AS v1 FROM l0),
l2 AS (SELECT *, {_UNWRAP_SQL.format(v='v1')} AS v2 FROM l1),
l3 AS (SELECT *, {_UNWRAP_SQL.format(v='v2')} AS v3 FROM l2),
j AS (SELECT msg_offset, arrival_ts, CASE WHEN json_valid(v3) THEN CAST(v3 AS JSON) END AS p FROM l3)
SELECT msg_offset, arrival_ts,
       CAST(json_extract(p, '$.id') AS BIGINT) AS id,
       json_extract_string(p, '$.user.screen_name') AS screen_name,
       TRY_CAST(json_extract(p, '$.user.followers_count') AS BIGINT) AS followers,
       json_extract_string(p, '$.text') AS text,
       json_extract_string(p, '$.created_at') AS created_at,
       CASE WHEN contains(json_extract_string(p, '$.created_at'), ' +0000 ')
            THEN timezone('UTC', try_strptime(json_extract_string(p, '$.created_at'),
                                              '%a %b %d %H:%M:%S %z %Y')) END AS created_ts,
       json_extract_string(p, '$.lang') AS lang
FROM j
WHERE json_type(p) = 'OBJECT' AND json_type(p, '$.id') IN ('UBIGINT', 'BIGINT')
  AND json_type(p, '$.text') = 'VARCHAR'
"""

FILTER_ADS_SQL = f"""
SELECT msg_offset, id, text FROM ({DECODE_MESSAGES_SQL}) WHERE NOT contains(text, 'https')
"""

TAG_TEAMS_SQL = f"""
WITH p AS ({DECODE_MESSAGES_SQL}),
hits AS (SELECT p.msg_offset, list_sort(list_distinct(list(t.topic))) AS team_list
         FROM p JOIN team_tags t ON contains(p.text, t.tag) GROUP BY p.msg_offset)
SELECT p.msg_offset, p.id,
       coalesce(array_to_string(h.team_list, ' '), 'Some Team') AS teams,
       coalesce(h.team_list, []) AS team_list
FROM p LEFT JOIN hits h ON p.msg_offset = h.msg_offset
"""

TRACKING_LIST_SQL = """
SELECT DISTINCT topic, unnest(terms) AS term FROM tracked_terms
"""

# Posts in English with the sorted distinct topics of every tracked term whose
# words are all whole lower-cased tokens of the text.
TRACK_FILTER_SQL = f"""
WITH p AS ({DECODE_MESSAGES_SQL}),
terms AS (SELECT DISTINCT topic, list_filter(string_split(lower(term), ' '), lambda w: w <> '') AS words
          FROM (SELECT topic, unnest(terms) AS term FROM tracked_terms) WHERE term IS NOT NULL),
tk AS (SELECT msg_offset, id,
              list_transform(regexp_extract_all(text, '[@#]?[\\p{{L}}\\p{{N}}_]+'), lambda w: lower(w)) AS tokens
       FROM p WHERE lang = 'en')
SELECT tk.msg_offset, tk.id, list_sort(list_distinct(list(terms.topic))) AS matched_topics
FROM tk JOIN terms ON len(terms.words) > 0 AND list_has_all(tk.tokens, terms.words)
GROUP BY tk.msg_offset, tk.id
"""

RECENT_SEARCH_PER_TOPIC_SQL = f"""
WITH p AS ({DECODE_MESSAGES_SQL}),
m AS (SELECT DISTINCT ON (topic, p.id) unnest(t.matched_topics) AS topic, p.id, p.screen_name,
             p.text, p.created_ts
      FROM ({TRACK_FILTER_SQL}) t JOIN p USING (msg_offset))
SELECT topic, rank, id, screen_name, text, created_ts FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY topic
                                    ORDER BY created_ts DESC NULLS LAST, id DESC) AS INTEGER) AS rank
  FROM m)
WHERE rank <= 1000
"""
