"""Operators on the message stream and on decoded posts.

Each takes and returns DataFrames and works unchanged on a batch table or a
streaming DataFrame.  None of them shuffles, unless a dictionary of tags or
terms is too large to be compiled into the plan: it is then joined, which a
streaming DataFrame can't do outside `foreachBatch`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fanpulse.functions import dictionaries as dic
from fanpulse.functions import messages as msg
from fanpulse.functions import text as tx

POST_COLUMNS = ["msg_offset", "arrival_ts", "id", "screen_name", "followers", "text",
                "created_at", "created_ts", "lang"]


def with_decoded(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Add `payload` (unwrapped JSON text), `post` (parsed struct), `is_post` and `is_object`."""
    return (messages
            .withColumn("payload", msg.unwrap_payload(F.col(value_col)))
            .withColumn("_object", msg.parse_object("payload"))
            .withColumn("post", msg.post_fields(F.col("_object")))
            .withColumn("is_post", msg.is_post(F.col("_object")))
            .withColumn("is_object", F.col("_object").isNotNull()).drop("_object"))


def decode_posts(df: DataFrame, value_col: str = "value",
                 keep: list[str] | None = None) -> DataFrame:
    """Posts from a column of wire text (one to three JSON encodings).

    One row per input row that decodes to a post, with the `keep` columns in
    front.  The keep-or-drop decision is made inside an `inline` generator
    rather than a filter, so the optimizer cannot copy the decoding expressions
    into a pushed-down predicate and evaluate them twice.
    """
    return flatten_decoded(with_decoded(df, value_col), keep)


def flatten_decoded(decoded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Post rows from the output of `with_decoded`; rows that are not posts are dropped."""
    keep = keep or []
    row = F.struct(
        *[F.col(c) for c in keep],
        F.col("post.id").alias("id"),
        F.col("post.user.screen_name").alias("screen_name"),
        F.col("post.user.followers_count").alias("followers"),
        F.col("post.text").alias("text"),
        F.col("post.created_at").alias("created_at"),
        tx.parse_created_at(F.col("post.created_at")).alias("created_ts"),
        F.col("post.lang").alias("lang"),
    )
    return decoded.select(F.inline(F.filter(F.array(row), lambda _: F.col("is_post"))))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Typed posts from raw topic messages; non-posts give no row.

    One row per message that is a post; re-sent messages stay separate rows.
    """
    return decode_posts(messages, "value", ["msg_offset", "arrival_ts"])


def filter_ads(posts: DataFrame, marker: str = "https") -> DataFrame:
    """Drop posts whose text contains `marker` (case-sensitive); null text is dropped."""
    return posts.where(~F.col("text").contains(marker))


# Leading characters of a tag on which a large tag dictionary is joined.
TAG_START = 3


def _teams_by_join(texts: DataFrame, tags: DataFrame) -> DataFrame:
    """`team_list` of each `_text` naming a team; slices of the text meet the tags that start so."""
    text = F.col("_text")
    starts = F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1)))
    slices = [F.transform(starts, lambda i: F.substring(text, i, n)) for n in range(1, TAG_START + 1)]
    keyed = tags.where("tag IS NOT NULL AND topic IS NOT NULL").select(
        "tag", "topic", F.substring("tag", 1, TAG_START).alias("_start"))
    return (texts.select("_text", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), *slices))).alias("_start"))
            .join(keyed, "_start").where(text.contains(F.col("tag")))
            .groupBy("_text").agg(F.array_sort(F.collect_set("topic")).alias("team_list")))


def with_team_list(posts: DataFrame, tags: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `team_list`, the sorted distinct topics of the tags found in the text."""
    if posts.isStreaming or dic.fits(tags):
        return posts.withColumn("team_list", dic.team_list_expr(F.col(text_col), dic.teams_by_tag(tags)))
    keyed = posts.drop("team_list").withColumn("_text", F.coalesce(text_col, F.lit("")))
    return (keyed.join(_teams_by_join(keyed.select("_text").distinct(), tags), "_text", "left").drop("_text")
            .withColumn("team_list", F.coalesce("team_list", tx.empty_string_array())))


def tag_teams(posts: DataFrame, tags: DataFrame, text_col: str = "text",
              no_team: str = tx.NO_TEAM) -> DataFrame:
    """Add `team_list` (sorted distinct topics of tags found in the text) and `teams`."""
    return with_team_list(posts, tags, text_col).withColumn(
        "teams", dic.teams_string(F.col("team_list"), no_team))


def _topics_by_join(texts: DataFrame, tracked: DataFrame) -> DataFrame:
    """`matched_topics` of each `_text` with a match; a term meets the texts that hold its longest word."""
    words = F.array_distinct(F.filter(F.split(F.lower("term"), " "), lambda w: w != ""))
    terms = (tracking_list(tracked).where(F.col("topic").isNotNull()).select("topic", words.alias("_words"))
             .where(F.size("_words") > 0)
             .withColumn("_word", F.array_max(F.transform("_words", lambda w: F.struct(F.length(w), w.alias("w"))))["w"]))
    return (texts.withColumn("_tokens", F.array_distinct(tx.track_tokens(F.col("_text"))))
            .select("_text", "_tokens", F.explode("_tokens").alias("_word"))
            .join(terms, "_word").where(F.forall("_words", lambda w: F.array_contains("_tokens", w)))
            .groupBy("_text").agg(F.array_sort(F.collect_set("topic")).alias("matched_topics")))


def track_filter(posts: DataFrame, tracked: DataFrame, languages: list[str] | None = None,
                 text_col: str = "text") -> DataFrame:
    """Keep posts in `languages` mentioning a tracked term; add `matched_topics`.

    A term matches when each of its lower-cased words is a whole token of the
    lower-cased text, tokens being `[@#]?` followed by a word run.
    """
    spoken = posts.where(F.col("lang").isin(["en"] if languages is None else languages))
    if not posts.isStreaming and not dic.fits(tracked):
        keyed = spoken.withColumn("_text", F.col(text_col))
        return keyed.join(_topics_by_join(keyed.select("_text").distinct(), tracked), "_text").drop("_text")
    terms = dic.terms_by_topic(tracked)
    # The tokens are bound once per row (as a lambda variable) and every term
    # test reads that binding, so the regular expression runs once per post.
    matched = dic.let(tx.track_tokens(F.col(text_col)),
                      lambda tokens: dic.matched_topics_expr(tokens, terms))
    return spoken.withColumn("matched_topics", matched).where(F.size("matched_topics") > 0)


def tracking_list(tracked: DataFrame) -> DataFrame:
    """One row per distinct (topic, term) of the tracking dictionary."""
    return (tracked
            .select("topic", F.explode(F.array_distinct("terms")).alias("term"))
            .where(F.col("term").isNotNull())
            .distinct())


def topic_catalogue(tracked: DataFrame) -> DataFrame:
    """The distinct topics of the tracking dictionary."""
    return tracked.select("topic").where(F.col("topic").isNotNull()).distinct()
