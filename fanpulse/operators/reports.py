"""Reports over the serving table of scored posts.

Every report is one declarative plan: counts are single-pass aggregations with
map-side partial aggregation, "latest k" lists plan as a bounded top-k
(TakeOrderedAndProject) and per-group rankings use a window group limit, so no
report sorts or moves the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fanpulse.functions import dictionaries as dic
from fanpulse.functions import text as tx
from fanpulse.operators.posts import with_team_list

REPORT_COLUMNS = ["id", "screen_name", "text", "followers", "created_at", "teams"]

# The number of rows of a "latest" list.
LATEST_K = 40


def latest_order() -> list[Column]:
    """Newest first by parsed creation time (unparsable last), then id, then write time."""
    return [F.col("created_ts").desc_nulls_last(), F.col("id").desc_nulls_last(),
            F.col("batch_time").desc_nulls_last()]


def latest_matching(scored: DataFrame, predicate: Column, k: int = LATEST_K) -> DataFrame:
    """The k newest rows matching `predicate`, ranked, with the count of all matches."""
    matching = (scored.where(predicate)
                .withColumn("created_ts", tx.parse_created_at("created_at")))
    match_count = matching.select(F.count(F.lit(1))).scalar()
    top = matching.orderBy(*latest_order()).limit(k)
    return (top
            .withColumn("rank", F.row_number().over(Window.orderBy(*latest_order())).cast("int"))
            .select("rank", *REPORT_COLUMNS, match_count.alias("match_count"))
            .orderBy("rank"))


def latest_by_sentiment(scored: DataFrame, sentiment: float, k: int = LATEST_K) -> DataFrame:
    return latest_matching(scored, F.col("prediction") == F.lit(float(sentiment)), k)


def team_predicate(team: str, tags: DataFrame | None = None, text_col: str = "text") -> Column:
    """Rows about one team.

    Without tags: the stored teams string equals the team exactly, so a post
    tagged with two teams is in neither team's list.  With the tag dictionary
    (membership mode): the team is among the teams whose tags occur in the text.
    """
    if tags is None:
        return F.col("teams") == F.lit(team)
    by_topic = dic.teams_by_tag(tags)
    return F.array_contains(dic.team_list_expr(F.col(text_col), by_topic), team)


def latest_for_team(scored: DataFrame, team: str, k: int = LATEST_K,
                    tags: DataFrame | None = None) -> DataFrame:
    return latest_matching(scored, team_predicate(team, tags), k)


def latest_for_team_min_followers(scored: DataFrame, team: str, min_followers: int = 0,
                                  k: int = LATEST_K, tags: DataFrame | None = None) -> DataFrame:
    pred = team_predicate(team, tags) & (F.col("followers") >= F.lit(min_followers))
    return latest_matching(scored, pred, k)


def sentiment_summary(scored: DataFrame) -> DataFrame:
    """Total, positive and negative rows in one pass."""
    return scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == 1.0).alias("positive"),
        F.count_if(F.col("prediction") == 0.0).alias("negative"),
    )


def topic_counts(scored: DataFrame) -> DataFrame:
    """Rows per stored teams string; every combination is its own topic."""
    return scored.groupBy(F.col("teams").alias("topic")).agg(F.count(F.lit(1)).alias("counts"))


def membership_topics(scored: DataFrame, tags: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per (row, mentioned team); `Some Team` for rows naming none."""
    topics = dic.let(F.col("team_list"),
                     lambda tl: F.when(F.size(tl) > 0, tl).otherwise(F.array(F.lit(tx.NO_TEAM))))
    return with_team_list(scored, tags, text_col).withColumn("topic", F.explode(topics)).drop("team_list")


def topic_counts_membership(scored: DataFrame, tags: DataFrame) -> DataFrame:
    """Rows per single team, a row counting once for each team it mentions."""
    from fanpulse.sources.tables import spread
    return (membership_topics(spread(scored.select("text")), tags)
            .groupBy("topic").agg(F.count(F.lit(1)).alias("counts")))


def modal_topics(counts: DataFrame) -> DataFrame:
    """Topics whose count equals the largest count (ties all kept)."""
    top = counts.select(F.max("counts")).scalar()
    return counts.where(F.col("counts") == top).select("topic", "counts")


def topics_by_count(counts: DataFrame) -> DataFrame:
    """All topics ranked by count ascending, then topic."""
    w = Window.orderBy(F.col("counts").asc(), F.col("topic").asc_nulls_last())
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "topic", "counts")


def sentiment_counts(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("prediction") == 1.0).alias("positive"),
        F.count_if(F.col("prediction") == 0.0).alias("negative"),
    ).withColumn("positive_share", F.col("positive") / F.col("posts"))


def topic_sentiment(scored: DataFrame) -> DataFrame:
    """Posts, positives, negatives and positive share per stored teams string."""
    return sentiment_counts(scored.groupBy(F.col("teams").alias("topic")))


def topic_sentiment_membership(scored: DataFrame, tags: DataFrame) -> DataFrame:
    """Posts, positives, negatives and positive share per single team.

    A row counts once for every team whose tags occur in its text, and once
    for `Some Team` when it names none, so two-team posts reach both teams.
    """
    from fanpulse.sources.tables import spread
    rows = spread(scored.select("text", "prediction"))
    return sentiment_counts(membership_topics(rows, tags).groupBy("topic"))


def dedupe_serving_table(scored: DataFrame) -> DataFrame:
    """One row per id: the row written last (greatest batch_time).

    Rows equal in (id, batch_time) are copies, so the pick is exact.  The
    aggregation runs partially on the map side before the shuffle on id.
    """
    cols = [c for c in scored.columns]
    latest = (scored.groupBy("id")
              .agg(F.max_by(F.struct(*[F.col(c) for c in cols if c != "id"]),
                            F.col("batch_time")).alias("r")))
    return latest.select("id", *[F.col(f"r.{c}").alias(c) for c in cols if c != "id"])


def sentiment_by_team_day(scored: DataFrame, tags: DataFrame) -> DataFrame:
    """Daily sentiment per team, each post once with its latest score."""
    latest = dedupe_serving_table(scored.select("id", "text", "created_at", "prediction",
                                                "batch_time"))
    dated = (latest.withColumn("day", F.to_date(tx.parse_created_at("created_at")))
             .where(F.col("day").isNotNull()))
    return sentiment_counts(membership_topics(dated, tags).groupBy("day", "topic"))


def fan_profiles(scored: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per author: posts, share of positive ones, first and last post, followers and favourite team.

    A post counts once, with its latest score.  Posts are first counted per author and set of
    named teams, on the map side too, so the busiest author is a few rows when
    the teams are taken apart.  `followers` is the newest known value.
    """
    posts = with_team_list(dedupe_serving_table(scored), tags, "text").withColumn("created_ts", tx.parse_created_at("created_at"))
    newest = F.when(F.col("followers").isNotNull(), F.struct("created_ts", "id", "followers"))
    grouped = posts.groupBy("screen_name", "team_list").agg(
        F.count("*").alias("n"), F.count_if(F.col("prediction") == 1.0).alias("positive"),
        F.min("created_ts").alias("first"), F.max("created_ts").alias("last"), F.max(newest).alias("newest"))
    authors = grouped.groupBy("screen_name").agg(
        F.sum("n").alias("posts"), (F.sum("positive") / F.sum("n")).alias("positive_share"), F.min("first").alias("first_post"),
        F.max("last").alias("last_post"), F.max("newest")["followers"].alias("followers"))
    teams = (grouped.select("screen_name", "n", F.explode("team_list").alias("team"))
             .groupBy("screen_name", "team").agg(F.sum("n").alias("n"))
             .groupBy(F.col("screen_name").alias("author")).agg(F.min(F.struct(-F.col("n"), "team"))["team"].alias("favourite_team")))
    return (authors.join(teams, F.col("screen_name").eqNullSafe(F.col("author")), "left").drop("author"))


def daily_fan_report(scored: DataFrame, tags: DataFrame) -> DataFrame:
    """Each day's posts and mood per team, the change from the calendar day before, and the post with the most followers."""
    posts = dedupe_serving_table(scored).withColumn("day", F.to_date(tx.parse_created_at("created_at"))).where("day IS NOT NULL")
    daily = membership_topics(posts, tags).groupBy("day", "topic").agg(
        F.count("*").alias("posts"), F.avg((F.col("prediction") == 1.0).cast("int")).alias("positive_share"),
        F.max_by(F.struct("id", "screen_name", "text"), F.struct("followers", "id")).alias("top"))
    order = Window.partitionBy("topic").orderBy("day")
    eve = F.lag("day").over(order) == F.date_sub("day", 1)
    return daily.select(
        "day", "topic", "posts", "positive_share",
        (F.col("posts") - F.when(eve, F.lag("posts").over(order)).otherwise(0)).alias("posts_change"),
        F.when(eve, F.col("positive_share") - F.lag("positive_share").over(order)).alias("share_change"),
        F.col("top.id").alias("top_id"), F.col("top.screen_name").alias("top_screen_name"), F.col("top.text").alias("top_text"))


def running_stored_total(scored: DataFrame) -> DataFrame:
    """Rows per write batch and the table size after it.

    Per-batch counts are aggregated first.  The running sum is then a two-level
    prefix sum: within each day (a window partitioned by day), plus the total
    of all earlier days from a per-day table of one row per day.  No step puts
    every batch into one task.
    """
    per_batch = (scored.groupBy("batch_time").agg(F.count(F.lit(1)).alias("rows_in_batch"))
                 .withColumn("_day", F.to_date("batch_time")))
    in_day = Window.partitionBy("_day").orderBy("batch_time").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    per_day = per_batch.groupBy("_day").agg(F.sum("rows_in_batch").alias("_day_rows"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select("_day", F.coalesce(F.sum("_day_rows").over(before),
                                                F.lit(0)).alias("_offset"))
    return (per_batch.withColumn("_in_day", F.sum("rows_in_batch").over(in_day))
            .join(offsets, "_day")
            .select("batch_time", "rows_in_batch",
                    (F.col("_in_day") + F.col("_offset")).cast("bigint").alias("running_total")))
