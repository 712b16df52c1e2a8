"""Physical plans have the shape the jobs are designed for."""

from fanpulse.models import sentiment as sm
from fanpulse.operators import posts as po
from fanpulse.operators import reports as rp
from fanpulse.plans import flights, posts


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tagging_is_a_projection(spark, base):
    msgs = spark.read.parquet(f"{base}/tweet_messages.parquet")
    tags = spark.read.parquet(f"{base}/team_tags.parquet")
    plan = executed(po.tag_teams(po.decode_messages(msgs), tags))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_latest_is_a_bounded_top_k(spark, base):
    scored = spark.read.parquet(f"{base}/scored_tweets.parquet")
    plan = executed(rp.latest_by_sentiment(scored, 1.0))
    assert "TakeOrderedAndProject" in plan


def test_recent_search_limits_before_the_shuffle(spark, base):
    assert "WindowGroupLimit" in executed(posts.recent_search_per_topic(spark, base))


def test_scoring_has_no_python(spark, base):
    from fanpulse.plans.sentiment import saved_model
    t = spark.read.parquet(f"{base}/training_tweets.parquet")
    plan = executed(sm.score(saved_model(spark, base), t, text_col="SentimentText"))
    assert "EvalPython" not in plan


def test_flight_filters_reach_the_scan(spark, base):
    df = flights.recovered_flights(spark, base)
    text = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "PushedFilters: [IsNotNull(DepDelayMinutes)" in text
    assert "ReadSchema: struct<FlightDate:date,Carrier:string,FlightNum:string" in text
    assert "WeatherDelay" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_counts_aggregate_partially_before_the_shuffle(spark, base):
    scored = spark.read.parquet(f"{base}/scored_tweets.parquet")
    plan = executed(rp.topic_counts(scored))
    assert plan.count("HashAggregate") == 2
