"""Daily reports, topic health by day, delay forecasts and the console preview."""

import glob
import tempfile

from compare import spark_rows
from fanpulse.operators import ingest
from fanpulse.plans import delays
from fanpulse.sinks.html_report import write_daily_pages
from fanpulse.streaming import jobs


def test_pages_show_text_literally_and_are_replaced(spark):
    path = tempfile.mkdtemp(prefix="fanpulse-pages-")
    rows = lambda text: spark.createDataFrame(
        [("2025-11-01", "B", text), ("2025-11-01", "A", None), ("2025-11-02", "A", "plain")], "day string, topic string, top_text string")
    write_daily_pages(rows("first"), path, "Fans")
    write_daily_pages(rows("<script>alert('&amp;')</script>").where("day = '2025-11-01'"), path, "Fans")
    pages = {f.split("day=")[1][:10]: open(f, encoding="utf-8").read() for f in glob.glob(f"{path}/day=*/part-*")}
    assert len(glob.glob(f"{path}/day=*/part-*")) == len(pages) == 2
    assert "&lt;script&gt;alert(&#39;&amp;amp;&#39;)&lt;/script&gt;" in pages["2025-11-01"] and "<script" not in pages["2025-11-01"]
    assert "first" not in pages["2025-11-01"] and "plain" in pages["2025-11-02"]
    assert pages["2025-11-01"].index("<td>A</td>") < pages["2025-11-01"].index("<td>B</td>")


def test_a_new_day_needs_only_the_index_of_earlier_posts(spark, base):
    kinds = ingest.message_kinds(spark.read.parquet(f"{base}/tweet_messages.parquet"))
    middle = kinds.selectExpr("date_from_unix_date(int(percentile_approx(unix_date(dt), 0.5)))").first()[0]
    old, new = kinds.where(kinds.dt <= middle), kinds.where(kinds.dt > middle)
    whole = ingest.daily_quality(kinds)
    by_part = ingest.daily_quality(old).union(ingest.daily_quality(new, ingest.first_seen(old)))
    assert spark_rows(whole) == spark_rows(by_part)
    assert whole.selectExpr("sum(posts - repeated_posts)").first()[0] == kinds.select("id").distinct().where("id IS NOT NULL").count()


def test_forecasts_beat_the_usual_class_and_ignore_later_arrivals(spark, base):
    flights = spark.read.parquet(f"{base}/flights.parquet")
    folder = tempfile.mkdtemp(prefix="fanpulse-flights-")
    since = delays.forecast_flight_delays(spark, base).selectExpr("trunc(min(FlightDate), 'month')").first()[0]
    # The same flights, but later arrivals and some values are other than before.
    (flights.selectExpr("* EXCEPT (ArrDelay, Carrier, Distance)", f"CASE WHEN FlightDate >= '{since}' THEN -ArrDelay ELSE ArrDelay END AS ArrDelay",
                        f"CASE WHEN FlightDate >= '{since}' AND FlightNum LIKE '%7' THEN 'new' ELSE Carrier END AS Carrier",
                        f"CASE WHEN FlightDate >= '{since}' AND FlightNum LIKE '%7' THEN NULL ELSE Distance END AS Distance")
     .write.parquet(f"{folder}/flights.parquet"))
    first, second = delays.forecast_flight_delays(spark, base), delays.forecast_flight_delays(spark, folder)
    scored = delays.class_accuracy(first.where("ArrDelayBucket IS NOT NULL")).first()
    assert scored[1] > scored[2], scored
    assert second.count() == first.count() == flights.where(f"FlightDate >= '{since}' AND DepDelay IS NOT NULL").count()
    same = [f.where("FlightNum NOT LIKE '%7'").select("FlightDate", "Carrier", "FlightNum", "Origin", "Dest", "DepDelay", "prediction")
            for f in (first, second)]
    assert spark_rows(same[0]) == spark_rows(same[1])


def test_preview_prints_a_stream(spark):
    stream = spark.readStream.format("rate").load()
    query = jobs.preview(stream, trigger_seconds=1)
    query.stop()
    assert query.exception() is None
