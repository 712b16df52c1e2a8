"""Jobs over the flight on-time table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fanpulse.operators import flights as fo
from fanpulse.sources import tables as tb

# Sampling fraction used by default; the source analysis uses 0.0001, 0.001 and 0.01.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def recovered_flights(spark: SparkSession, base: str) -> DataFrame:
    return fo.recovered_flights(tb.flights(spark, base))


def cause_delayed_flights(spark: SparkSession, base: str) -> DataFrame:
    return fo.cause_delayed_flights(tb.flights(spark, base))


def flight_sample(spark: SparkSession, base: str, fraction: float = SAMPLE_FRACTION,
                  seed: int | None = SAMPLE_SEED) -> DataFrame:
    return fo.flight_sample(tb.flights(spark, base), fraction, seed)


def route_counts(spark: SparkSession, base: str) -> DataFrame:
    return fo.route_counts(tb.flights(spark, base))


def monthly_flight_counts(spark: SparkSession, base: str) -> DataFrame:
    return fo.monthly_flight_counts(tb.flights(spark, base))


def tail_histories(spark: SparkSession, base: str) -> DataFrame:
    return fo.tail_histories(tb.flights(spark, base))


def late_aircraft_chains(spark: SparkSession, base: str) -> DataFrame:
    return fo.late_aircraft_chains(tb.flights(spark, base))


def root_delay_causes(spark: SparkSession, base: str) -> DataFrame:
    return fo.root_delay_causes(tb.flights(spark, base))


def airport_delays_before_departure(spark: SparkSession, base: str, hours: int = 3) -> DataFrame:
    return fo.airport_delays_before_departure(tb.flights(spark, base), hours)


def lateness_summary(spark: SparkSession, base: str) -> DataFrame:
    return fo.lateness_summary(tb.flights(spark, base))


def mean_delays(spark: SparkSession, base: str) -> DataFrame:
    return fo.mean_delays(tb.flights(spark, base))


def delay_cause_shares(spark: SparkSession, base: str) -> DataFrame:
    return fo.delay_cause_shares(tb.flights(spark, base))


def dep_delay_histogram_even(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return fo.even_histogram(tb.flights(spark, base), "DepDelay", n)


def dep_delay_histogram_edges(spark: SparkSession, base: str) -> DataFrame:
    values = tb.flights(spark, base).select(F.col("DepDelay").alias("x"))
    return fo.edge_histogram(spark, values, fo.DEP_DELAY_EDGES)


def weather_delay_histogram(spark: SparkSession, base: str) -> DataFrame:
    values = tb.flights(spark, base).select(F.col("WeatherDelay").alias("x"))
    return fo.edge_histogram(spark, values, fo.WEATHER_DELAY_EDGES)


def weather_delay_publishable(spark: SparkSession, base: str,
                              json_out: str | None = None) -> DataFrame:
    """Chart-ready weather-delay histogram; also written as one JSON document."""
    from fanpulse import session as ss
    values = (tb.flights(spark, base).where(F.col("WeatherDelay") > 0)
              .select(F.col("WeatherDelay").alias("x")))
    record = fo.publishable_histogram(fo.edge_histogram(spark, values, fo.WEATHER_PUBLISH_EDGES))
    out = json_out or ss.run_dir(spark, "weather_delay_publishable")
    record.coalesce(1).write.mode("overwrite").json(out)
    return spark.read.schema(record.schema).json(out)


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    return fo.null_profile(tb.flights(spark, base))


def distinct_tail_numbers(spark: SparkSession, base: str) -> DataFrame:
    return fo.distinct_tail_numbers(tb.flights(spark, base))


# ------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables as views) stating what each job returns.

RECOVERED_FLIGHTS_SQL = """
SELECT FlightDate, Carrier, FlightNum, TailNum, Origin, Dest, DepDelayMinutes, ArrDelayMinutes
FROM flights WHERE DepDelayMinutes > 0 AND ArrDelayMinutes <= 0
"""

CAUSE_DELAYED_FLIGHTS_SQL = """
SELECT FlightDate, ArrDelayMinutes, WeatherDelay, CarrierDelay, NASDelay, SecurityDelay,
       LateAircraftDelay
FROM flights
WHERE WeatherDelay IS NOT NULL OR CarrierDelay IS NOT NULL OR NASDelay IS NOT NULL
   OR SecurityDelay IS NOT NULL OR LateAircraftDelay IS NOT NULL
ORDER BY FlightDate
"""

ROUTE_COUNTS_SQL = """
SELECT Origin || '-' || Dest AS Route, count(*) AS flights FROM flights GROUP BY 1
"""

MONTHLY_FLIGHT_COUNTS_SQL = """
SELECT Month, Year, count(*) AS total_flights FROM flights GROUP BY Year, Month
ORDER BY Year, Month
"""

LATENESS_SUMMARY_SQL = """
SELECT count(*) AS total_flights,
       count(*) FILTER (WHERE DepDelayMinutes > 0) AS late_departures,
       count(*) FILTER (WHERE ArrDelayMinutes > 0) AS late_arrivals,
       count(*) FILTER (WHERE DepDelayMinutes > 0 AND ArrDelayMinutes <= 0) AS recoveries,
       round(CAST(count(*) FILTER (WHERE ArrDelayMinutes > 0) AS DOUBLE)
             / nullif(count(*), 0) * 100, 1) AS pct_late
FROM flights
"""

MEAN_DELAYS_SQL = """
SELECT round(avg(DepDelay), 1) AS AvgDepDelay, round(avg(ArrDelay), 1) AS AvgArrDelay FROM flights
"""

DELAY_CAUSE_SHARES_SQL = """
WITH s AS (SELECT nullif(sum(ArrDelayMinutes), 0) AS d, sum(WeatherDelay) AS w,
                  sum(CarrierDelay) AS c, sum(NASDelay) AS n, sum(SecurityDelay) AS s,
                  sum(LateAircraftDelay) AS l FROM flights)
SELECT round(w / d * 100, 1) AS pct_weather_delay, round(c / d * 100, 1) AS pct_carrier_delay,
       round(n / d * 100, 1) AS pct_nas_delay, round(s / d * 100, 1) AS pct_security_delay,
       round(l / d * 100, 1) AS pct_late_aircraft_delay
FROM s
"""


def _edge_histogram_sql(column: str, edges: list[float], where: str = "TRUE") -> str:
    bins = ", ".join(f"({i}, {float(edges[i])}, {float(edges[i + 1])})"
                     for i in range(len(edges) - 1))
    last = len(edges) - 2
    return f"""
WITH b(bin, lower, upper) AS (VALUES {bins}),
v AS (SELECT CAST({column} AS DOUBLE) AS x FROM flights
      WHERE {column} IS NOT NULL AND NOT isnan({column}) AND {where})
SELECT CAST(b.bin AS INTEGER) AS bin, b.lower, b.upper,
       (SELECT count(*) FROM v WHERE v.x >= b.lower
          AND (v.x < b.upper OR (b.bin = {last} AND v.x <= b.upper))) AS count
FROM b ORDER BY bin
"""


DEP_DELAY_HISTOGRAM_EDGES_SQL = _edge_histogram_sql("DepDelay", fo.DEP_DELAY_EDGES)
WEATHER_DELAY_HISTOGRAM_SQL = _edge_histogram_sql("WeatherDelay", fo.WEATHER_DELAY_EDGES)

DEP_DELAY_HISTOGRAM_EVEN_SQL = """
WITH v AS (SELECT CAST(DepDelay AS DOUBLE) AS x FROM flights
           WHERE DepDelay IS NOT NULL AND NOT isnan(DepDelay)),
r AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10.0 AS w FROM v),
b AS (SELECT CAST(i AS INTEGER) AS bin FROM range(10) t(i), r
      WHERE r.lo IS NOT NULL AND (r.hi > r.lo OR i = 0)),
c AS (SELECT CASE WHEN r.hi = r.lo THEN 0
                  ELSE least(CAST(floor((x - r.lo) / r.w) AS INTEGER), 9) END AS bin,
             count(*) AS n
      FROM v, r GROUP BY 1)
SELECT b.bin,
       CASE WHEN r.hi = r.lo THEN r.lo ELSE r.lo + b.bin * r.w END AS lower,
       CASE WHEN r.hi = r.lo THEN r.lo WHEN b.bin = 9 THEN r.hi
            ELSE r.lo + (b.bin + 1) * r.w END AS upper,
       coalesce(c.n, 0) AS count
FROM b CROSS JOIN r LEFT JOIN c ON b.bin = c.bin ORDER BY b.bin
"""

NULL_PROFILE_SQL = """
SELECT "column", nulls FROM (
  UNPIVOT (SELECT {counts} FROM flights) ON COLUMNS(*) INTO NAME "column" VALUE nulls
) WHERE nulls > 0
""".replace("{counts}", ", ".join(
    f'count(*) FILTER (WHERE "{c}" IS NULL) AS "{c}"' for c in [
        "FlightDate", "Year", "Month", "DayOfMonth", "DayOfWeek", "DayOfYear", "Carrier",
        "FlightNum", "TailNum", "Origin", "Dest", "CRSDepTime", "CRSArrTime", "Distance",
        "DepDelay", "ArrDelay", "DepDelayMinutes", "ArrDelayMinutes", "WeatherDelay",
        "CarrierDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]))

DISTINCT_TAIL_NUMBERS_SQL = """
SELECT count(*) AS tail_numbers FROM (
  SELECT DISTINCT TailNum FROM flights WHERE TailNum IS DISTINCT FROM '')
"""

TAIL_HISTORIES_SQL = """
SELECT TailNum,
       list({'Carrier': Carrier, 'FlightDate': FlightDate, 'FlightNum': FlightNum,
             'Origin': Origin, 'Dest': Dest}
            ORDER BY FlightDate, FlightNum, Origin, Dest, Carrier) AS Flights
FROM flights GROUP BY TailNum
"""

WEATHER_DELAY_PUBLISHABLE_SQL = """
WITH edges AS (SELECT * FROM (VALUES (0, 0.0, 15.0), (1, 15.0, 30.0), (2, 30.0, 60.0),
                                     (3, 60.0, 120.0), (4, 120.0, 240.0), (5, 240.0, 480.0),
                                     (6, 480.0, 720.0), (7, 720.0, 1440.0)) e(bin, lower, upper)),
w AS (SELECT WeatherDelay AS x FROM flights WHERE WeatherDelay > 0 AND NOT isnan(WeatherDelay)),
counts AS (SELECT e.bin, e.lower, count(w.x) AS value
           FROM edges e LEFT JOIN w ON w.x >= e.lower AND (w.x < e.upper OR (e.bin = 7 AND w.x <= e.upper))
           GROUP BY e.bin, e.lower)
SELECT CAST(1 AS INTEGER) AS "key",
       list({'label': lower, 'value': value} ORDER BY bin) AS data
FROM counts
"""

LATE_AIRCRAFT_CHAINS_SQL = """
WITH f AS (SELECT *, row_number() OVER () AS i FROM (SELECT DISTINCT * FROM flights WHERE TailNum <> ''))
SELECT a.FlightDate, a.Carrier, a.FlightNum, a.TailNum, a.Origin, a.Dest, a.CRSDepTime, a.LateAircraftDelay,
       b.CRSDepTime AS prev_CRSDepTime, b.FlightNum AS prev_FlightNum, b.Origin AS prev_Origin,
       b.Dest AS prev_Dest, b.ArrDelay AS prev_ArrDelay
FROM f a LEFT JOIN f b ON a.TailNum = b.TailNum AND b.DepDelay IS NOT NULL AND b.CRSDepTime < a.CRSDepTime
WHERE a.LateAircraftDelay > 0
QUALIFY row_number() OVER (PARTITION BY a.i ORDER BY b.CRSDepTime DESC NULLS LAST, b.CRSArrTime DESC NULLS LAST,
    b.Carrier DESC NULLS LAST, b.FlightNum DESC NULLS LAST, b.Origin DESC NULLS LAST, b.Dest DESC NULLS LAST,
    b.ArrDelay DESC NULLS LAST) = 1
"""

ROOT_DELAY_CAUSES_SQL = """
WITH RECURSIVE f AS MATERIALIZED (
    SELECT *, w + c + n + s + l AS total FROM (
        SELECT row_number() OVER () AS i, nullif(TailNum, '') AS tail, DepDelay IS NOT NULL AS flew,
               CRSDepTime, CRSArrTime, Carrier, FlightNum, Origin, Dest, ArrDelay,
               CASE WHEN WeatherDelay > 0 AND NOT isnan(WeatherDelay) THEN WeatherDelay ELSE 0 END AS w,
               CASE WHEN CarrierDelay > 0 AND NOT isnan(CarrierDelay) THEN CarrierDelay ELSE 0 END AS c,
               CASE WHEN NASDelay > 0 AND NOT isnan(NASDelay) THEN NASDelay ELSE 0 END AS n,
               CASE WHEN SecurityDelay > 0 AND NOT isnan(SecurityDelay) THEN SecurityDelay ELSE 0 END AS s,
               CASE WHEN LateAircraftDelay > 0 AND NOT isnan(LateAircraftDelay) THEN LateAircraftDelay ELSE 0 END AS l
        FROM (SELECT DISTINCT * FROM flights))),
before AS MATERIALIZED (
    SELECT a.i, a.l, a.total, b.i AS previous
    FROM f a LEFT JOIN f b ON a.tail = b.tail AND b.flew AND b.CRSDepTime < a.CRSDepTime
    WHERE a.l > 0
    QUALIFY row_number() OVER (PARTITION BY a.i ORDER BY b.CRSDepTime DESC NULLS LAST, b.CRSArrTime DESC NULLS LAST,
        b.Carrier DESC NULLS LAST, b.FlightNum DESC NULLS LAST, b.Origin DESC NULLS LAST, b.Dest DESC NULLS LAST,
        b.ArrDelay DESC NULLS LAST, b.w DESC, b.c DESC, b.n DESC, b.s DESC, b.l DESC) = 1),
handed AS (
    SELECT previous AS i, l AS minutes FROM before
    UNION ALL
    SELECT before.previous, handed.minutes * before.l / before.total FROM handed JOIN before USING (i)),
causes AS (
    SELECT unnest([{'cause': 'WeatherDelay', 'own': w, 'share': w / nullif(total, 0)}, {'cause': 'CarrierDelay', 'own': c, 'share': c / nullif(total, 0)},
                   {'cause': 'NASDelay', 'own': n, 'share': n / nullif(total, 0)}, {'cause': 'SecurityDelay', 'own': s, 'share': s / nullif(total, 0)},
                   {'cause': 'Unknown', 'own': 0, 'share': CASE WHEN total = 0 THEN 1 ELSE 0 END}], recursive := true), minutes
    FROM f LEFT JOIN (SELECT i, sum(minutes) AS minutes FROM handed GROUP BY i) USING (i)
    UNION ALL SELECT 'Unknown', 0, 1, sum(minutes) FROM handed WHERE i IS NULL),
sums AS (
    SELECT cause, sum(own)::DOUBLE AS own_minutes,
           coalesce(sum(CASE WHEN share > 0 THEN minutes * share END), 0)::DOUBLE AS inherited_minutes
    FROM causes GROUP BY cause)
SELECT *, (own_minutes + inherited_minutes) / nullif(sum(own_minutes + inherited_minutes) OVER (), 0) * 100 AS pct FROM sums
"""

AIRPORT_DELAYS_BEFORE_DEPARTURE_SQL = """
WITH f AS MATERIALIZED (SELECT *, row_number() OVER () AS i FROM (SELECT *, count(*) AS copies FROM flights GROUP BY ALL)),
events AS (
    SELECT i, Origin AS airport, CRSDepTime + to_microseconds(round(DepDelay * 60000000)::BIGINT) AS at, DepDelay AS dep, NULL AS arr
    FROM f WHERE isfinite(DepDelay)
    UNION ALL
    SELECT i, Dest, CRSArrTime + to_microseconds(round(ArrDelay * 60000000)::BIGINT), NULL, ArrDelay FROM f WHERE isfinite(ArrDelay)),
found AS (
    SELECT f.i, count(dep) AS departures, avg(dep) AS mean_dep_delay, count(arr) AS arrivals, avg(arr) AS mean_arr_delay
    FROM f LEFT JOIN events e ON e.airport = f.Origin AND e.i <> f.i AND e.at >= f.CRSDepTime - INTERVAL 3 HOUR AND e.at < f.CRSDepTime
    GROUP BY f.i)
SELECT FlightDate, Carrier, FlightNum, Origin, Dest, CRSDepTime, departures, mean_dep_delay, arrivals, mean_arr_delay
FROM f JOIN found USING (i), range(copies) AS repeats
"""
