"""Flight on-time analytics: filters, summaries, histograms and profiles.

Summaries are single-pass aggregations (one scan, partial aggregation on the
map side).  Histograms compute bin numbers with expressions and count them in
one small aggregation, then fill empty bins from a bin table whose size is the
number of bins, never the data.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import add, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CAUSE_COLUMNS = ["WeatherDelay", "CarrierDelay", "NASDelay", "SecurityDelay",
                 "LateAircraftDelay"]

# Departure-delay bin edges in minutes.
DEP_DELAY_EDGES = [-60, -30, -15, -10, -5, 0, 5, 10, 15, 30, 60, 90, 120, 180]
# Weather-delay bin edges in minutes, from one minute to one day.
WEATHER_DELAY_EDGES = [1, 5, 10, 15, 30, 60, 120, 240, 480, 720, 1440]
# Weather-delay bin edges for the chart-ready histogram.
WEATHER_PUBLISH_EDGES = [0, 15, 30, 60, 120, 240, 480, 720, 1440]


def recovered_flights(flights: DataFrame) -> DataFrame:
    """Flights that left late but arrived on time or early."""
    return (flights
            .where((F.col("DepDelayMinutes") > 0) & (F.col("ArrDelayMinutes") <= 0))
            .select("FlightDate", "Carrier", "FlightNum", "TailNum", "Origin", "Dest",
                    "DepDelayMinutes", "ArrDelayMinutes"))


def cause_delayed_flights(flights: DataFrame) -> DataFrame:
    """Flights with any recorded delay cause, in date order."""
    any_cause = reduce(or_, [F.col(c).isNotNull() for c in CAUSE_COLUMNS])
    return (flights.where(any_cause)
            .select("FlightDate", "ArrDelayMinutes", *CAUSE_COLUMNS)
            .orderBy("FlightDate"))


def flight_sample(flights: DataFrame, fraction: float, seed: int | None = None) -> DataFrame:
    """Bernoulli sample without replacement: each row kept independently with
    probability `fraction`.  A map-side filter with no shuffle; with a seed it
    repeats for the same input files and partitioning.
    """
    cols = ["FlightDate", "Carrier", "FlightNum", "TailNum", "Origin", "Dest",
            "DepDelay", "ArrDelay"]
    return flights.select(*cols).sample(withReplacement=False, fraction=fraction, seed=seed)


def route_counts(flights: DataFrame) -> DataFrame:
    """Flights per directed route Origin-Dest (null when either part is null)."""
    route = F.concat(F.col("Origin"), F.lit("-"), F.col("Dest"))
    return flights.groupBy(route.alias("Route")).agg(F.count(F.lit(1)).alias("flights"))


def monthly_flight_counts(flights: DataFrame) -> DataFrame:
    return (flights.groupBy("Year", "Month").agg(F.count(F.lit(1)).alias("total_flights"))
            .select("Month", "Year", "total_flights").orderBy("Year", "Month"))


def tail_histories(flights: DataFrame, hot_share: float = 0.001, min_hot_rows: int = 100_000,
                   piece_rows: int = 250_000) -> DataFrame:
    """Per tail number, its flights sorted by date, number (as text), origin, dest, carrier.

    An aircraft's own group is bounded by how often one plane flies, but the
    null and empty tail numbers (or any other hot value) grow with the data.
    Groups holding at least `hot_share` of all rows (and `min_hot_rows`) are
    split into salted pieces of about `piece_rows` rows; each piece is
    collected and sorted by its own task, and the hot group's final task only
    merges already sorted runs.  There are at most 1 / `hot_share` hot groups,
    so their piece counts are read once and compiled into the plan.  Rows of
    other groups take one aggregation, which collects partial lists on the map
    side; only rows of hot groups are shuffled a second time.
    """
    from fanpulse.functions.dictionaries import collect_bounded
    key = "TailNum"
    sizes = flights.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = sizes.select(F.sum("_n")).scalar()
    threshold = F.greatest(F.lit(float(min_hot_rows)), total * F.lit(hot_share))
    hot = sizes.where(F.col("_n") >= threshold).select(
        key, F.ceil(F.col("_n") / F.lit(piece_rows)).cast("long").alias("_pieces"))
    pieces_of = dict(collect_bounded(hot, [key, "_pieces"], int(1 / hot_share) + 1))

    sort_key = F.struct("FlightDate", "FlightNum", "Origin", "Dest", "Carrier").alias("_k")
    hist = (flights.where(~_is_hot(key, pieces_of)).groupBy(key)
            .agg(F.sort_array(F.collect_list(sort_key)).alias("_s")))
    if pieces_of:
        n_pieces = F.lit(1).cast("long")
        for value, n in pieces_of.items():
            match = F.col(key).isNull() if value is None else F.col(key) == F.lit(value)
            n_pieces = F.when(match, F.lit(n)).otherwise(n_pieces)
        hot_rows = flights.where(_is_hot(key, pieces_of)).select(key, sort_key)
        salt = F.pmod(F.xxhash64("_k"), n_pieces)
        merged = (hot_rows.groupBy(key, salt.alias("_salt"))
                  .agg(F.sort_array(F.collect_list("_k")).alias("_s"))
                  .groupBy(key).agg(F.sort_array(F.flatten(F.collect_list("_s"))).alias("_s")))
        hist = hist.unionByName(merged)
    return hist.select(
        key,
        F.transform("_s", lambda s: F.struct(
            s["Carrier"].alias("Carrier"), s["FlightDate"].alias("FlightDate"),
            s["FlightNum"].alias("FlightNum"), s["Origin"].alias("Origin"),
            s["Dest"].alias("Dest"))).alias("Flights"))


def late_aircraft_chains(flights: DataFrame) -> DataFrame:
    """Each flight delayed by a late aircraft, with the flight that the aircraft flew before.

    One row per flight with a late-aircraft delay and a tail number; flights
    equal in all columns count once.  The previous flight is the latest one of the same tail
    number that left (its departure delay is known) and was scheduled
    earlier; of several, the greatest by arrival time, carrier, number, origin, destination and arrival delay.

    The search is one window over each aircraft's flights by scheduled time, so nothing is joined.
    Flights without a tail number, which grow with the data, leave before the one shuffle.
    """
    shown = ["FlightDate", "Carrier", "FlightNum", "TailNum", "Origin", "Dest", "CRSDepTime", "LateAircraftDelay"]
    earlier = ["CRSDepTime", "FlightNum", "Origin", "Dest", "ArrDelay"]
    ranked = F.struct("CRSDepTime", "CRSArrTime", "Carrier", "FlightNum", "Origin", "Dest", "ArrDelay")
    before = (Window.partitionBy("TailNum").orderBy(F.unix_micros("CRSDepTime"))
              .rangeBetween(Window.unboundedPreceding, -1))
    found = (flights.where("TailNum <> ''").repartition("TailNum").distinct()
             .withColumn("prev", F.max(F.when(F.col("DepDelay").isNotNull() & F.col("CRSDepTime").isNotNull(), ranked)).over(before))
             .where("LateAircraftDelay > 0"))
    return found.select(*shown, *[F.when(F.col("CRSDepTime").isNotNull(), F.col(f"prev.{c}")).alias(f"prev_{c}") for c in earlier])


def root_delay_causes(flights: DataFrame) -> DataFrame:
    """Late-aircraft minutes handed back along each aircraft's earlier flights to the causes that began them.

    A flight hands its late-aircraft minutes to the aircraft's flight before (the one `late_aircraft_chains`
    names), which divides them over its own five causes in proportion; what falls to a late aircraft again goes on to
    the flight before that.  Minutes end as Unknown where there is no tail number, no flight before, or
    none with a cause.  Flights equal in all columns count once; null, NaN and negative minutes are 0.  Five rows, also for an empty table.

    Each aircraft's flights pass through one task from last to first, which holds two numbers at a
    time.  Flights without a tail number are dealt to all tasks by their content.
    """
    *roots, _ = CAUSE_COLUMNS
    named = F.coalesce(F.col("TailNum") != "", F.lit(False))
    minutes = [F.when((F.col(c) > 0) & ~F.isnan(c), F.col(c)).otherwise(0.0).alias(f"m{i}") for i, c in enumerate(CAUSE_COLUMNS)]
    chain = F.when(named, F.concat(F.lit("t"), "TailNum")).otherwise(F.xxhash64(*flights.columns).cast("string"))
    ranked = ["CRSDepTime", "CRSArrTime", "Carrier", "FlightNum", "Origin", "Dest", "ArrDelay"]
    last_first = (flights.withColumn("chain", chain).repartition("chain").distinct()
                  .select("chain", *ranked, (named & F.col("DepDelay").isNotNull() & F.col("CRSDepTime").isNotNull()).alias("flew"), *minutes)
                  .sortWithinPartitions("chain", *[F.desc(c) for c in [*ranked, *(f"m{i}" for i in range(5))]])
                  .select("chain", F.unix_micros("CRSDepTime").alias("at"), "flew", *(f"m{i}" for i in range(5))))
    names = [*(f"own{i}" for i in range(4)), *(f"inherited{i}" for i in range(5))]
    sums = last_first.mapInArrow(_hand_back, ", ".join(f"{n} double" for n in names)).agg(
        *[F.coalesce(F.sum(n), F.lit(0.0)).alias(n) for n in names])
    rows = F.array(*[F.struct(F.lit(cause).alias("cause"), (F.col(f"own{i}") if i < 4 else F.lit(0.0)).alias("own_minutes"),
                              F.col(f"inherited{i}").alias("inherited_minutes")) for i, cause in enumerate([*roots, "Unknown"])])
    total = reduce(add, [F.col(n) for n in names])
    return sums.select(total.alias("total"), F.inline(rows)).select(
        "cause", "own_minutes", "inherited_minutes",
        F.when(F.col("total") > 0, (F.col("own_minutes") + F.col("inherited_minutes")) / F.col("total") * 100).alias("pct"))


def _hand_back(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Own and inherited minutes per cause, of flights that come by aircraft, the last first."""
    chain = time = None
    handed = held = 0.0         # minutes for the flight before: from later departures, and from those at `time`
    own, inherited = np.zeros(4), [0.0] * 5
    for batch in batches:
        minutes = [c.to_numpy() for c in batch.columns[3:]]
        own += [m.sum() for m in minutes[:4]]
        for key, at, flew, *causes in zip(*(c.to_pylist() for c in batch.columns[:3]), *(m.tolist() for m in minutes)):
            if key != chain:
                inherited[4] += handed + held
                handed, held, chain, time = 0.0, 0.0, key, at
            elif at != time:
                handed, held, time = handed + held, 0.0, at
            if flew and handed:
                total = sum(causes)
                if total:
                    for i in range(4):
                        inherited[i] += handed * causes[i] / total
                    held += handed * causes[4] / total
                else:
                    inherited[4] += handed
                handed = 0.0
            held += causes[4]
    inherited[4] += handed + held
    values = [*own.tolist(), *inherited]
    yield pa.RecordBatch.from_arrays([pa.array([v]) for v in values],
                                     names=[*(f"own{i}" for i in range(4)), *(f"inherited{i}" for i in range(5))])


def airport_delays_before_departure(flights: DataFrame, hours: int = 3) -> DataFrame:
    """Each flight with how late other flights left and reached its origin in the hours before its scheduled departure.

    Only what had really happened by the scheduled time counts, so the columns can
    feed a forecast.  Every row of the table stays, repeats too; among the other flights, equal
    rows count once, and a flight never counts for itself.  Null, NaN and infinite delays never count.

    Time is cut into slots as long as the window.  An event goes to its own slot and the next one, so
    each flight finds its whole window in one group of an airport and a slot, however busy the airport.
    """
    span = hours * 3_600_000_000
    shown = ["FlightDate", "Carrier", "FlightNum", "Origin", "Dest", "CRSDepTime"]
    due = F.unix_micros("CRSDepTime")

    def micros(delay: str) -> Column:       # longer delays than this lead out of the calendar
        return F.when(F.abs(delay) < 1e10, F.round(F.col(delay) * 60e6).cast("long"))

    def at(airport: str, time: Column, slot: Column, left: Column, landed: Column, flight: Column) -> Column:
        return F.struct(F.col(airport).alias("airport"), time.alias("at"), slot.cast("long").alias("slot"), left.alias("left"),
                        landed.alias("landed"), flight.alias("flight"))

    left, landed = micros("DepDelay"), micros("ArrDelay")
    left_at, landed_at = due + left, F.unix_micros("CRSArrTime") + landed
    none = F.lit(None).cast("long")
    flight = F.struct(*shown, "copies", F.when(left_at.between(due - span, due - 1), left).alias("own_left"),
                      F.when((F.col("Dest") == F.col("Origin")) & landed_at.between(due - span, due - 1), landed).alias("own_landed"))
    no_flight = F.when(F.lit(False), flight)
    events = [at("Origin", due, F.floor(due / span), none, none, flight)]
    for later in (0, 1):
        events += [at("Origin", left_at, F.floor(left_at / span) + later, left, none, no_flight),
                   at("Dest", landed_at, F.floor(landed_at / span) + later, none, landed, no_flight)]
    before = Window.partitionBy("airport", "slot").orderBy("at").rangeBetween(-span, -1)
    found = (flights.groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("copies"))
             .select(F.inline(F.array(*events))).where("flight IS NOT NULL OR at IS NOT NULL")
             .select("flight", *[f(c).over(before).alias(f"{n}_{c}") for c in ("left", "landed") for n, f in (("n", F.count), ("sum", F.sum))])
             .where("flight IS NOT NULL"))

    def others(c: str) -> tuple[Column, Column]:
        own = F.col(f"flight.own_{c}")
        n = F.col(f"n_{c}") - own.isNotNull().cast("long")
        return n, F.when(n > 0, (F.col(f"sum_{c}") - F.coalesce(own, F.lit(0))) / n / 60e6)

    (departures, mean_dep), (arrivals, mean_arr) = others("left"), others("landed")
    block = 100_000             # repeats are written out in blocks, so no list of them grows with the table
    return (found.select("flight.*", departures.alias("departures"), mean_dep.alias("mean_dep_delay"),
                         arrivals.alias("arrivals"), mean_arr.alias("mean_arr_delay"))
            .withColumn("done", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(block).cast("long"))))
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.least(F.col("copies") - F.col("done"), F.lit(block)))))
            .select(*shown, "departures", "mean_dep_delay", "arrivals", "mean_arr_delay"))


def _is_hot(key: str, hot_values: dict) -> Column:
    """True for rows whose key is one of the hot values (a null key included)."""
    values = [v for v in hot_values if v is not None]
    cond = F.col(key).isin(values) if values else F.lit(False)
    if None in hot_values:
        cond = cond | F.col(key).isNull()
    return F.coalesce(cond, F.lit(False))


def lateness_summary(flights: DataFrame) -> DataFrame:
    dep, arr = F.col("DepDelayMinutes"), F.col("ArrDelayMinutes")
    s = flights.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(dep > 0).alias("late_departures"),
        F.count_if(arr > 0).alias("late_arrivals"),
        F.count_if((dep > 0) & (arr <= 0)).alias("recoveries"),
    )
    return s.withColumn(
        "pct_late",
        F.round(F.try_divide(F.col("late_arrivals").cast("double"),
                             F.col("total_flights")) * 100, 1))


def mean_delays(flights: DataFrame) -> DataFrame:
    return flights.agg(F.round(F.avg("DepDelay"), 1).alias("AvgDepDelay"),
                       F.round(F.avg("ArrDelay"), 1).alias("AvgArrDelay"))


def delay_cause_shares(flights: DataFrame) -> DataFrame:
    names = {"WeatherDelay": "pct_weather_delay", "CarrierDelay": "pct_carrier_delay",
             "NASDelay": "pct_nas_delay", "SecurityDelay": "pct_security_delay",
             "LateAircraftDelay": "pct_late_aircraft_delay"}
    sums = flights.agg(F.sum("ArrDelayMinutes").alias("_total"),
                       *[F.sum(c).alias(c) for c in CAUSE_COLUMNS])
    total = F.when(F.col("_total") != 0, F.col("_total"))
    return sums.select(*[F.round(F.try_divide(F.col(c), total) * 100, 1).alias(names[c])
                         for c in CAUSE_COLUMNS])


def _valid(col: str):
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c)


def even_histogram(flights: DataFrame, col: str, n: int = 10) -> DataFrame:
    """n equal-width bins from min to max; the last bin is closed; empty bins count 0.

    Bins are numbered with an expression and counted in one aggregation.  The
    range comes from a one-row aggregate joined on a constant key, and the bin
    list (n rows) is generated from that same row, so no table grows with data.
    """
    values = flights.select(F.col(col).cast("double").alias("x")).where(_valid("x"))
    rng = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    lo, hi = rng.select("lo").scalar(), rng.select("hi").scalar()
    width = (hi - lo) / F.lit(float(n))
    single = hi == lo
    b = F.when(single, F.lit(0)).otherwise(
        F.least(F.floor((F.col("x") - lo) / width).cast("int"), F.lit(n - 1)))
    counts = values.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    spark = flights.sparkSession
    bins = (spark.range(n).select(F.col("id").cast("int").alias("bin"))
            .where(F.col("bin") < F.when(single, F.lit(1)).otherwise(F.lit(n)))
            .where(lo.isNotNull()))
    lower = F.when(single, lo).otherwise(lo + F.col("bin") * width)
    upper = F.when(single, lo).otherwise(
        F.when(F.col("bin") == n - 1, hi).otherwise(lo + (F.col("bin") + 1) * width))
    return (bins.join(counts, "bin", "left")
            .select("bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def edge_bin(x, edges: list[float]):
    """Bin index of x for sorted edges: [e_i, e_i+1), the last bin closed; null outside.

    A CASE chain, so it compiles into the generated code of the scan stage.
    """
    n = len(edges) - 1
    inside = (x >= F.lit(float(edges[0]))) & (x <= F.lit(float(edges[-1])))
    chain = F.when(~inside, F.lit(None).cast("int"))
    for i in range(n - 1):
        chain = chain.when(x < F.lit(float(edges[i + 1])), F.lit(i))
    return chain.otherwise(F.lit(n - 1))


def edge_histogram(spark: SparkSession, values: DataFrame, edges: list[float]) -> DataFrame:
    """Counts of `x` over fixed edges, one row per bin, empty bins 0."""
    counts = (values.where(_valid("x"))
              .select(edge_bin(F.col("x"), edges).alias("bin"))
              .where(F.col("bin").isNotNull())
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    bins = spark.createDataFrame(
        [(i, float(edges[i]), float(edges[i + 1])) for i in range(len(edges) - 1)],
        "bin int, lower double, upper double")
    return (bins.join(counts, "bin", "left")
            .select("bin", "lower", "upper",
                    F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
            .orderBy("bin"))


def publishable_histogram(hist: DataFrame) -> DataFrame:
    """One chart-ready row: key 1 and [{label: left edge, value: count}] in edge order."""
    return hist.agg(
        F.lit(1).alias("key"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("bin", "lower", "count"))),
            lambda s: F.struct(s["lower"].alias("label"), s["count"].alias("value"))
        ).alias("data"))


def null_profile(table: DataFrame) -> DataFrame:
    """Null count of every column that has any, from one aggregation."""
    counts = table.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in table.columns])
    stacked = counts.unpivot([], table.columns, "column", "nulls")
    return stacked.where(F.col("nulls") > 0)


def distinct_tail_numbers(flights: DataFrame) -> DataFrame:
    """Distinct TailNum values other than '' (a null counts as one value)."""
    return (flights.select("TailNum").where(~F.col("TailNum").eqNullSafe(""))
            .distinct().agg(F.count(F.lit(1)).alias("tail_numbers")))
