"""Flights' delays and what went before them, on small tables made up for these tests."""

import datetime as dt

from fanpulse.operators import flights as fo

SCHEMA = ("FlightDate date, Carrier string, FlightNum string, TailNum string, Origin string, Dest string, "
          "CRSDepTime timestamp, CRSArrTime timestamp, DepDelay double, ArrDelay double, WeatherDelay double, "
          "CarrierDelay double, NASDelay double, SecurityDelay double, LateAircraftDelay double")


def flight(number, tail, hour, dep=0.0, arr=0.0, causes=(None,) * 5, route=("AAA", "BBB")):
    day = dt.datetime(2025, 11, 3)
    return (day.date(), "XX", number, tail, *route, day + dt.timedelta(hours=hour), day + dt.timedelta(hours=hour + 1), dep, arr, *causes)


def test_minutes_go_back_to_the_first_cause(spark):
    rows = [flight("1", "N1", 6, causes=(30.0, 10.0, 0.0, None, 0.0)),
            flight("2", "N1", 8, dep=None, causes=(None, None, 99.0, None, None)),      # never left, so handed nothing
            flight("3", "N1", 9, causes=(0.0, 20.0, -5.0, float("nan"), 20.0)),
            flight("4", "N1", 12, causes=(0.0, 0.0, 0.0, 0.0, 40.0)),
            flight("5", None, 12, causes=(0.0, 0.0, 0.0, 0.0, 7.0)),
            flight("6", "", 13, causes=(0.0, 0.0, 0.0, 0.0, 8.0))]
    got = {r["cause"]: r for r in fo.root_delay_causes(spark.createDataFrame(rows + rows[:1], SCHEMA)).collect()}
    # Of flight 4's 40 minutes, 20 are flight 3's own carrier's; 20 go on to flight 1 with flight 3's own 20.
    assert {c: r["inherited_minutes"] for c, r in got.items()} == {
        "WeatherDelay": 30.0, "CarrierDelay": 30.0, "NASDelay": 0.0, "SecurityDelay": 0.0, "Unknown": 15.0}
    assert [got[c]["own_minutes"] for c in ("WeatherDelay", "CarrierDelay", "NASDelay", "Unknown")] == [30.0, 30.0, 99.0, 0.0]
    assert abs(sum(r["pct"] for r in got.values()) - 100) < 1e-9


def test_an_empty_table_still_has_five_causes(spark):
    got = fo.root_delay_causes(spark.createDataFrame([], SCHEMA)).collect()
    assert [(r["own_minutes"], r["inherited_minutes"], r["pct"]) for r in got] == [(0.0, 0.0, None)] * 5
    assert fo.airport_delays_before_departure(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_the_known_past_counts(spark):
    def features(own_delay, later_delay):
        rows = [flight("1", "N1", 9, dep=30.0), flight("1", "N1", 9, dep=30.0), flight("2", "N2", 8, dep=float("inf")),
                flight("3", "N3", 7, arr=12.5, route=("CCC", "AAA")), flight("4", "N4", 11, dep=later_delay),
                flight("me", "N5", 11, dep=own_delay), flight("me", "N5", 11, dep=own_delay)]
        got = fo.airport_delays_before_departure(spark.createDataFrame(rows, SCHEMA))
        return [tuple(r)[6:] for r in got.where("FlightNum = 'me'").collect()]

    assert features(0.0, 0.0) == features(-20.0, 500.0) == [(1, 30.0, 1, 12.5)] * 2
