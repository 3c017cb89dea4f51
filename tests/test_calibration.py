"""Columns under a shared name go to the station whose feed they follow. All rows are made up."""

import datetime as dt

from oracle import diff, duckdb_result
from stratus.plans.calibration import RECOVERED_OBSERVATIONS_SQL, recovered_observations
from stratus.sources.tables import SCHEMAS


def test_shared_names_are_recovered_by_their_feed(spark, scratch):
    hour = dt.datetime(2017, 11, 1)
    readings = [(station * 10 + h, station, "temperature", hour + dt.timedelta(hours=h, minutes=5),
                 hour + dt.timedelta(hours=h, minutes=6), str(temperature + h))
                for station, temperature in ((1, 270.0), (2, 290.0), (3, 280.0)) for h in range(2)]
    tables = {
        "stations": [(1, "Twin", 1.0, 1.0), (2, " Twin", 2.0, 2.0), (3, "Alone", 3.0, 3.0),
                     (4, "Quiet", 4.0, 4.0), (5, "Quiet", 5.0, 5.0)],
        "readings": readings,
        "places": [],
        "tz_zones": [],
        "parallel_lines": [
            ("temperature_a.csv", 1, "datetime,Twin,Alone,Quiet"),
            ("temperature_a.csv", 2, "2017-11-01 00:00:00,289.5,280,275"),
            ("temperature_b.csv", 1, "datetime,Twin"),
            ("temperature_b.csv", 2, "2017-11-01 01:00:00,270.5")],
        "wide_lines": [
            ("temperature_a.csv", 1, "datetime,Quiet,Twin,Alone"),
            ("temperature_a.csv", 2, "2017-03-01 00:00:00,1,285,280"),
            ("humidity_b.csv", 1, "datetime,Twin"),
            ("humidity_b.csv", 2, "2017-03-01 00:00:00,55"),
            ("humidity_b.csv", 3, "2017-03-01 01:00:00,"),
            ("humidity_c.csv", 1, "datetime,Twin"),
            ("humidity_c.csv", 2, "2017-03-01 00:00:00,60")],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{scratch}/{name}.parquet")
    got = recovered_observations(spark, scratch).collect()
    assert {(r.file_name, r.col_no, r.station_id, r.value) for r in got} == {
        ("temperature_a.csv", 3, 2, 285.0), ("humidity_b.csv", 2, 1, 55.0)}
    assert not diff([tuple(r) for r in got], duckdb_result(scratch, RECOVERED_OBSERVATIONS_SQL))
