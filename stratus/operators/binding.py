"""Binding archive columns to stations, and the station dimension.

A column binds to the station whose name, trimmed of surrounding white
space, equals the column's normalised header name exactly. Names held by
several stations bind to none. Binding happens once per (file, column) on
the small header table; the cells inherit the station when the header
array is exploded, so no join ever runs on the cell level.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import NUMERIC_MEASURES, trim_ws
from stratus.functions.timefns import hour_start
from stratus.operators.spatial import containing_polygon, nearest_neighbours
from stratus.sources.archive import (
    data_lines,
    header_columns,
    lines_between,
    ranked_in_time,
    restrict_measures,
    unpivot_with_columns,
)


def station_name_index(stations: DataFrame) -> DataFrame:
    """Per trimmed station name: how many stations hold it, and the unique id if one."""
    trimmed = stations.select("station_id", trim_ws("city").alias("city"))
    return trimmed.groupBy("city").agg(
        F.count(F.lit(1)).alias("stations"),
        F.when(F.count(F.lit(1)) == 1, F.min("station_id")).alias("station_id"))


def bind_columns(columns: DataFrame, stations: DataFrame,
                 station_attrs: DataFrame | None = None) -> DataFrame:
    """Header columns with ``station_id`` (NULL when unbound) and station attributes."""
    # Both sides are small (header columns and stations); these joins run once
    # while the per-file column table is materialised, never on the cells.
    index = station_name_index(stations).where(F.col("stations") == 1).select(
        "city", "station_id")
    bound = columns.join(index, "city", "left")
    if station_attrs is not None:
        bound = bound.join(station_attrs, "station_id", "left")
    return bound


def bound_cells(lines: DataFrame, stations: DataFrame, measures: Iterable[str],
                station_attrs: DataFrame | None = None,
                between: tuple[dt.datetime, dt.datetime] | None = None,
                by_hour: bool = False) -> DataFrame:
    """Unpivoted cells of columns bound to a station, with station attributes.

    Blank cells are kept; callers filter on ``value`` or ``cell``. With
    ``between`` only cells from the first to the last of its UTC times are read.
    With ``by_hour`` cells are dealt by their ``hour_start`` and have the ``rank``
    of their line in it.
    """
    lines = restrict_measures(lines, list(measures))
    columns = bind_columns(header_columns(lines), stations, station_attrs)
    columns = columns.where(F.col("station_id").isNotNull())
    attrs = ["station_id"]
    if station_attrs is not None:
        attrs += [c for c in station_attrs.columns if c != "station_id"]
    if by_hour:
        data = data_lines(lines).withColumn("hour_start", hour_start("ts_utc"))
        return unpivot_with_columns(ranked_in_time(data, "hour_start"), columns, attrs,
                                    ["hour_start", "rank"])
    if between is None:
        return unpivot_with_columns(data_lines(lines), columns, attrs)
    first, last = (F.lit(t).cast("timestamp_ntz") for t in between)
    data = data_lines(lines_between(lines, *between)).where(F.col("ts_utc").between(first, last))
    return unpivot_with_columns(data, columns, attrs)


def bound_observations(lines: DataFrame, stations: DataFrame,
                       measures: Iterable[str] = NUMERIC_MEASURES,
                       station_attrs: DataFrame | None = None) -> DataFrame:
    """Numeric archive readings with a value, attached to their station."""
    return bound_cells(lines, stations, measures, station_attrs).where(
        F.col("value").isNotNull())


def _located(stations: DataFrame) -> DataFrame:
    return stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "station_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def nearest_place_country(stations: DataFrame, places: DataFrame) -> DataFrame:
    """Each station with the nearest gazetteer place and its country.

    Stations missing a coordinate get NULL place, country and distance.
    """
    cands = places.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "place_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "country")
    nearest = nearest_neighbours(_located(stations), cands, 1, point_id="station_id",
                                 cand_id="place_id", payload=("country",))
    return stations.select("station_id").join(
        nearest.select("station_id", "place_id", "country", "distance_km"),
        "station_id", "left")


def station_timezones(stations: DataFrame, zones: DataFrame) -> DataFrame:
    """Each station with the time zone whose polygon contains it (NULL when none)."""
    found = containing_polygon(_located(stations), zones, point_id="station_id")
    return stations.select("station_id").join(found, "station_id", "left")


def enrich_stations(stations: DataFrame, places: DataFrame, zones: DataFrame) -> DataFrame:
    """The station dimension: trimmed name, coordinates, country, zone, duplicate flag."""
    base = stations.select(
        "station_id", trim_ws("city").alias("city"), "latitude", "longitude")
    base = base.withColumn(
        "dup_name", F.count(F.lit(1)).over(Window.partitionBy("city")) > 1)
    country = nearest_place_country(stations, places).select("station_id", "country")
    tz = station_timezones(stations, zones).select("station_id", "tz")
    return base.join(country, "station_id", "left").join(tz, "station_id", "left").select(
        "station_id", "city", "latitude", "longitude", "country", "tz", "dup_name")


def station_countries_dim(stations: DataFrame, places: DataFrame) -> DataFrame:
    """station_id -> country, for attaching countries to bound cells."""
    return nearest_place_country(stations, places).select("station_id", "country")


def station_geo_dim(stations: DataFrame, places: DataFrame | None,
                    zones: DataFrame | None) -> DataFrame:
    """station_id with trimmed city and, when given, country and tz."""
    dim = stations.select("station_id", trim_ws("city").alias("station_city"))
    if places is not None:
        dim = dim.join(station_countries_dim(stations, places), "station_id", "left")
    if zones is not None:
        dim = dim.join(station_timezones(stations, zones).select("station_id", "tz"),
                       "station_id", "left")
    return dim
