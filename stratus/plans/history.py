"""Stations over time: where each stood, in which country and time zone, and since when.

Station lists are published again and again, stations move, and borders and time
zones change. These jobs join the dated facts into periods, so that a reading
can be counted for the country its station was in when it was taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import NUMERIC_MEASURES
from stratus.operators.joins import join_dimension
from stratus.operators.spatial import containing_polygon, nearest_neighbours
from stratus.operators.stats import merge_summaries
from stratus.plans.archive import (
    ARCHIVE_CELLS_CTE,
    CLEANED_VALUE_SQL,
    PLAIN_DECIMAL_SQL,
    WITHIN_LIMITS_SQL,
    ws_chars_sql,
)
from stratus.plans.common import plausible, table
from stratus.plans.geo import ZONE_CTE, haversine_sql
from stratus.session import materialise
from stratus.sources import archive, station_lists

#: Earlier than any dated fact: what held before the first change.
_ALWAYS = "0001-01-01 00:00:00"


def station_list_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each edition of the station list with trimmed names and typed coordinates."""
    return station_lists.station_editions(table(spark, base_dir, "station_lists"))


def dated_values(base: DataFrame, changes: DataFrame, key: str, value: str) -> DataFrame:
    """(key, since, until, value): the value from ``since`` to before ``until``, null if open.

    ``base`` has each key's value before its first change. Of changes of a key at
    the same time the largest change_id counts.
    """
    entered = changes.groupBy(key, F.col("valid_from").alias("since")).agg(
        F.max_by(value, "change_id").alias(value))
    always = base.select(key, F.lit(_ALWAYS).cast("timestamp_ntz").alias("since"), value)
    in_order = Window.partitionBy(key).orderBy("since")
    return always.unionByName(entered.join(always, key, "left_semi")).withColumn(
        "until", F.lead("since").over(in_order))


def _cut(periods: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Periods split where the fact about their ``key`` changes; without a fact they stay whole."""
    overlap = (F.col("until").isNull() | (F.col("until") > F.col("valid_from"))) & (
        F.col("valid_to").isNull() | (F.col("since") < F.col("valid_to")))
    dated = join_dimension(periods, facts, key, "left").where(F.col("since").isNull() | overlap)
    # greatest and least skip nulls, which stand for periods without end.
    return dated.withColumns({
        "valid_from": F.greatest("valid_from", "since"), "valid_to": F.least("valid_to", "until"),
    }).drop("since", "until")


def joined_periods(periods: DataFrame, key: str, facts: list[str]) -> DataFrame:
    """Periods of a key that follow each other without a gap and agree in ``facts``, as one."""
    in_order = Window.partitionBy(key).orderBy("valid_from")
    same = F.lag("valid_to").over(in_order).eqNullSafe(F.col("valid_from"))
    for fact in facts:
        same &= F.lag(fact).over(in_order).eqNullSafe(F.col(fact))
    begun = periods.withColumn("_new", F.when(same, 0).otherwise(1))
    numbered = begun.withColumn("_run", F.sum("_new").over(in_order))
    return numbered.groupBy(key, "_run").agg(
        F.min("valid_from").alias("valid_from"), F.max_by("valid_to", "valid_from").alias("valid_to"),
        *(F.min_by(fact, "valid_from").alias(fact) for fact in facts)).drop("_run")


def _country_periods(spark: SparkSession, base_dir: str, zones: bool) -> DataFrame:
    """Unjoined periods of every listed city, with its country and, if asked for, its zone."""
    rows = materialise(station_list_ingest(spark, base_dir))
    editions = rows.select("edition").distinct()
    until = editions.withColumn("valid_to", F.lead("edition").over(Window.orderBy("edition")))
    listed = rows.join(F.broadcast(until), "edition").select(  # one row per day of publication
        "city", F.col("edition").cast("timestamp_ntz").alias("valid_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("valid_to"), "latitude", "longitude")
    # The nearest place and the zone's outline never change, only what they belong to.
    spots = rows.select("latitude", "longitude").distinct().withColumn(
        "point_id", F.monotonically_increasing_id())
    spots = materialise(spots.select("point_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    places = table(spark, base_dir, "places")
    nearest = nearest_neighbours(
        spots, places.select("place_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")),
        1, cand_id="place_id").select("point_id", "place_id")
    where = spots.join(nearest, "point_id", "left")
    if zones:
        inside = containing_polygon(spots, table(spark, base_dir, "tz_zones"))
        where = where.join(inside.select("point_id", "zone_id"), "point_id", "left")
    listed = join_dimension(
        listed, where.drop("point_id").withColumnsRenamed({"lat": "latitude", "lon": "longitude"}),
        ["latitude", "longitude"])
    periods = _cut(listed, dated_values(
        places, table(spark, base_dir, "place_changes"), "place_id", "country"), "place_id")
    if zones:
        periods = _cut(periods, dated_values(
            table(spark, base_dir, "tz_zones"), table(spark, base_dir, "zone_changes"), "zone_id", "tz"),
            "zone_id")
    return periods


def station_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, each unbroken time with one position, country and time zone."""
    facts = ["latitude", "longitude", "country", "tz"]
    return joined_periods(_country_periods(spark, base_dir, zones=True), "city", facts).select(
        "city", "valid_from", "valid_to", *facts)


def _country_at(ts: Column) -> Column:
    """The period of a city's history that holds at ``ts``, as an array of none or one."""
    return F.filter("history", lambda one: (one["valid_from"] <= ts) & (
        one["valid_to"].isNull() | (one["valid_to"] > ts)))


def country_stats_by_borders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-month statistics under the borders of the time (then) and under today's (now).

    Readings are summed up once, by the pair of countries they count for, and
    these few summaries are merged for either side.
    """
    periods = joined_periods(_country_periods(spark, base_dir, zones=False), "city", ["country"])
    history = periods.groupBy("city").agg(
        F.collect_list(F.struct("valid_from", "valid_to", "country")).alias("history"),
        F.max_by("country", "valid_from").alias("now"))
    lines = archive.restrict_measures(table(spark, base_dir, "wide_lines"), NUMERIC_MEASURES)
    columns = archive.header_columns(lines).join(history, "city")
    cells = plausible(archive.unpivot_with_columns(archive.data_lines(lines), columns, ["history", "now"]))
    dated = cells.withColumn("held", _country_at(F.col("ts_utc"))).where(F.size("held") > 0)
    value = F.col("value")
    summaries = materialise(dated.groupBy(
        "measure", F.col("held")[0]["country"].alias("then"), "now",
        F.year("ts_utc").alias("year"), F.month("ts_utc").alias("month")).agg(
        F.count(value).alias("n"), F.min(value).alias("min"), F.max(value).alias("max"),
        F.avg(value).alias("mean"), (F.var_pop(value) * F.count(value)).alias("m2")))
    keys = ["measure", "country", "year", "month"]
    sides = [summaries.select(F.lit(side).alias("side"), "measure", F.col(side).alias("country"), "year", "month",
                              "n", "min", "max", "mean", "m2") for side in ("then", "now")]
    merged = merge_summaries(sides[0].unionByName(sides[1]), [*keys, "side"])
    found = merged.groupBy(*keys).agg(*(
        F.max(F.when(F.col("side") == side, F.col(name))).alias(f"{side}_{name}")
        for side in ("then", "now") for name in ("n", "min", "max", "avg", "std")))
    return found.fillna(0, ["then_n", "now_n"])


# Reference SQL (DuckDB dialect).
def _dated_sql(name: str, table_: str, changes: str, key: str, value: str) -> str:
    return f"""
{name} AS (
  SELECT {key}, since, lead(since) OVER (PARTITION BY {key} ORDER BY since) AS until, {value}
  FROM (SELECT {key}, TIMESTAMP '{_ALWAYS}' AS since, {value} FROM {table_}
        UNION ALL
        SELECT {key}, CAST(valid_from AS TIMESTAMP), arg_max({value}, change_id)
        FROM {changes} WHERE {key} IN (SELECT {key} FROM {table_}) GROUP BY 1, 2)
)"""


STATION_LISTS_CTE = f"""
listed_fields AS (
  SELECT try_cast(regexp_extract(file_name, '_([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\.csv$', 1) AS DATE) AS edition,
         list_transform(regexp_extract_all(line || ',', '("[^"]*(?:""[^"]*)*"|[^,]*),', 1),
           lambda f: CASE WHEN length(f) >= 2 AND left(f, 1) = '"' AND right(f, 1) = '"'
                     THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM station_lists l
  WHERE line_no > (SELECT min(line_no) FROM station_lists h WHERE h.file_name = l.file_name)
),
listed_values AS (
  SELECT edition, trim(fields[1], {ws_chars_sql()}) AS city,
         {PLAIN_DECIMAL_SQL.format(cell='fields[2]')} AS latitude,
         {PLAIN_DECIMAL_SQL.format(cell='fields[3]')} AS longitude
  FROM listed_fields WHERE edition IS NOT NULL
),
editions AS (
  SELECT edition, city, min(latitude) AS latitude, min(longitude) AS longitude FROM listed_values
  WHERE city <> '' AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
  GROUP BY 1, 2 HAVING count(DISTINCT (latitude, longitude)) = 1
)"""

STATION_LIST_INGEST_SQL = f"WITH {STATION_LISTS_CTE} SELECT * FROM editions"

# Every moment at which anything can change cuts a city's time; equal neighbours are joined.
_HISTORY_CTE = f"""{STATION_LISTS_CTE},
spots AS (SELECT DISTINCT latitude, longitude FROM editions),
spot_place AS (
  SELECT s.latitude, s.longitude, arg_min(p.place_id, ({haversine_sql(
      's.latitude', 's.longitude', 'p.latitude', 'p.longitude')}, p.place_id)) AS place_id
  FROM spots s, places p GROUP BY 1, 2
),
{_dated_sql('place_country', 'places', 'place_changes', 'place_id', 'country')},
{_dated_sql('zone_tz', 'tz_zones', 'zone_changes', 'zone_id', 'tz')},
spans AS (
  SELECT edition, CAST(edition AS TIMESTAMP) AS since,
         CAST(lead(edition) OVER (ORDER BY edition) AS TIMESTAMP) AS until
  FROM (SELECT DISTINCT edition FROM editions)
),
moments AS (
  SELECT since AS t FROM spans UNION SELECT since FROM place_country UNION SELECT since FROM zone_tz
),
slices AS (SELECT t, lead(t) OVER (ORDER BY t) AS t_end FROM moments)"""

_SPOT_ZONE_CTE = ZONE_CTE.replace("FROM stations s, zone_edges e", """FROM (
    SELECT row_number() OVER (ORDER BY latitude, longitude) AS station_id, latitude, longitude
    FROM spots) s, zone_edges e""")

STATION_HISTORY_SQL = f"""WITH {_HISTORY_CTE}, {_SPOT_ZONE_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY latitude, longitude) AS station_id FROM spots),
facts AS (
  SELECT e.city, l.t, l.t_end, e.latitude, e.longitude, c.country, z.tz
  FROM editions e JOIN spans s USING (edition)
  JOIN slices l ON l.t >= s.since AND (s.until IS NULL OR l.t < s.until)
  JOIN numbered n USING (latitude, longitude)
  LEFT JOIN spot_place p USING (latitude, longitude)
  LEFT JOIN place_country c ON c.place_id = p.place_id AND c.since <= l.t AND (c.until IS NULL OR c.until > l.t)
  LEFT JOIN zone_of o ON o.station_id = n.station_id
  LEFT JOIN zone_tz z ON z.zone_id = o.zone_id AND z.since <= l.t AND (z.until IS NULL OR z.until > l.t)
),
marked AS (
  SELECT *, CASE WHEN lag(t_end) OVER w = t AND lag((latitude, longitude, country, tz)) OVER w
                      IS NOT DISTINCT FROM (latitude, longitude, country, tz) THEN 0 ELSE 1 END AS begun
  FROM facts WINDOW w AS (PARTITION BY city ORDER BY t)
),
runs AS (SELECT *, sum(begun) OVER (PARTITION BY city ORDER BY t) AS run FROM marked)
SELECT city, min(t) AS valid_from, arg_max(coalesce(t_end, TIMESTAMP '9999-01-01'), t) AS valid_to,
       any_value(latitude) AS latitude, any_value(longitude) AS longitude,
       any_value(country) AS country, any_value(tz) AS tz
FROM runs GROUP BY city, run"""
STATION_HISTORY_SQL = f"""SELECT city, valid_from, nullif(valid_to, TIMESTAMP '9999-01-01') AS valid_to,
       latitude, longitude, country, tz FROM ({STATION_HISTORY_SQL})"""

COUNTRY_STATS_BY_BORDERS_SQL = f"""WITH {_HISTORY_CTE}, {ARCHIVE_CELLS_CTE},
cleaned AS (
  SELECT measure, city, ts_utc, {CLEANED_VALUE_SQL.format(cell='cell', measure='measure')} AS value
  FROM cells WHERE measure IN ('temperature', 'pressure', 'humidity')
),
held AS (
  SELECT e.city, greatest(s.since, c.since) AS since, least(s.until, c.until) AS until, c.country
  FROM editions e JOIN spans s USING (edition) JOIN spot_place p USING (latitude, longitude)
  JOIN place_country c ON c.place_id = p.place_id AND (s.until IS NULL OR c.since < s.until)
                      AND (c.until IS NULL OR c.until > s.since)
),
latest AS (SELECT city, arg_max((country, 1), since)[1] AS country FROM held GROUP BY 1),
both_kinds AS (
  SELECT v.measure, h.country AS then_country, l.country AS now_country, year(ts_utc) AS year,
         month(ts_utc) AS month, v.value
  FROM cleaned v JOIN held h ON h.city = v.city AND h.since <= v.ts_utc AND (h.until IS NULL OR v.ts_utc < h.until)
  JOIN latest l ON l.city = v.city
  WHERE {WITHIN_LIMITS_SQL.format(value='v.value', measure='v.measure')}
),
rows AS (
  SELECT measure, then_country AS country, year, month, value AS a, NULL AS b FROM both_kinds
  UNION ALL SELECT measure, now_country, year, month, NULL, value FROM both_kinds
)
SELECT measure, country, year, month,
       count(a) AS then_n, min(a) AS then_min, max(a) AS then_max, avg(a) AS then_avg, stddev_samp(a) AS then_std,
       count(b) AS now_n, min(b) AS now_min, max(b) AS now_max, avg(b) AS now_avg, stddev_samp(b) AS now_std
FROM rows GROUP BY 1, 2, 3, 4"""
