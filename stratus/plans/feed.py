"""Batch jobs over the live station feed.

Each job reads the delivered messages as a table; the streaming versions of
ingest, redelivery removal and hourly windows live in ``stratus.streaming``
and produce the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import CLEAR_LABEL, NUMERIC_MEASURES
from stratus.functions.timefns import as_utc_instant, hour_start
from stratus.operators import feed, stats
from stratus.operators.joins import join_dimension
from stratus.plans.archive import PLAIN_DECIMAL_SQL, WITHIN_LIMITS_SQL, ws_chars_sql
from stratus.plans.common import station_dim, table
from stratus.plans.geo import NEAREST_PLACE_CTE

# Delay and silence thresholds, in seconds and hours.
LATE_SECONDS = 3600
VERY_LATE_SECONDS = 86400
SILENCE_HOURS = 3
JUMP_KELVIN = 10.0
JUMP_WINDOW_HOURS = 2
# Lateness accepted after an hourly window closes (hours).
WINDOW_LATENESS_HOURS = 2
DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# Relative standard deviation of the distinct-station sketch.
ACTIVE_STATIONS_RSD = 0.01


def _readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "readings")


def _stations(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "stations")


def feed_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid feed messages, once each, in the store's shape."""
    return feed.valid_messages(_readings(spark, base_dir), _stations(spark, base_dir))


def valid_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid feed messages in the store's shape, redeliveries included."""
    return feed.valid_deliveries(_readings(spark, base_dir), _stations(spark, base_dir))


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages failing validation, once each, with the first failing check."""
    checked = feed.validate(_readings(spark, base_dir).dropDuplicates(["msg_id"]),
                            _stations(spark, base_dir))
    return feed.quarantine_shape(checked)


def feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct message once, unchanged."""
    return _readings(spark, base_dir).dropDuplicates(["msg_id"])


def feed_latest_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed store: per station, measure and observation time, the latest correction."""
    return feed.latest_values(valid_deliveries(spark, base_dir))


def feed_hourly_means(spark: SparkSession, base_dir: str,
                      lateness_hours: int = WINDOW_LATENESS_HOURS) -> DataFrame:
    """Hourly windows per station and measure on observation time, late data bounded."""
    valid = valid_deliveries(spark, base_dir).where(F.col("measure").isin(*NUMERIC_MEASURES))
    return hourly_means_of(valid, lateness_hours)


def hourly_means_of(valid: DataFrame, lateness_hours: int = WINDOW_LATENESS_HOURS) -> DataFrame:
    h = hour_start("observed_at")
    closes = F.timestamp_add("HOUR", F.lit(lateness_hours + 1), h)
    counted = valid.withColumn("hour_start", h).where(F.col("received_at") <= closes)
    latest = feed.latest_values(counted.drop("hour_start")).withColumn(
        "hour_start", hour_start("observed_at"))
    return latest.groupBy("station_id", "measure", "hour_start").agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min"),
        F.max("value").alias("max"), F.avg("value").alias("mean"))


def feed_late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and observation day: messages, late, very late and the largest delay."""
    valid = feed_ingest(spark, base_dir)
    delay = feed.delay_seconds()
    return valid.groupBy("station_id", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(delay > LATE_SECONDS).alias("late"),
        F.count_if(delay > VERY_LATE_SECONDS).alias("very_late"),
        F.max(F.floor(delay)).cast("long").alias("max_delay_s"))


def feed_station_silence(spark: SparkSession, base_dir: str,
                         hours: float = SILENCE_HOURS) -> DataFrame:
    """Gaps of more than ``hours`` between consecutive observation times of a station."""
    return silences(valid_deliveries(spark, base_dir), hours)


def silences(valid: DataFrame, hours: float = SILENCE_HOURS) -> DataFrame:
    """Gaps of more than ``hours`` between the (station_id, observed_at) of a station.

    Time is cut into spans of ``hours``. No silence fits into a span, so the first
    and last time in each span tell them all, and only those are put in order.
    """
    span = max(int(hours * 3_600_000_000), 1)
    micros = F.unix_micros(as_utc_instant("observed_at"))
    spans = valid.groupBy("station_id", (micros - F.pmod(micros, F.lit(span))).alias("span")).agg(
        F.min("observed_at").alias("silent_to"), F.max("observed_at").alias("last"))
    in_time = Window.partitionBy("station_id").orderBy("span")
    gap_h = feed.delay_seconds("silent_to", "silent_from") / 3600.0
    return spans.withColumn("silent_from", F.lag("last").over(in_time)).where(gap_h > hours).select(
        "station_id", "silent_from", "silent_to", gap_h.alias("hours"))


def feed_daily_clear_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and day, the share of sky reports that say the sky is clear."""
    latest = feed_latest_values(spark, base_dir).where(F.col("measure") == "weather_description")
    grouped = latest.groupBy("station_id", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("description") == CLEAR_LABEL).alias("clear"))
    return grouped.withColumn("share", F.col("clear") / F.col("reports"))


def feed_daily_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily min and max temperature per station and when each was first reached."""
    return daily_extremes_of(feed_latest_values(spark, base_dir))


def daily_extremes_of(latest: DataFrame) -> DataFrame:
    temps = latest.where(F.col("measure") == "temperature")
    return temps.groupBy("station_id", F.to_date("observed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.min_by("observed_at", F.struct("value", "observed_at")).alias("min_at"),
        F.min_by("observed_at", F.struct(-F.col("value"), F.col("observed_at"))).alias("max_at"))


def feed_country_monthly_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Country-month statistics of each numeric measure from the feed's latest values."""
    latest = feed_latest_values(spark, base_dir).where(F.col("measure").isin(*NUMERIC_MEASURES))
    dim = station_dim(spark, base_dir, country=True).select("station_id", "country")
    with_country = join_dimension(latest, dim, "station_id", "left")
    return stats.monthly_stats(with_country, ["measure", "country"], ts="observed_at")


def monthly_stats_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country-month's feed statistics as known when the month closed, and today's.

    The closing version knows the messages received before the next month
    began, so a correction that came later leaves the older value in it.
    """
    valid = valid_deliveries(spark, base_dir).where(F.col("measure").isin(*NUMERIC_MEASURES))
    arrival = F.struct("received_at", "msg_id")
    closes = F.add_months(F.trunc("observed_at", "month"), 1).cast("timestamp_ntz")
    versions = valid.groupBy("station_id", "measure", "observed_at").agg(
        F.max_by("value", F.when(F.col("received_at") < closes, arrival)).alias("closing"),
        F.max_by("value", arrival).alias("final"))
    dim = station_dim(spark, base_dir, country=True).select("station_id", "country")
    rows = stats.with_year_month(join_dimension(versions, dim, "station_id", "left"), "observed_at")
    keys = ["measure", "country", "year", "month"]
    names = ["n", "min", "max", "avg", "std"]
    return rows.groupBy(*keys).agg(*[
        column.alias(f"{version}_{name}") for version in ("closing", "final")
        for name, column in zip(names, stats.summary_aggs(version))])


def feed_jump_alerts(spark: SparkSession, base_dir: str, jump: float = JUMP_KELVIN,
                     window_hours: float = JUMP_WINDOW_HOURS) -> DataFrame:
    """Temperatures more than ``jump`` K from the station's previous reading within the window."""
    temps = feed_latest_values(spark, base_dir).where(F.col("measure") == "temperature").select(
        "station_id", "observed_at", "value")
    paired = feed.with_previous(temps, "station_id", "observed_at", ["value"])
    within = feed.delay_seconds("observed_at", "prev_observed_at") <= window_hours * 3600
    diff = F.col("value") - F.col("prev_value")
    return paired.where(F.col("prev_observed_at").isNotNull() & within & (F.abs(diff) > jump)).select(
        "station_id", "observed_at", "value", "prev_observed_at", "prev_value", diff.alias("jump"))


def feed_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate delivery-delay quantiles per day of arrival."""
    valid = feed_ingest(spark, base_dir).select(
        F.to_date("received_at").alias("day"), feed.delay_seconds().alias("delay"))
    return stats.approx_quantiles(valid, ["day"], "delay", DELAY_QUANTILES,
                                  count_name="messages")


def approx_active_stations_per_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per observation hour (HyperLogLog++)."""
    valid = valid_deliveries(spark, base_dir)
    return valid.groupBy(hour_start("observed_at").alias("hour_start")).agg(
        F.approx_count_distinct("station_id", ACTIVE_STATIONS_RSD).cast("double")
        .alias("stations_est"))


# Reference SQL (DuckDB dialect) for the feed jobs.
_WS = ws_chars_sql()
_VALUE = PLAIN_DECIMAL_SQL.format(cell="value_text")
_MEASURE = f"lower(trim(r.measure, {_WS}))"
FEED_CHECKED_CTE = f"""
r AS (SELECT DISTINCT * FROM readings),
k AS (SELECT DISTINCT station_id AS known_id FROM stations WHERE station_id IS NOT NULL),
v AS (
  SELECT r.*, {_MEASURE} AS m, {_VALUE} AS val,
    CASE WHEN r.station_id IS NULL THEN 'no_station'
         WHEN k.known_id IS NULL THEN 'unknown_station'
         WHEN r.measure IS NULL OR {_MEASURE} NOT IN
              ('temperature', 'pressure', 'humidity', 'weather_description') THEN 'bad_measure'
         WHEN observed_at IS NULL OR observed_at < TIMESTAMP '2010-01-01 00:00:00'
              OR observed_at > received_at THEN 'bad_time'
         WHEN value_text IS NULL OR trim(value_text, {_WS}) = '' THEN 'no_value'
         WHEN {_MEASURE} <> 'weather_description' AND {_VALUE} IS NULL THEN 'bad_value'
         WHEN {_MEASURE} <> 'weather_description'
              AND NOT {WITHIN_LIMITS_SQL.format(value=_VALUE, measure=_MEASURE)} THEN 'out_of_range'
    END AS reason
  FROM r LEFT JOIN k ON k.known_id = r.station_id
),
valid AS (
  SELECT msg_id, station_id, m AS measure, observed_at, received_at,
         CASE WHEN m <> 'weather_description' THEN val END AS value,
         CASE WHEN m = 'weather_description' THEN value_text END AS description
  FROM v WHERE reason IS NULL
),
latest AS (
  SELECT station_id, measure, observed_at, msg_id, received_at, value, description FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, measure, observed_at
                                 ORDER BY received_at DESC, msg_id DESC) AS rn
    FROM valid) WHERE rn = 1
)"""

FEED_INGEST_SQL = f"WITH {FEED_CHECKED_CTE} SELECT * FROM valid"

FEED_QUARANTINE_SQL = f"""WITH {FEED_CHECKED_CTE}
SELECT msg_id, station_id, measure, observed_at, received_at, value_text, reason
FROM v WHERE reason IS NOT NULL"""

FEED_DEDUP_SQL = "SELECT DISTINCT * FROM readings"

FEED_LATEST_VALUES_SQL = f"WITH {FEED_CHECKED_CTE} SELECT * FROM latest"

_DELAY = "((epoch_us(received_at) - epoch_us(observed_at)) / 1e6)"

FEED_LATE_ARRIVALS_SQL = f"""WITH {FEED_CHECKED_CTE}
SELECT station_id, CAST(observed_at AS DATE) AS day, count(*) AS messages,
       count(*) FILTER (WHERE {_DELAY} > 3600) AS late,
       count(*) FILTER (WHERE {_DELAY} > 86400) AS very_late,
       CAST(max(floor({_DELAY})) AS BIGINT) AS max_delay_s
FROM valid GROUP BY 1, 2"""

FEED_DAILY_CLEAR_SHARE_SQL = f"""WITH {FEED_CHECKED_CTE}
SELECT station_id, CAST(observed_at AS DATE) AS day, count(*) AS reports,
       count(*) FILTER (WHERE description = 'sky is clear') AS clear,
       count(*) FILTER (WHERE description = 'sky is clear') / count(*) AS share
FROM latest WHERE measure = 'weather_description' GROUP BY 1, 2"""

FEED_DAILY_EXTREMES_SQL = f"""WITH {FEED_CHECKED_CTE}
SELECT station_id, CAST(observed_at AS DATE) AS day, count(*) AS readings,
       min(value) AS min, max(value) AS max,
       min(observed_at) FILTER (WHERE value = mn) AS min_at,
       min(observed_at) FILTER (WHERE value = mx) AS max_at
FROM (SELECT *, min(value) OVER w AS mn, max(value) OVER w AS mx FROM latest
      WHERE measure = 'temperature'
      WINDOW w AS (PARTITION BY station_id, CAST(observed_at AS DATE)))
GROUP BY 1, 2"""

FEED_STATION_SILENCE_SQL = f"""WITH {FEED_CHECKED_CTE},
t AS (SELECT DISTINCT station_id, observed_at FROM valid),
p AS (SELECT station_id, lag(observed_at) OVER (PARTITION BY station_id ORDER BY observed_at)
             AS silent_from, observed_at AS silent_to FROM t)
SELECT station_id, silent_from, silent_to,
       (epoch_us(silent_to) - epoch_us(silent_from)) / 3.6e9 AS hours
FROM p WHERE silent_from IS NOT NULL
  AND (epoch_us(silent_to) - epoch_us(silent_from)) / 3.6e9 > 3"""

FEED_JUMP_ALERTS_SQL = f"""WITH {FEED_CHECKED_CTE},
p AS (SELECT station_id, observed_at, value,
             lag(observed_at) OVER w AS prev_observed_at, lag(value) OVER w AS prev_value
      FROM latest WHERE measure = 'temperature'
      WINDOW w AS (PARTITION BY station_id ORDER BY observed_at))
SELECT station_id, observed_at, value, prev_observed_at, prev_value, value - prev_value AS jump
FROM p WHERE prev_observed_at IS NOT NULL
  AND epoch_us(observed_at) - epoch_us(prev_observed_at) <= CAST(7200000000 AS BIGINT)
  AND abs(value - prev_value) > 10"""

FEED_HOURLY_MEANS_SQL = f"""WITH {FEED_CHECKED_CTE},
counted AS (
  SELECT *, date_trunc('hour', observed_at) AS hour_start FROM valid
  WHERE measure <> 'weather_description'
    AND received_at <= date_trunc('hour', observed_at) + INTERVAL 3 HOUR
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_id, measure, observed_at
                                              ORDER BY received_at DESC, msg_id DESC) AS rn
                 FROM counted) WHERE rn = 1
)
SELECT station_id, measure, hour_start, count(*) AS readings, min(value) AS min,
       max(value) AS max, avg(value) AS mean
FROM last GROUP BY 1, 2, 3"""

FEED_COUNTRY_MONTHLY_STATS_SQL = f"""WITH {FEED_CHECKED_CTE}, {NEAREST_PLACE_CTE}
SELECT l.measure, co.country, year(l.observed_at) AS year, month(l.observed_at) AS month,
       count(*) AS n, min(value) AS min, max(value) AS max, avg(value) AS avg,
       stddev_samp(value) AS std
FROM latest l LEFT JOIN country_of co USING (station_id)
WHERE l.measure <> 'weather_description' GROUP BY ALL"""

MONTHLY_STATS_REVISIONS_SQL = f"""WITH {FEED_CHECKED_CTE}, {NEAREST_PLACE_CTE},
closing AS (
  SELECT * FROM valid
  WHERE received_at < date_trunc('month', observed_at) + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY station_id, measure, observed_at
                             ORDER BY received_at DESC, msg_id DESC) = 1
)
SELECT l.measure, co.country, year(l.observed_at) AS year, month(l.observed_at) AS month,
       count(c.value) AS closing_n, min(c.value) AS closing_min, max(c.value) AS closing_max,
       avg(c.value) AS closing_avg, stddev_samp(c.value) AS closing_std,
       count(*) AS final_n, min(l.value) AS final_min, max(l.value) AS final_max,
       avg(l.value) AS final_avg, stddev_samp(l.value) AS final_std
FROM latest l LEFT JOIN country_of co USING (station_id)
LEFT JOIN closing c ON c.station_id = l.station_id AND c.measure = l.measure
                   AND c.observed_at = l.observed_at
WHERE l.measure <> 'weather_description' GROUP BY ALL"""
