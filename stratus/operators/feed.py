"""The live station feed: validation, redelivery removal and latest-value upsert.

A message is valid when its station is known, its measure (trimmed and
lower-cased) is one of the four, its observation time is set, not before
2010-01-01 and not after arrival, and its value is usable: numeric text that
reads as a finite plain decimal within the measure's limits, or a non-blank
description. The first failing check names the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import (
    ALL_MEASURES,
    DESCRIPTION_MEASURE,
    NUMERIC_MEASURES,
    normalise_measure,
    plain_decimal,
    trim_ws,
    within_limits,
)
from stratus.functions.timefns import seconds_between
from stratus.operators.joins import join_dimension

# Earliest plausible observation time; earlier ones come from clock resets.
EARLIEST_OBSERVATION = "2010-01-01 00:00:00"

REASONS = ("no_station", "unknown_station", "bad_measure", "bad_time", "no_value",
           "bad_value", "out_of_range")


def known_stations(stations: DataFrame) -> DataFrame:
    return stations.select("station_id").where(F.col("station_id").isNotNull()).distinct().select(
        "station_id", F.lit(True).alias("_known"))


def validate(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings with normalised ``norm_measure``, parsed ``value`` and ``reason``.

    ``reason`` is NULL for a valid message.
    """
    checked = join_dimension(readings, known_stations(stations), "station_id", "left")
    measure = normalise_measure("measure")
    numeric = measure.isin(*NUMERIC_MEASURES)
    value = F.when(numeric, plain_decimal("value_text"))
    blank = F.col("value_text").isNull() | (trim_ws("value_text") == "")
    earliest = F.lit(EARLIEST_OBSERVATION).cast("timestamp_ntz")
    reason = (
        F.when(F.col("station_id").isNull(), "no_station")
        .when(F.col("_known").isNull(), "unknown_station")
        .when(~measure.isin(*ALL_MEASURES) | measure.isNull(), "bad_measure")
        .when(F.col("observed_at").isNull() | (F.col("observed_at") < earliest)
              | (F.col("observed_at") > F.col("received_at")), "bad_time")
        .when(value.isNull() & blank, "no_value")
        .when(numeric & value.isNull(), "bad_value")
        .when(numeric & ~within_limits(value, measure), "out_of_range"))
    return checked.withColumn("norm_measure", measure).withColumn(
        "value", value).withColumn("reason", reason).drop("_known")


def valid_deliveries(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Valid messages in the store's shape, once for each time they were delivered.

    Jobs that repeated rows don't change start here and save a shuffle of the feed.
    """
    return store_shape(validate(readings, stations).where(F.col("reason").isNull()))


def valid_messages(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """One row per valid msg_id in the store's shape."""
    return valid_deliveries(readings.dropDuplicates(["msg_id"]), stations)


def store_shape(checked: DataFrame) -> DataFrame:
    is_desc = F.col("norm_measure") == DESCRIPTION_MEASURE
    return checked.select(
        "msg_id", "station_id", F.col("norm_measure").alias("measure"), "observed_at",
        "received_at", "value", F.when(is_desc, F.col("value_text")).alias("description"))


def quarantine_shape(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "msg_id", "station_id", "measure", "observed_at", "received_at", "value_text", "reason")


def latest_values(valid: DataFrame) -> DataFrame:
    """Per station, measure and observation time, the latest arrival (then larger msg_id)."""
    winner = F.max_by(F.struct("msg_id", "received_at", "value", "description"),
                      F.struct("received_at", "msg_id"))
    return valid.groupBy("station_id", "measure", "observed_at").agg(winner.alias("w")).select(
        "station_id", "measure", "observed_at", F.col("w.msg_id").alias("msg_id"),
        F.col("w.received_at").alias("received_at"), F.col("w.value").alias("value"),
        F.col("w.description").alias("description"))


def delay_seconds(received: Column | str = "received_at",
                  observed: Column | str = "observed_at") -> Column:
    return seconds_between(observed, received)


def with_previous(df: DataFrame, key: str, ts: str, carry: list[str]) -> DataFrame:
    """Each row with the previous row of its key in ``ts`` order (``prev_*`` columns).

    Rows are first ordered within (key, UTC day) buckets; the first row of a
    bucket takes the last row of the key's previous non-empty bucket. No task
    ever holds more than one key-day of rows plus one summary row per
    key-day, so a station sending a third of all messages is still spread
    over many tasks. ``ts`` must be unique within a key.
    """
    day = F.to_date(ts)
    rows = df.withColumn("_day", day)
    inner = Window.partitionBy(key, "_day").orderBy(ts)
    cols = [ts] + carry
    rows = rows.select("*", *[F.lag(c).over(inner).alias(f"prev_{c}") for c in cols])
    last = df.withColumn("_day", day).groupBy(key, "_day").agg(
        F.max_by(F.struct(*cols), F.col(ts)).alias("_last"))
    by_day = Window.partitionBy(key).orderBy("_day")
    prev_last = last.select(key, "_day", F.lag("_last").over(by_day).alias("_pl"))
    joined = rows.join(prev_last, [key, "_day"], "left")
    out = [F.coalesce(F.col(f"prev_{c}"), F.when(F.col(f"prev_{ts}").isNull(), F.col(f"_pl.{c}")))
           .alias(f"prev_{c}") for c in cols]
    keep = [c for c in df.columns]
    return joined.select(*keep, *out)
