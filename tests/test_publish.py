"""Writers and publishing jobs: round trips through files in a fresh folder."""

import glob
import json

from pyspark.sql import functions as F

from oracle import diff
from stratus.plans import clear_sky, exports, feed, geo, monthly, publish, seasonal, unified
from stratus.plans.common import STATION_DIMENSION


def test_clear_cities_single_ordered_file(spark, data_root, scratch):
    base = f"{data_root}/sf0.1"
    out = f"{scratch}/q1"
    publish.publish_clear_cities(spark, base, out)
    parts = glob.glob(f"{out}/part-*.json")
    assert len(parts) == 1
    rows = [json.loads(line) for line in open(parts[0])]
    assert [r["year"] for r in rows] == sorted(r["year"] for r in rows)
    want = {r.year: r.cities for r in clear_sky.clear_cities_by_year(spark, base).collect()}
    assert {r["year"]: r["cities"] for r in rows} == want


def test_gap_ranking_one_output_per_country_in_rank_order(spark, data_root, scratch):
    base = f"{data_root}/sf0.1"
    out = f"{scratch}/q3"
    publish.publish_gap_ranking(spark, base, out)
    ranking = seasonal.gap_ranking_export(spark, base).collect()
    countries = {r.country for r in ranking}
    folders = glob.glob(f"{out}/country=*")
    assert len(folders) == len(countries)
    for folder in folders:
        rows = [json.loads(line) for f in sorted(glob.glob(f"{folder}/part-*.json"))
                for line in open(f)]
        assert [r["rank"] for r in rows] == sorted(r["rank"] for r in rows)
        for r in rows:
            assert set(r["value"]) == {"_1", "_2"}


def _written_rows(folder: str) -> list[dict]:
    return [json.loads(line) for path in sorted(glob.glob(f"{folder}/part-*.json"))
            for line in open(path)]


def test_monthly_stats_runs_are_kept_apart(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    out = f"{scratch}/q2"
    for run in ("first", "second", "first"):
        publish.publish_monthly_stats(spark, base, out, run)
    want = exports.monthly_stats_export(spark, base).groupBy("measure").count().collect()
    for run in ("first", "second"):
        for measure, count in want:
            ids = [r["ID"] for r in _written_rows(f"{out}/run_id={run}/measure={measure}")]
            assert ids == sorted(ids) and len(ids) == count


def test_decimal_stats_have_one_output_per_measure(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    publish.publish_decimal_stats(spark, base, scratch, "r", ["temperature", "humidity"])
    rows = _written_rows(f"{scratch}/run_id=r/measure=temperature")
    want = monthly.country_monthly_stats_decimal(spark, base).collect()
    assert [(r["country"], r["year"], r["month"]) for r in rows] == sorted(
        (r.country, r.year, r.month) for r in want)
    assert _written_rows(f"{scratch}/run_id=r/measure=humidity")


def test_jobs_join_the_stored_station_dimension(spark, data_root, scratch):
    base, out = f"{data_root}/odd", f"{scratch}/dimension"
    derived = geo.station_countries(spark, base).collect()
    geo.store_station_dimension(spark, f"{data_root}/sf0.001", out)
    geo.store_station_dimension(spark, base, out)
    spark.conf.set(STATION_DIMENSION, out)
    try:
        joined = geo.station_countries(spark, base)
        assert sorted(joined.collect()) == sorted(derived)
        assert out in joined.inputFiles()[0]
    finally:
        spark.conf.unset(STATION_DIMENSION)


def test_latest_values_merged_in_increments_equal_one_pass(spark, data_root, scratch):
    base = f"{data_root}/sf0.01"
    valid = feed.feed_ingest(spark, base)
    store, extremes = f"{scratch}/latest", f"{scratch}/extremes"
    # Three increments in arrival order, the last one carrying late corrections.
    for lo, hi in [(0, 1_020_000), (1_020_000, 1_040_000), (1_040_000, 10**12)]:
        part = valid.where((F.col("msg_id") >= lo) & (F.col("msg_id") < hi))
        publish.update_daily_extremes(part, store, extremes)
    got = spark.read.parquet(store).select(
        "station_id", "measure", "observed_at", "msg_id", "received_at", "value", "description")
    want = feed.feed_latest_values(spark, base)
    assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
    want = feed.feed_daily_extremes(spark, base)
    got = spark.read.parquet(extremes).select(*want.columns)
    assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_documents_of_all_collections_parse(spark, data_root, scratch):
    base = f"{data_root}/sf0.1"
    publish.publish_documents(spark, base, scratch)
    read = {name: [json.loads(line) for path in glob.glob(f"{scratch}/collection={name}/part-*")
                   for line in open(path, encoding="utf-8")] for name in ("query1", "query2", "query3")}
    cities = {r.year: sorted(r.cities) for r in clear_sky.clear_cities_by_year(spark, base).collect()}
    assert {one["year"]: sorted(one["cities"]) for one in read["query1"]} == cities and cities
    stats = {(r.measure, r.ID): r.value for r in exports.monthly_stats_export(spark, base).collect()}
    assert {(one["measure"], one["ID"]): one["value"] for one in read["query2"]} == stats
    ranking = {r.ID: r.value.asDict() for r in seasonal.gap_ranking_export(spark, base).collect()}
    assert {one["ID"]: one["value"] for one in read["query3"]} == ranking and ranking


def test_report_lines_and_the_ranking_of_one_country(spark, data_root):
    base = f"{data_root}/sf0.1"
    ranking = seasonal.seasonal_gap_ranking(spark, base).collect()
    lines = {(r.country, r.rank): r.line for r in seasonal.gap_ranking_report(spark, base).collect()}
    assert lines == {(r.country, r.rank): f"{r.rank}-{r.city}: {r.gap!r}, (2016 position: {r.prev_rank})"
                     for r in ranking if r.rank <= 3}
    countries = [r.country for r in ranking]
    for name in (*sorted(set(countries))[:2], "Nowhere"):
        assert sorted(seasonal.country_gap_ranking(spark, base, name).collect()) == sorted(
            r for r in ranking if r.country == name)
    busiest = min(set(countries), key=lambda name: (-countries.count(name), name))
    assert {r.country for r in seasonal.country_gap_ranking(spark, base).collect()} == {busiest}


def test_unified_store_holds_the_series(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    for _ in range(2):  # written again, it replaces itself
        publish.build_unified_store(spark, base, f"{scratch}/unified")
    want = unified.unified_hourly_observations(spark, base)
    got = spark.read.parquet(f"{scratch}/unified").select(*want.columns)
    assert not diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])
