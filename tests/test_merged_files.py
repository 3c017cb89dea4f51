"""Merged wide files from hand-made block files. All names and readings are made up."""

import glob

from stratus.plans.merged_files import merged_lines, merged_wide_files, write_merged_files
from stratus.sources.tables import SCHEMAS

FILES = {
    "temperature_2.csv": [
        "datetime,New_Town,Alpha",
        "2017-03-01 01:00:00,281.5,999",
        "2017-03-01 00:00:00, 285123 ,280.0"],
    "temperature_1.csv": [
        "datetime,Gamma,Alpha",
        "2017-03-01 00:00:00,,279.25",
        "2017-03-01 02:00:00,abc,"],
    "weather_description_1.csv": [
        "datetime,New Town,Alpha",
        '2017-03-01 00:00:00,"fog, then ""sun""",  '],
}

MERGED = {
    "temperature": [
        "datetime,Alpha,Gamma,New_Town",
        "2017-03-01 00:00:00,279.25,,285.123",
        "2017-03-01 01:00:00,,,281.5",
        "2017-03-01 02:00:00,,,"],
    "weather_description": [
        "datetime,Alpha,New Town",
        '2017-03-01 00:00:00,,"fog, then ""sun"""'],
}


def archive_lines(spark):
    return spark.createDataFrame(
        [(name, i, text) for name, texts in FILES.items() for i, text in enumerate(texts, 1)],
        SCHEMAS["wide_lines"])


def test_blocks_merge_into_one_file_per_measure(spark):
    got = {}
    for row in merged_lines(archive_lines(spark)).orderBy("measure", "line_no").collect():
        got.setdefault(row.measure, []).append(row.line)
        assert row.line_no == len(got[row.measure])
    assert got == MERGED


def test_files_hold_the_lines_in_order(spark, scratch):
    archive_lines(spark).write.parquet(f"{scratch}/wide_lines.parquet")
    write_merged_files(spark, scratch, f"{scratch}/merged")
    for measure, lines in MERGED.items():
        [path] = glob.glob(f"{scratch}/merged/measure={measure}/part-*")
        with open(path) as file:
            assert file.read().splitlines() == lines


def test_merged_archive_has_a_field_for_every_city(spark, data_root):
    lines = merged_wide_files(spark, f"{data_root}/odd").where("measure = 'pressure'")
    counts = {row.line.count(",") for row in lines.collect()}
    assert len(counts) == 1
