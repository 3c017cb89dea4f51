"""The archive's block files, cleaned and merged into one wide CSV file per measure.

Every merged file has a column for each city found in its measure's headers and
a line for each time found in its data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import (
    DESCRIPTION_MEASURE,
    cleaned_value,
    is_repair_candidate,
    repaired_text,
    trim_ws,
    within_limits,
)
from stratus.plans.common import table
from stratus.session import materialise, run_folder
from stratus.sinks.writers import write_text_by_key
from stratus.sources import archive


def _csv_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.contains(",") | text.contains('"'), quoted).otherwise(text)


def _clean_text() -> Column:
    """A cell's text for the merged file, NULL if the cell doesn't count."""
    number = F.when(is_repair_candidate("cell", "measure"), repaired_text("cell", "measure")
                    ).otherwise(trim_ws("cell"))
    return F.when(F.col("measure") == DESCRIPTION_MEASURE,
                  F.when(trim_ws("cell") != "", F.col("cell"))).when(
        within_limits(cleaned_value("cell", "measure"), "measure"), number)


def merged_lines(lines: DataFrame) -> DataFrame:
    """The lines of the merged files: measure, line_no (1 is the header) and line.

    Of several cells for one city and time, the first by file, line and column
    counts. A line is put together from its filled fields alone, with as many
    commas before each as there are columns since the last.
    """
    columns = archive.header_columns(lines)
    names = materialise(columns.groupBy("measure").agg(
        F.sort_array(F.collect_set("city")).alias("cities")))
    places = names.select("measure", F.posexplode("cities").alias("place", "city"))
    cells = archive.unpivot_with_columns(
        archive.dealt_by_time(archive.data_lines(lines)), columns.join(places, ["measure", "city"]), ["place"])

    text = _clean_text()
    first = F.when(text.isNotNull(), F.struct("file_name", "line_no", "col_no"))
    fields = cells.groupBy("measure", "ts_utc", "place").agg(F.min_by(text, first).alias("text"))
    filled = F.when(F.col("text").isNotNull(),
                    F.struct("place", _csv_field(F.col("text")).alias("text")))
    hours = fields.groupBy("measure", "ts_utc").agg(
        F.sort_array(F.collect_list(filled)).alias("filled"))

    def after_commas(field: Column, i: Column) -> Column:
        last = F.coalesce(F.get("filled", i - 1)["place"], F.lit(-1))
        return F.concat(F.repeat(F.lit(","), field["place"] - last), field["text"])

    last = F.coalesce(F.get("filled", F.size("filled") - 1)["place"], F.lit(-1))
    data = hours.join(names, "measure").select("measure", "ts_utc", F.concat(
        F.col("ts_utc").cast("string"),
        F.array_join(F.transform("filled", after_commas), ""),
        F.repeat(F.lit(","), F.size("cities") - 1 - last)).alias("line"))
    data = materialise(data)
    # Only the times are numbered in order; the wide lines join their numbers.
    numbers = data.select("measure", "ts_utc").withColumn("line_no", F.row_number().over(
        Window.partitionBy("measure").orderBy("ts_utc")).cast("long") + 1)

    def heading(city: Column) -> Column:
        return _csv_field(F.when(F.col("measure") == DESCRIPTION_MEASURE, city).otherwise(
            F.replace(city, F.lit(" "), F.lit("_"))))

    header = names.select("measure", F.lit(1).cast("long").alias("line_no"), F.concat_ws(
        ",", F.lit(archive.HEADER_FIELD), F.transform("cities", heading)).alias("line"))
    return header.unionByName(
        data.join(numbers, ["measure", "ts_utc"]).select("measure", "line_no", "line"))


def write_merged_files(spark: SparkSession, base_dir: str, out: str) -> DataFrame:
    """Write one CSV file per measure under ``out`` and return the files' lines."""
    lines = merged_lines(table(spark, base_dir, "wide_lines"))
    write_text_by_key(lines, out, "measure", "line", ["line_no"])
    return lines


def merged_wide_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The merged CSV files, written to a new folder, line by line."""
    return write_merged_files(spark, base_dir, run_folder(spark, "merged-files"))
