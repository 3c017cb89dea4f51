"""Jobs over the raw archive: reshaping, binding and header checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import NUMERIC_MEASURES, WHITESPACE, measure_of_file, trim_ws
from stratus.operators import binding
from stratus.plans.common import bound_readings, table
from stratus.sources import archive


def unpivot_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every archive cell as a long row: file, line, column, hour, city, measure, cell, value."""
    return archive.unpivot_archive(table(spark, base_dir, "wide_lines"))


def bound_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric readings with a value, attached to their station by column name."""
    cells = bound_readings(spark, base_dir, NUMERIC_MEASURES)
    return cells.select("file_name", "line_no", "col_no", "station_id", "ts_utc",
                        "measure", "value")


def archive_header_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each header column with its station matches, repeats and the file's extra headers."""
    lines = table(spark, base_dir, "wide_lines")
    stations = table(spark, base_dir, "stations")
    cols = archive.header_columns(lines)
    index = binding.station_name_index(stations).select(
        "city", F.col("stations").alias("_n"))
    audited = cols.join(index, "city", "left")
    repeated = F.count(F.lit(1)).over(Window.partitionBy("file_name", "city")) > 1
    return audited.select(
        "file_name", "measure", "col_no", "raw_name", "city",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("stations"),
        repeated.alias("repeated"),
        F.col("extra_headers").cast("long").alias("extra_headers"))


def missing_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per measure, every station whose name has no column in any of its files."""
    lines = table(spark, base_dir, "wide_lines")
    stations = table(spark, base_dir, "stations").select(
        "station_id", trim_ws("city").alias("city"))
    cols = archive.header_columns(lines).select("measure", "city").distinct()
    # A file counts for its measure whatever its header holds, or without one. Its
    # name says which; these few names are attached to each station as an array.
    measures = sorted(r[0] for r in lines.select(
        measure_of_file("file_name").alias("measure")).distinct().collect())
    if not measures:
        return stations.select(F.lit(None).cast("string").alias("measure"),
                               "station_id", "city").limit(0)
    expected = stations.withColumn(
        "measure", F.explode(F.array(*[F.lit(m) for m in measures])))
    return expected.join(cols, ["measure", "city"], "left_anti").select(
        "measure", "station_id", "city")


def ws_chars_sql() -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + ")"


# Reference SQL (DuckDB dialect) for the reshaped archive, used to check the
# Spark jobs. ARCHIVE_CELLS_CTE defines the CTEs ``parsed``, ``hdr``,
# ``cols``, ``data`` and ``cells`` over the ``wide_lines`` table.
ARCHIVE_CELLS_CTE = f"""
parsed AS (
  SELECT file_name, line_no, line,
         regexp_extract(file_name, '^(.*)_[^_]*$', 1) AS measure,
         list_transform(regexp_extract_all(line || ',', '("[^"]*(?:""[^"]*)*"|[^,]*),', 1),
           lambda f: CASE WHEN length(f) >= 2 AND left(f, 1) = '"' AND right(f, 1) = '"'
                     THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
  FROM wide_lines
),
hdr AS (
  SELECT file_name, any_value(measure) AS measure, arg_min(fields, line_no) AS fields,
         count(*) - 1 AS extra_headers
  FROM parsed WHERE fields[1] = 'datetime' GROUP BY file_name
),
cols AS (
  SELECT file_name, measure, extra_headers, CAST(i AS INTEGER) AS col_no, fields[i] AS raw_name,
         replace(trim(fields[i], {ws_chars_sql()}), '_', ' ') AS city
  FROM (SELECT *, generate_subscripts(fields, 1) AS i FROM hdr) WHERE i >= 2
),
data AS (
  SELECT file_name, line_no, line, fields, CAST(fields[1] AS TIMESTAMP) AS ts_utc
  FROM parsed
  WHERE fields[1] IS DISTINCT FROM 'datetime'
    AND regexp_full_match(fields[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
    AND TRY_CAST(fields[1] AS TIMESTAMP) IS NOT NULL
),
cells AS (
  SELECT d.file_name, d.line_no, c.col_no, d.ts_utc, c.city, c.measure,
         d.fields[c.col_no] AS cell,
         CASE WHEN c.measure IN ('temperature', 'pressure', 'humidity')
               AND regexp_full_match(trim(d.fields[c.col_no], {ws_chars_sql()}),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
               AND isfinite(TRY_CAST(trim(d.fields[c.col_no], {ws_chars_sql()}) AS DOUBLE))
              THEN TRY_CAST(trim(d.fields[c.col_no], {ws_chars_sql()}) AS DOUBLE) END AS value
  FROM data d JOIN cols c USING (file_name)
),
station_index AS (
  SELECT trim(city, {ws_chars_sql()}) AS city, count(*) AS n, min(station_id) AS station_id
  FROM stations GROUP BY 1
),
bound AS (
  SELECT c.*, s.station_id FROM cells c JOIN station_index s ON s.city = c.city AND s.n = 1
)
"""

UNPIVOT_ARCHIVE_SQL = f"""WITH {ARCHIVE_CELLS_CTE}
SELECT file_name, line_no, col_no, ts_utc, city, measure, cell, value FROM cells"""

BOUND_OBSERVATIONS_SQL = f"""WITH {ARCHIVE_CELLS_CTE}
SELECT file_name, line_no, col_no, station_id, ts_utc, measure, value FROM bound
WHERE measure IN ('temperature', 'pressure', 'humidity') AND value IS NOT NULL"""

ARCHIVE_HEADER_AUDIT_SQL = f"""WITH {ARCHIVE_CELLS_CTE}
SELECT c.file_name, c.measure, c.col_no, c.raw_name, c.city,
       coalesce(s.n, 0) AS stations,
       count(*) OVER (PARTITION BY c.file_name, c.city) > 1 AS repeated,
       c.extra_headers
FROM cols c LEFT JOIN station_index s ON s.city = c.city"""

MISSING_STATIONS_SQL = f"""WITH {ARCHIVE_CELLS_CTE}
SELECT m.measure, s.station_id, trim(s.city, {ws_chars_sql()}) AS city
FROM stations s CROSS JOIN (SELECT DISTINCT measure FROM parsed) m
WHERE NOT EXISTS (SELECT 1 FROM cols c WHERE c.measure = m.measure
                  AND c.city = trim(s.city, {ws_chars_sql()}))"""

_TRIMMED = "trim({cell}, " + ws_chars_sql() + ")"
_LIMIT_CASE = ("CASE {measure} WHEN 'temperature' THEN {t} WHEN 'pressure' THEN {p} "
               "WHEN 'humidity' THEN {h} END")
_PLAIN = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"

# DuckDB expression templates for the cleaning rules: ``{cell}`` and
# ``{measure}`` (or ``{value}``) are column expressions.
PLAIN_DECIMAL_SQL = ("CASE WHEN regexp_full_match(" + _TRIMMED + ", " + _PLAIN + ") AND "
                     "isfinite(TRY_CAST(" + _TRIMMED + " AS DOUBLE)) THEN TRY_CAST("
                     + _TRIMMED + " AS DOUBLE) END")
UPPER_LIMIT_SQL = _LIMIT_CASE.format(measure="{measure}", t=330.0, p=1100.0, h=100.0)
LOWER_LIMIT_SQL = _LIMIT_CASE.format(measure="{measure}", t=220.0, p=0.0, h=0.0)
POINT_AFTER_SQL = _LIMIT_CASE.format(measure="{measure}", t=3, p=4, h=3)
REPAIR_CANDIDATE_SQL = ("(regexp_full_match(" + _TRIMMED + ", '[0-9]+') AND ("
                        + PLAIN_DECIMAL_SQL + ") > " + UPPER_LIMIT_SQL + ")")
REPAIRED_TEXT_SQL = ("(" + _TRIMMED + "[1:" + POINT_AFTER_SQL + "] || '.' || " + _TRIMMED
                     + "[" + POINT_AFTER_SQL + " + 1:])")
CLEANED_VALUE_SQL = ("CASE WHEN " + REPAIR_CANDIDATE_SQL + " THEN TRY_CAST(" + REPAIRED_TEXT_SQL
                     + " AS DOUBLE) ELSE " + PLAIN_DECIMAL_SQL + " END")
WITHIN_LIMITS_SQL = ("({value} BETWEEN " + LOWER_LIMIT_SQL + " AND " + UPPER_LIMIT_SQL + ")")
