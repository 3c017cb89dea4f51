"""Archive columns that carry the same readings, so that no station is counted twice.

Columns are matched by their readings alone, since copies often go by another
name. Pairs are first looked for in a sample of hours, chosen by a hash of the
time: they need ``SAMPLE_HITS`` equal readings there, in ``LIKELY_PERCENT`` of the
hours they share. A mirrored pair, with at least 648 equal hours, misses that
with a chance below 1e-9, while columns that only agree now and then, as whole
percents of humidity do, fall far short of it. Only the columns of likely pairs
are read again and compared in full.

The search compares blocks of columns as arrays, so no row is made for readings
that are equal by chance.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.functions.parsing import NUMERIC_MEASURES
from stratus.operators.joins import join_dimension
from stratus.plans.archive import ARCHIVE_CELLS_CTE
from stratus.plans.common import table
from stratus.session import materialise
from stratus.sources import archive

ARCHIVES = ("wide_lines", "parallel_lines")
#: Two columns are compared if they have this many hours in common.
LEAST_HOURS = 720
#: Of those, at least this share, in hundredths, has equal readings.
EQUAL_PERCENT = 90
#: One hour in this many takes part in the search for pairs.
SAMPLED_HOURS = 8
SAMPLE_HITS = 30
#: Least share of equal readings in the sample, in hundredths.
LIKELY_PERCENT = 60
#: Columns that one task compares with as many others, about.
BLOCK_COLUMNS = 1000


def _column_values(data: DataFrame, columns: DataFrame) -> DataFrame:
    """(measure, column, ts_utc, value): a column's first reading at each time it has one."""
    cells = archive.unpivot_with_columns(data, columns).where(F.col("value").isNotNull())
    return cells.groupBy("measure", F.struct("file_name", "col_no").alias("column"), "ts_utc").agg(
        F.min_by("value", F.struct("line_no", "value")).alias("value"))


def _readings_by_time(table: pa.Table) -> np.ndarray:
    """A row per column and a place per time, NaN where a column has no reading."""
    times = table.column("times").combine_chunks()
    _, places = np.unique(times.flatten().to_numpy(), return_inverse=True)
    rows = np.repeat(np.arange(len(times)), times.value_lengths().to_numpy())
    readings = np.full((len(times), places.max() + 1), np.nan, dtype=np.float32)
    readings[rows, places] = table.column("values").combine_chunks().flatten().to_numpy()
    return readings


def _alike(table: pa.Table) -> pa.Table:
    """Likely pairs between the columns of two blocks, or within one."""
    readings = _readings_by_time(table)
    own, low, high = (table.column(name).to_numpy() for name in ("own", "low", "high"))
    left, right = np.flatnonzero(own == low), np.flatnonzero(own == high)
    others = readings[right]
    filled = (~np.isnan(others)).astype(np.float32)
    pairs = []
    for column in left:
        equal = np.count_nonzero(others == readings[column], axis=1)
        shared = filled @ (~np.isnan(readings[column])).astype(np.float32)
        likely = (equal >= SAMPLE_HITS) & (100 * equal >= LIKELY_PERCENT * shared)
        if low[0] == high[0]:
            likely &= right > column
        pairs += [(column, other) for other in right[likely]]
    one, other = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    columns = table.column("column").combine_chunks()
    return pa.table({f"{side}_{name}": columns.field(name).take(pa.array(rows))
                     for side, rows in (("one", one), ("other", other)) for name in ("file_name", "col_no")})


def _likely_pairs(values: DataFrame, block_columns: int = BLOCK_COLUMNS) -> DataFrame:
    """(first, second): columns with mostly equal readings at the given times."""
    series = materialise(values.groupBy("measure", "column").agg(F.sort_array(F.collect_list(
        F.struct("ts_utc", F.col("value").cast("float").alias("value")))).alias("readings")).select(
        "measure", "column", F.transform("readings", lambda r: F.unix_micros(
            r.ts_utc.cast("timestamp"))).alias("times"), F.col("readings.value").alias("values")))
    widest = series.groupBy("measure").count().agg(F.max("count")).first()[0] or 0
    blocks = widest // block_columns + 1
    own = F.pmod(F.xxhash64("column"), F.lit(blocks))
    dealt = series.withColumn("own", own).withColumn(
        "met", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))).select(
        "measure", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"),
        "own", "column", "times", "values")
    found = dealt.groupBy("measure", "low", "high").applyInArrow(
        _alike, "one_file_name string, one_col_no int, other_file_name string, other_col_no int")
    one, other = (F.struct(F.col(f"{side}_file_name").alias("file_name"), F.col(f"{side}_col_no").alias("col_no"))
                  for side in ("one", "other"))
    return found.select(F.least(one, other).alias("first"), F.greatest(one, other).alias("second"))


def mirrored_in(lines: DataFrame) -> DataFrame:
    """Mirrored pairs among the numeric columns of the given archive lines, within each measure."""
    lines = archive.restrict_measures(lines, NUMERIC_MEASURES)
    columns = archive.header_columns(lines)
    data = archive.data_lines(lines)
    sample = data.where(F.pmod(F.xxhash64("ts_utc"), F.lit(SAMPLED_HOURS)) == 0)
    pairs = materialise(_likely_pairs(_column_values(sample, columns)))

    members = pairs.select(F.explode(F.array("first", "second")).alias("c")).select("c.*").distinct()
    values = _column_values(data, columns.join(members, ["file_name", "col_no"], "left_semi"))
    first = join_dimension(values, pairs.withColumnRenamed("first", "column"), "column").select(
        "measure", F.col("column").alias("first"), "second", "ts_utc", F.col("value").alias("own"))
    second = values.select(F.col("column").alias("second"), "ts_utc", F.col("value").alias("other"))
    compared = first.join(second, ["second", "ts_utc"]).groupBy("measure", "first", "second").agg(
        F.count(F.lit(1)).alias("hours"), F.count_if(F.col("own") == F.col("other")).alias("equal_hours"))
    mirrored = compared.where(
        (F.col("hours") >= LEAST_HOURS)
        & (100 * F.col("equal_hours") >= EQUAL_PERCENT * F.col("hours")))

    names = columns.select(F.struct("file_name", "col_no").alias("column"), "city")
    return mirrored.join(names.toDF("first", "city"), "first").join(
        names.toDF("second", "other_city"), "second").select(
        "measure", "first.file_name", "first.col_no", "city",
        F.col("second.file_name").alias("other_file"), F.col("second.col_no").alias("other_col"),
        "other_city", "hours", "equal_hours")


def mirrored_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of archive columns with the same readings, under any name and in any files.

    The archive and the files kept beside the feed are searched separately.
    """
    found = [mirrored_in(table(spark, base_dir, name)).select(F.lit(name).alias("archive"), "*")
             for name in ARCHIVES]
    return reduce(DataFrame.unionByName, found)


# Reference SQL (DuckDB dialect): every pair of columns, compared in full.
def _mirrored_sql(name: str) -> str:
    return f"""SELECT * FROM (WITH {ARCHIVE_CELLS_CTE.replace('wide_lines', name)},
kept AS (
  SELECT measure, file_name, col_no, city, ts_utc, first(value ORDER BY line_no, value) AS value
  FROM cells WHERE value IS NOT NULL GROUP BY ALL
)
SELECT '{name}' AS archive, a.measure, a.file_name, a.col_no, a.city, b.file_name AS other_file,
       b.col_no AS other_col, b.city AS other_city, count(*) AS hours,
       count(*) FILTER (a.value = b.value) AS equal_hours
FROM kept a JOIN kept b ON a.measure = b.measure AND a.ts_utc = b.ts_utc
  AND (a.file_name, a.col_no) < (b.file_name, b.col_no)
GROUP BY ALL HAVING hours >= {LEAST_HOURS} AND 100 * equal_hours >= {EQUAL_PERCENT} * hours)"""


MIRRORED_COLUMNS_SQL = " UNION ALL ".join(_mirrored_sql(name) for name in ARCHIVES)
