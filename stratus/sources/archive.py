"""The wide archive: raw CSV lines of per-measure files, reshaped to long rows.

Each archive file holds one measure (``<measure>_<block>.csv``). Its header
line names one column per station; every later line is an hour in UTC and
one cell per column. Files arrive dirty: columns reordered between files,
repeated or missing columns, repeated headers mid-file, short lines, quoted
cells holding commas.

The reshaping never collects anything to the driver. Headers are reduced to
one small row per file (an array of columns) and attached to the data lines
by a join on ``file_name`` that is broadcast after a size check; the cells are
then produced by exploding that array, so the large side is read once and
never shuffled for the unpivot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions.parsing import (
    DESCRIPTION_MEASURE,
    NUMERIC_MEASURES,
    measure_of_file,
    normalise_header_name,
    plain_decimal,
    strict_timestamp,
)
from stratus.operators.joins import join_dimension

HEADER_FIELD = "datetime"

# One CSV field: a double-quoted field (which may hold commas) or a run of
# non-comma characters, each starting a line or following a comma. The quoted
# form is written as an unrolled loop so long fields match without deep
# backtracking recursion.
_FIELD_PATTERN = r'(?:^|(?<=,))("[^"]*(?:""[^"]*)*"|[^,]*)(?:,|$)'


def csv_fields(line) -> F.Column:
    """The fields of one CSV line; a quoted field loses its quotes.

    Lines without a quote character take a plain split on commas; only the
    rare quoted lines go through the field pattern.
    """
    raw = F.regexp_extract_all(line, F.lit(_FIELD_PATTERN), 1)
    quoted = F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )
    return F.when(F.instr(line, '"') > 0, quoted).otherwise(F.split(line, ",", -1))


def time_text(line) -> F.Column:
    """The first field of a CSV line as far as it can be a time: without quotes or commas.

    It is short, unlike ``csv_fields``: every line is tested with it, in code that
    the JVM compiles only while it is small.
    """
    quoted = F.regexp_extract(line, '^"([^"]*)"(?:,|$)', 1)
    return F.when(line.startswith('"'), quoted).otherwise(F.substring_index(line, ",", 1))


def restrict_measures(lines: DataFrame, measures: Iterable[str] | None) -> DataFrame:
    """Keep only the files of the given measures.

    The prefix test reaches the Parquet scan as a pushed ``StringStartsWith``
    filter; the exact test on the parsed measure follows.
    """
    if measures is None:
        return lines
    measures = list(measures)
    prefix = None
    for m in measures:
        cond = F.col("file_name").startswith(m + "_")
        prefix = cond if prefix is None else prefix | cond
    return lines.where(prefix).where(measure_of_file("file_name").isin(measures))


def archive_headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header line, extra header count and column names.

    The header is the lowest line whose first field is ``datetime``; every
    further such line is counted in ``extra_headers``.
    """
    candidates = lines.where(
        F.col("line").startswith(HEADER_FIELD) | F.col("line").startswith('"'))
    candidates = candidates.select(
        "file_name", "line_no", csv_fields(F.col("line")).alias("fields"))
    candidates = candidates.where(F.try_element_at("fields", F.lit(1)) == HEADER_FIELD)
    per_file = candidates.groupBy("file_name").agg(
        F.min_by("fields", "line_no").alias("fields"),
        F.min("line_no").alias("header_line_no"),
        (F.count(F.lit(1)) - 1).alias("extra_headers"),
    )
    return per_file.select(
        "file_name",
        measure_of_file("file_name").alias("measure"),
        "header_line_no",
        "extra_headers",
        F.slice("fields", 2, F.greatest(F.size("fields") - 1, F.lit(0))).alias("names"),
    )


def header_columns(lines: DataFrame) -> DataFrame:
    """One row per file and header column after the first.

    ``col_no`` is the column's 1-based position in the header line (the
    ``datetime`` column is position 1), ``raw_name`` the text as written and
    ``city`` the normalised name.
    """
    headers = archive_headers(lines)
    return headers.select(
        "file_name", "measure", "extra_headers",
        F.posexplode("names").alias("pos", "raw_name"),
    ).select(
        "file_name", "measure",
        (F.col("pos") + 2).cast("int").alias("col_no"),
        "raw_name",
        normalise_header_name("raw_name").alias("city"),
        "extra_headers",
    )


def lines_between(lines: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Data lines of a time range, told by their text before anything is parsed.

    Lines begin with their time, so the test reaches the Parquet scan. Lines
    beginning with a quote stay; their times are for the caller to check.
    """
    low, high = (t.strftime("%Y-%m-%d %H:%M:%S") for t in (first, last + dt.timedelta(seconds=1)))
    line = F.col("line")
    return lines.where(((line >= low) & (line < high)) | line.startswith('"'))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines carrying an hour: first field a valid ``yyyy-MM-dd HH:mm:ss`` time."""
    line = F.col("line")
    return lines.select(
        "file_name", "line_no", "line", csv_fields(line).alias("fields"),
        strict_timestamp(time_text(line)).alias("ts_utc"),
    ).where(F.col("ts_utc").isNotNull())


def dealt_by_time(data: DataFrame, time: str = "ts_utc") -> DataFrame:
    """Data lines dealt over the shuffle partitions by their time.

    All cells of one time are then unpivoted by one task, so grouping them by
    time and anything else moves no cells. A line is much smaller than the rows
    that its cells become. ``time`` may name a coarser time, such as the hour.
    """
    partitions = int(data.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return data.drop("fields").repartition(partitions, time).withColumn(
        "fields", csv_fields(F.col("line")))


def ranked_in_time(data: DataFrame, time: str = "ts_utc") -> DataFrame:
    """Data lines dealt by ``time``, with their ``rank`` in it by ts_utc, file_name and line_no.

    Cells can then be compared by a number (see ``cell_order``). Comparing them by
    their file names would make Spark sort every cell to group them.
    """
    order = Window.partitionBy(time).orderBy("ts_utc", "file_name", "line_no")
    # The fields are split once the lines are in order, so that only text is sorted.
    return dealt_by_time(data, time).drop("fields").withColumn(
        "rank", F.row_number().over(order)).withColumn("fields", csv_fields(F.col("line")))


def cell_order() -> F.Column:
    """A number that orders cells of ranked lines by their line's rank, then their column."""
    return F.shiftleft(F.col("rank").cast("long"), 32) + F.col("col_no")


def unpivot_with_columns(data: DataFrame, columns: DataFrame,
                         column_attrs: Iterable[str] = (),
                         line_attrs: Iterable[str] = ()) -> DataFrame:
    """Explode each data line over its file's header columns.

    ``columns`` has one row per (file_name, col_no) with ``city`` and
    ``measure`` and any further attributes named in ``column_attrs`` (for
    example a bound ``station_id``). Columns are packed into one array per
    file so the join key is the file alone and the dimension stays one row
    per file; a short line gives NULL cells. Cells keep the columns of their
    line that ``line_attrs`` names.
    """
    attrs, of_line = list(column_attrs), list(line_attrs)
    packed = columns.groupBy("file_name").agg(
        F.collect_list(F.struct("col_no", "city", "measure", *attrs)).alias("cols"))
    joined = join_dimension(data, packed, "file_name")
    exploded = joined.select(
        "file_name", "line_no", "ts_utc", *of_line, "fields", F.explode("cols").alias("c"))
    cell = F.try_element_at("fields", F.col("c.col_no"))
    measure = F.col("c.measure")
    return exploded.select(
        "file_name", "line_no",
        F.col("c.col_no").alias("col_no"),
        "ts_utc",
        F.col("c.city").alias("city"),
        measure.alias("measure"),
        cell.alias("cell"),
        F.when(measure.isin(*NUMERIC_MEASURES), plain_decimal(cell))
        .cast("double").alias("value"),
        *[F.col(f"c.{a}").alias(a) for a in attrs],
        *of_line,
    )


def unpivot_archive(lines: DataFrame, measures: Iterable[str] | None = None) -> DataFrame:
    """Long archive rows: one per data line and header column after the first.

    Columns: file_name, line_no, col_no, ts_utc, city, measure, cell, value.
    Repeated lines give repeated rows; header lines after a file's first are
    dropped, as are lines whose first field is not a valid time.
    """
    lines = restrict_measures(lines, measures)
    columns = header_columns(lines)
    return unpivot_with_columns(data_lines(lines), columns)


def description_cells(lines: DataFrame) -> DataFrame:
    """Weather description rows of the unpivoted archive."""
    return unpivot_archive(lines, [DESCRIPTION_MEASURE])


def numeric_cells(lines: DataFrame, measures: Iterable[str] = NUMERIC_MEASURES) -> DataFrame:
    """Numeric rows of the unpivoted archive, blanks included (value NULL)."""
    return unpivot_archive(lines, list(measures))
