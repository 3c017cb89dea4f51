"""Reading archive CSV files from storage into the raw-lines table.

Files are read as text by Spark's file source, so a large file is split
across tasks. Each line's 1-based number within its file is rebuilt without
reading a file in one piece: rows are numbered within each (file, split)
in read order, and each split is offset by the line count of the splits
before it in the same file, found from a small per-split summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.operators.joins import BROADCAST_MAX_BYTES, join_dimension
from stratus.session import materialise


def read_archive_files(spark: SparkSession, path: str, pattern: str = "*.csv",
                       offset_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Raw archive lines (file_name, line_no, line) from the CSV files under ``path``.

    The offsets, one row per split of a file, are broadcast up to ``offset_bytes``
    and joined by a shuffle beyond.
    """
    raw = (spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", "true")
           .text(path)
           .select(F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq"),
                   F.regexp_replace("value", "\r$", "").alias("line")))
    raw = materialise(raw)
    counts = raw.groupBy("file_name", "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select("file_name", "_block",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_block = Window.partitionBy("file_name", "_block").orderBy("_seq")
    numbered = join_dimension(raw, offsets, ["file_name", "_block"], max_bytes=offset_bytes).withColumn(
        "line_no", (F.col("_offset") + F.row_number().over(in_block)).cast("long"))
    return numbered.select("file_name", "line_no", "line")
