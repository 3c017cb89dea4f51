"""Fill-in-the-middle texts: documents rearranged so that a model learns to insert.

A text is cut at two random places into a prefix, a middle and a suffix, and
written with the middle last, each part behind its mark. Cuts never fall inside
a word: one full match of a repeated group runs over the whole text and keeps
every repetition, so the ends of its captures are all the places where a cut
may fall. Cuts and forms follow from the document's id alone, so a repeated run
gives the same texts on any cluster.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Runs of letters stay whole; any other character is a unit of its own.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z])*+")
#: Of 100 documents, so many stay as they are.
PLAIN_PERCENT = 10
#: Of 100 rearranged documents, so many begin with the suffix.
SUFFIX_FIRST_PERCENT = 20

REARRANGED = T.StructType([
    T.StructField("n", T.LongType()),
    T.StructField("form", T.StringType()),
    T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()),
    T.StructField("output", T.StringType())])


def draws(seed: int, document: str) -> list[int]:
    """Four random numbers below 2**32 that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{document}".encode()).hexdigest()
    return [int(digest[at : at + 8], 16) for at in range(0, 32, 8)]


def rearrange(document: str, text: str, seed: int, plain: int, suffix_first: int) -> tuple:
    """The fields of ``REARRANGED`` for one text."""
    ends = UNITS.fullmatch(text).ends(1)
    first, second, form, order = draws(seed, document)
    marked = any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or form % 100 >= 100 - plain:
        return len(ends), "plain", None, None, text
    cuts = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
    start, end = (ends[cut - 1] if cut else 0 for cut in cuts)
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first:
        written = f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        return len(ends), "spm", start, end - start, written
    return len(ends), "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def with_fill_in_middle(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "rearranged",
    seed: int = 1,
    plain_percent: int = PLAIN_PERCENT,
    suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Add ``output_col``: each text rearranged, with its form and the lengths of its parts.

    Its field ``output`` is the text for training, ``form`` is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``, ``n`` the
    number of units and ``prefix_chars`` and ``middle_chars`` are in characters,
    null for plain texts. Empty texts and those that hold a mark themselves stay
    plain. A null text counts as empty and a null id as an empty one; rows with
    the same id and text give the same result. All other columns are kept; one
    named like ``output_col`` is replaced. Matching takes about 200 bytes of
    memory a unit, for one text at a time.
    """

    def write(ids: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [
            rearrange(document or "", text or "", seed, plain_percent, suffix_first_percent)
            for document, text in zip(ids.to_pylist(), texts.to_pylist(), strict=True)]
        columns = zip(*rows, strict=True) if rows else [[]] * len(REARRANGED.names)
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.StructArray.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)],
            names=REARRANGED.names)

    write = F.arrow_udf(write, returnType=REARRANGED).asNondeterministic()
    return docs.withColumn(output_col, write(F.col(id_col).cast("string"), F.col(text_col)))


def restored_text(output: Column, form: Column) -> Column:
    """The original text, rebuilt from a rearranged one and its form."""
    part = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(
        form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output)


def rearrangement_digests(docs: DataFrame) -> DataFrame:
    """Rearrange all texts, rebuild the originals, and give the digests of both per document."""
    made = with_fill_in_middle(docs.select("doc_id", "text")).select("doc_id", "rearranged.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def document_rearrangements(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the whole ``documents`` table, rearranged and restored."""
    return rearrangement_digests(spark.read.parquet(f"{folder}/documents.parquet"))
