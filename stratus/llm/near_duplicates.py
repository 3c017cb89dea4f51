"""Near-duplicate documents: SetSketch registers, banding, estimation, exact check.

1. Every document becomes its set of distinct five-word shingles. Documents
   with equal sets are one class, found by a partially aggregated grouping.
2. A SetSketch per class: each register keeps the exponentially spaced,
   truncated minimum of the set's hash values. Two sets agree on a register
   about as often as their Jaccard similarity says, so classes that agree on
   all registers of one band are candidates.
3. Candidates chain into families, by links to one member per band value and
   never by all pairs. Only families read their texts again.
4. Inside a family a breadth-first search compares a document with those not
   reached yet: sizes first, then the similarity most likely to have given the
   two sketches, then the full sets. This finds the components of the exact
   link graph without listing its links.

A family too large for one task is dealt into blocks, and every pair of blocks
is searched on its own; the components of all found links are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.words import (
    NOT_SPACE,
    Words,
    distinct_per_text,
    hash_words,
    mix,
    slices,
    window_hashes,
)
from stratus.operators.graph import component_stars
from stratus.operators.joins import join_dimension, sized_broadcast
from stratus.session import materialise

SHINGLE_WORDS = 5
#: Documents are linked from this Jaccard similarity on, in hundredths.
SIMILARITY_PERCENT = 75

#: At similarity 0.75 a pair shares no band with a chance of 1e-6.
BANDS, ROWS = 36, 4
REGISTERS = BANDS * ROWS
#: SetSketch parameters: spacing of the register values, rate, largest value.
SPACING, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
#: Pairs whose most likely similarity is below this are not compared in full.
#: With 144 registers, five standard errors separate it from 0.75.
LIKELY = 0.57

#: Shingles of a family that one block holds at most, on average.
BLOCK_SHINGLES = 2_000_000

_RNG = np.random.default_rng(7919)
_FACTORS = _RNG.integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Words:
    """The distinct five-word shingles of every text, as hashes."""
    return distinct_per_text(window_hashes(hash_words(texts, NOT_SPACE), SHINGLE_WORDS))


def sketch(sets: Words) -> np.ndarray:
    """SetSketch registers (one row per set); the sketch of a union is the maximum."""
    filled = np.flatnonzero(sets.counts)
    registers = np.zeros((len(sets.counts), REGISTERS), dtype=np.uint16)
    if not len(filled):
        return registers
    starts = sets.offsets[:-1][filled]
    values = np.empty_like(sets.hashes)
    high = np.empty_like(sets.hashes)
    for register, factor in enumerate(_FACTORS):
        np.multiply(sets.hashes, factor, out=values)
        np.right_shift(values, np.uint64(32), out=high)
        np.bitwise_xor(values, high, out=values)
        np.multiply(values, factor, out=values)
        lowest = np.minimum.reduceat(values, starts)
        uniform = (lowest.astype(np.float64) + 1.0) / 2.0**64
        spaced = 1.0 - np.log(-np.log1p(-np.minimum(uniform, 1 - 1e-16)) / RATE) / np.log(SPACING)
        registers[filled, register] = np.clip(np.floor(spaced), 0, TOP)
    return registers


def band_values(registers: np.ndarray) -> np.ndarray:
    """One 64-bit value per set and band."""
    grouped = registers.reshape(len(registers), BANDS, ROWS).astype(np.uint64)
    packed = np.zeros(grouped.shape[:2], dtype=np.uint64)
    for row in range(ROWS):
        packed = packed << np.uint64(16) | grouped[:, :, row]
    return mix(mix(packed) + np.arange(BANDS, dtype=np.uint64))


def may_be_similar(
    own: np.ndarray, own_size: int, others: np.ndarray, sizes: np.ndarray, least: float = LIKELY
) -> np.ndarray:
    """Whether the maximum-likelihood similarity of each sketch to ``own`` is ``least`` or more.

    The likelihood of the registers that are larger, smaller and equal has one
    peak, so its slope at ``least`` tells on which side the peak lies.
    """
    larger = (others < own).sum(axis=1)
    smaller = (others > own).sum(axis=1)
    equal = REGISTERS - larger - smaller
    u, v = own_size / (own_size + sizes), sizes / (own_size + sizes)
    # A similarity above the ratio of the sizes can't be.
    at = np.minimum(least, np.minimum(u / v, v / u) * (1 - 1e-9))
    scale = (SPACING - 1) / SPACING

    def chance(x):
        return -np.log1p(-x * scale) / np.log(SPACING)

    def slope(x):
        return scale / (1 - x * scale) / np.log(SPACING)

    own_only, other_only = np.maximum(u - v * at, 1e-12), np.maximum(v - u * at, 1e-12)
    p, q = chance(own_only), chance(other_only)
    dp, dq = -v * slope(own_only), -u * slope(other_only)
    rising = larger * dp / p + smaller * dq / q - equal * (dp + dq) / np.maximum(1 - p - q, 1e-12)
    return rising >= 0


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"))
            sizes = sets.counts
            filled = np.flatnonzero(sizes)
            marks = np.zeros((2, len(sizes)), dtype=np.uint64)
            if len(filled):
                starts = sets.offsets[:-1][filled]
                marks[0, filled] = np.add.reduceat(sets.hashes, starts)
                marks[1, filled] = np.add.reduceat(mix(sets.hashes), starts)
            bands = band_values(sketch(sets)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(sizes),
                    pa.array(marks[0].view(np.int64), mask=sizes == 0),
                    pa.array(marks[1].view(np.int64), mask=sizes == 0),
                    pa.ListArray.from_arrays(
                        pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS),
                        pa.array(bands.reshape(-1)),
                    ),
                ],
                names=["id", "n_shingles", "mark_a", "mark_b", "bands"],
            )


def _sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            sets = shingle_sets(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [
                    *(part.column(name) for name in ("id", "family", "blocks")),
                    pa.ListArray.from_arrays(
                        pa.array(sets.offsets.astype(np.int32)), pa.array(sets.hashes.view(np.int64))
                    ),
                ],
                names=["id", "family", "blocks", "shingles"],
            )


def _gather(offsets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the given rows' values, and where each row starts among them."""
    counts = offsets[rows + 1] - offsets[rows]
    starts = np.concatenate([[0], np.cumsum(counts)])
    return np.repeat(offsets[rows] - starts[:-1], counts) + np.arange(starts[-1]), starts[:-1]


def search_family(sets: Words) -> np.ndarray:
    """For each set the first set of its component, where similar sets are linked."""
    count = len(sets.counts)
    sizes = sets.counts
    root = np.arange(count)
    if count < 2:
        return root
    registers = sketch(sets)
    distinct, codes = np.unique(sets.hashes, return_inverse=True)
    marked = np.zeros(len(distinct), dtype=bool)
    waiting = np.arange(count)
    while len(waiting):
        first, waiting = waiting[0], waiting[1:]
        reached = [first]
        while reached and len(waiting):
            current = reached.pop()
            size = sizes[current]
            near = waiting[
                100 * np.minimum(size, sizes[waiting])
                >= SIMILARITY_PERCENT * np.maximum(size, sizes[waiting])
            ]
            near = near[may_be_similar(registers[current], size, registers[near], sizes[near])]
            if not len(near):
                continue
            own = codes[sets.offsets[current] : sets.offsets[current + 1]]
            marked[own] = True
            positions, starts = _gather(sets.offsets, near)
            shared = np.add.reduceat(marked[codes[positions]].astype(np.int64), starts)
            marked[own] = False
            linked = near[100 * shared >= SIMILARITY_PERCENT * (size + sizes[near] - shared)]
            root[linked] = first
            reached.extend(linked.tolist())
            waiting = np.setdiff1d(waiting, linked, assume_unique=True)
    return root


def _link(table: pa.Table) -> pa.Table:
    table = table.sort_by("id")
    shingles = table.column("shingles").combine_chunks()
    sets = Words(
        shingles.flatten().to_numpy().view(np.uint64), shingles.offsets.to_numpy().astype(np.int64)
    )
    sets = Words(sets.hashes, sets.offsets - sets.offsets[0])
    root = search_family(sets)
    linked = np.flatnonzero(root != np.arange(len(root)))
    ids = table.column("id")
    return pa.table({"a": ids.take(pa.array(linked)), "b": ids.take(pa.array(root[linked]))})


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of 0.75 or more.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (the smallest id that
    links lead to) and ``kept`` (whether the document is that one). Words are
    runs without white space, with A-Z lower-cased; fewer than five words form
    one shingle. Null and empty texts have no shingles and stay alone. Equal
    rows count as one document, and rows that share an id as linked. A row
    without an id stays alone, with a null component, and is kept.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType
    long = T.LongType()
    described = materialise(docs.mapInArrow(_describe, T.StructType([
        T.StructField("id", id_type),
        T.StructField("n_shingles", long),
        T.StructField("mark_a", long),
        T.StructField("mark_b", long),
        T.StructField("bands", T.ArrayType(long)),
    ])))
    classes = materialise(
        described.where("id is not null and n_shingles > 0")
        .groupBy("mark_a", "mark_b", "n_shingles")
        .agg(F.min(F.struct("id", "bands")).alias("first"))
        .select("mark_a", "mark_b", "n_shingles", "first.id", "first.bands"))
    families = _families(classes)
    members = classes.join(families, "id").select("id", "family", "n_shingles")
    sizes = members.groupBy("family").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    texts = join_dimension(docs, members.join(sizes, "family").select("id", "family", "blocks"), "id")
    sets = texts.select("id", "text", "family", "blocks").mapInArrow(_sets_of, T.StructType([
        T.StructField("id", id_type),
        T.StructField("family", id_type),
        T.StructField("blocks", T.IntegerType()),
        T.StructField("shingles", T.ArrayType(long)),
    ]))
    links = _block_pairs(sets).groupBy("family", "pair").applyInArrow(
        _link, T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)]))
    groups = component_stars(links).select(
        F.col("high").alias("id"), F.col("low").alias("component"))
    named = classes.join(groups, "id", "left").select(
        "mark_a", "mark_b", "n_shingles", F.coalesce("component", "id").alias("component"))
    return (
        described.drop("bands").distinct()
        .join(named, ["mark_a", "mark_b", "n_shingles"], "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id, as it was.

    Rows that share an id stay or go together; rows without an id stay.
    """
    dropped = near_duplicates(docs, id_col, text_col).where(~F.col("kept")).select(id_col).distinct()
    return docs.join(sized_broadcast(dropped), id_col, "left_anti").select(docs.columns)


def _families(classes: DataFrame) -> DataFrame:
    """(id, family) of the classes that share a band value, directly or by a chain."""
    bands = classes.select("id", F.explode("bands").alias("band"))
    firsts = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where(
        "first < last").drop("last")
    stars = component_stars(
        bands.join(firsts, "band").select(F.col("id").alias("a"), F.col("first").alias("b")))
    heads = stars.select(F.col("low").alias("id")).distinct()
    return stars.select(F.col("high").alias("id"), F.col("low").alias("family")).unionByName(
        heads.select("id", F.col("id").alias("family")))


def _block_pairs(sets: DataFrame) -> DataFrame:
    """Each set once for every pair of blocks that its own block is part of."""
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.when(F.col("blocks") == 1, F.array(F.lit("0"))).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: other != own),
            lambda other: F.concat_ws("-", F.least(own, other), F.greatest(own, other))))
    return sets.select("id", "family", "shingles", F.explode(pairs).alias("pair"))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
