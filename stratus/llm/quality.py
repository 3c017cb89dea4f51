"""Quality grades by ordinal regression on hashed text.

Ratings are grades with an order but no distances. A cumulative-link model
keeps just that: one weight per hashed feature, shared by all grades, places a
text on a line, and ordered thresholds cut the line into grades. Each text gets
its expected grade and, for selection, the chance of reaching a given grade.

Features describe how a text is written rather than what it is about: the
shares of n-grams of character kinds (small letters, capitals, digits, space,
and every other sign as itself), and how often a word repeats a recent one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.char_features import code_points, ngram_buckets
from stratus.llm.labelled_sample import labelled_sample
from stratus.llm.words import NOT_SPACE, hash_words, slices

SIZES = range(1, 4)
BUCKETS = 1 << 10
#: A text of so many characters is trusted by half.
FEW_CHARS = 40
#: Text bytes looked at together.
SLICE_BYTES = 1 << 18
#: How many words back a repetition is looked for.
REPEATS = 3
STEPS, RATE, SHRINKAGE = 300, 0.02, 1e-3
#: A document is kept when it reaches the lowest accepted grade with this chance.
KEEP_FROM = 0.5


def _kind(character: str) -> str:
    if character.isdigit():
        return "0"
    if character.isalpha():
        return "A" if character.isupper() else "a"
    return character


#: Kinds of the characters of the Latin blocks; others count as small letters.
_KINDS = np.array([ord(_kind(chr(point))) for point in range(0x250)], dtype=np.uint32)


@dataclass
class Model:
    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray  # ascending; grade k is reached beyond the k-th one
    grades: list[int]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of shares per text (their square roots, so that small ones count), and trust in it.

    Shares of a few characters say little: trust grows from 0 to 1 with a text's length.
    """
    points, offsets = code_points(texts)
    kinds = _KINDS[np.minimum(points, 0x24F)]
    kinds[points >= 0x250] = ord("a")
    shares = np.zeros((len(texts), BUCKETS))
    for size, at, buckets in ngram_buckets(kinds, SIZES, BUCKETS):
        buckets = buckets.view(np.int64)
        first = int(np.searchsorted(offsets, at, side="right")) - 1
        last = int(np.searchsorted(offsets, at + len(buckets)))
        for text in range(first, last):  # no n-gram runs from one text into the next
            own = buckets[max(offsets[text] - at, 0) : max(offsets[text + 1] - size + 1 - at, 0)]
            if len(own):
                shares[text] += np.bincount(own, minlength=BUCKETS)
    words = hash_words(texts, NOT_SPACE)
    owners, repeats = words.owner, np.zeros((len(texts), REPEATS))
    for back in range(1, REPEATS + 1):
        same = (words.hashes[back:] == words.hashes[:-back]) & (owners[back:] == owners[:-back])
        repeats[:, back - 1] = np.bincount(owners[back:][same], minlength=len(texts))
    shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1)
    repeats /= np.maximum(words.counts, 1)[:, None]
    lengths = np.diff(offsets)
    trust = lengths / (lengths + FEW_CHARS)
    return np.sqrt(np.hstack([shares, repeats])).astype(np.float32), trust.astype(np.float32)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -60, 60)))


def _thresholds(first_and_gaps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([first_and_gaps[:1], np.exp(first_and_gaps[1:])]))


def fit(sample: pa.Table) -> Model:
    """Fit to the grades in ``label``; a sample with one grade gives that grade to every text."""
    labels = np.asarray(sample.column("label").to_numpy(), dtype=np.int64)
    grades, ranks = np.unique(labels, return_inverse=True)
    width = BUCKETS + REPEATS
    if len(grades) < 2:
        return Model(np.zeros(width), np.ones(width), np.zeros(width), np.zeros(0),
                     grades.tolist() or [0])
    parts = [
        features(part.column("text"))
        for batch in sample.combine_chunks().to_batches()
        for part in slices(batch, "text", SLICE_BYTES)]
    rows = np.vstack([shares for shares, _ in parts])
    centre, spread = rows.mean(axis=0), rows.std(axis=0) + 0.01
    rows = (rows - centre) / spread * np.concatenate([trust for _, trust in parts])[:, None]
    reached = ranks[:, None] > np.arange(len(grades) - 1)  # beyond each threshold?
    shares = reached.mean(axis=0)
    start = np.log((1 - shares) / shares)
    cuts = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    state = np.concatenate([np.zeros(width), cuts])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, STEPS + 1):
        cuts = state[width:]
        slope_score, slope_cuts = _slopes(rows @ state[:width].astype(np.float32), cuts, ranks)
        slope = np.concatenate([
            slope_score.astype(np.float32) @ rows / len(rows) + SHRINKAGE * state[:width], slope_cuts])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        state -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Model(centre, spread, state[:width], _thresholds(state[width:]), grades.tolist())


def _slopes(score: np.ndarray, cuts: np.ndarray, ranks: np.ndarray):
    """Slopes of the mean negative log-likelihood by score and by the thresholds' parameters.

    The chance of a grade is the difference of reaching its lower and its upper
    threshold. With logistic links its logarithm has simple slopes: 1 minus both
    chances by the score, and a share of each threshold's own density.
    """
    limits = np.concatenate([[-np.inf], _thresholds(cuts), [np.inf]])
    low, high = limits[ranks], limits[ranks + 1]
    above_low, above_high = _chance(score - low), _chance(score - high)
    by_score = above_low + above_high - 1
    chance = np.maximum(above_low - above_high, 1e-12)
    by_limit = np.zeros(len(limits))
    np.add.at(by_limit, ranks, above_low * (1 - above_low) / chance)
    np.add.at(by_limit, ranks + 1, -above_high * (1 - above_high) / chance)
    by_limit = by_limit[1:-1] / len(score)
    later = np.cumsum(by_limit[::-1])[::-1]  # a gap moves every later threshold
    return by_score, later * np.concatenate([[1.0], np.exp(cuts[1:])])


def tail_chances(texts: pa.Array, model: Model) -> np.ndarray:
    """For every text and threshold, the chance of a grade beyond it."""
    shares, trust = features(texts)
    score = trust * (((shares - model.centre) / model.spread) @ model.weights)
    return _chance(score[:, None] - model.thresholds)


def with_quality(
    docs: DataFrame,
    labels: DataFrame,
    grade: Column,
    least_grade: int,
    usable: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    quality_col: str = "quality",
) -> DataFrame:
    """Add a struct with ``expected_grade`` and ``chance``, that of ``least_grade`` or better.

    ``grade`` is a whole-number expression over the columns of ``labels`` and
    ``usable`` says which of its rows may be learnt from. Null and empty texts
    count as average ones. All other columns stay; an
    existing ``quality_col`` is replaced. Without labels every grade is 0.
    """
    sample = labelled_sample(
        docs, labels, grade, F.lit(True) if usable is None else usable, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(fit(sample))
    kind = T.StructType([
        T.StructField("expected_grade", T.DoubleType()), T.StructField("chance", T.DoubleType())])

    def judge(texts: pa.Array) -> pa.Array:
        model = shared.value
        grades = np.array(model.grades, dtype=np.float64)
        expected, chance = [np.zeros(0)], [np.zeros(0)]
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        for part in slices(batch, "text", SLICE_BYTES):
            # Reaching each grade in turn adds its distance from the one before.
            tails = tail_chances(part.column("text"), model)
            expected.append(grades[0] + tails @ np.diff(grades))
            below = int((grades < least_grade).sum())
            sure = np.full(len(tails), float(below == 0))
            chance.append(tails[:, below - 1] if 0 < below < len(grades) else sure)
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(expected)), pa.array(np.concatenate(chance))],
            names=["expected_grade", "chance"])

    judged = F.arrow_udf(judge, returnType=kind).asNondeterministic()
    return docs.withColumn(quality_col, judged(F.col(text_col)))


def grade_of_labels() -> Column:
    """Grades drawn from two judgements: 0 junk, 1 sound but toxic, 2 sound and clean."""
    sound = 2 - F.coalesce("toxic", F.lit(0))
    return F.when(F.col("quality") == 0, 0).when(F.col("quality") == 1, sound)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Grade the whole ``documents`` table; every fifth id, by its checksum, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return with_quality(docs, labels, grade_of_labels(), 1, usable=~held_out).select(
        "doc_id",
        held_out.alias("held_out"),
        "quality.expected_grade",
        F.col("quality.chance").alias("chance_sound"),
        (F.col("quality.chance") >= KEEP_FROM).alias("kept"))
