"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

A feature is an n-gram's presence in a text. Its value is the logarithm of how
much likelier toxic texts hold it than others, so logistic regression starts
from what naive Bayes knows and only learns how far to trust each n-gram. The
regression sees the n-grams with the strongest evidence for toxicity; the rest
carry noise that would add up over a long text.

Short n-grams count anywhere, so that altered spellings are found. Longer ones
count at the start of a word only: they know the beginnings of words in
languages with few labelled texts, where every n-gram within a word would bring
many chance finds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.char_features import code_points, lower_case, ngram_buckets
from stratus.llm.labelled_sample import labelled_sample
from stratus.llm.words import slices

SIZES = range(3, 9)
#: Longer n-grams than this count at word starts only.
ANYWHERE = 4
BUCKETS = 1 << 21
#: N-grams that the regression weighs.
SELECTED = 1024
STEPS, RATE, SHRINKAGE = 100, 0.04, 1e-4


@dataclass
class Model:
    places: np.ndarray  # per bucket: its place among the selected ones, or -1
    weights: np.ndarray  # regression weight times log-count ratio
    intercept: float


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values; a plain sort is several times faster here than numpy's unique."""
    values.sort()
    return values[np.diff(values, prepend=-1) != 0]


def _presence(texts: pa.Array, places: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs; features are buckets, or places where these are given."""
    points, offsets = code_points(texts)
    points = lower_case(points)
    points = np.where((points >= 9) & (points <= 13), 32, points)
    begins = np.concatenate([[True], points == 32])
    begins[offsets] = True
    width = BUCKETS if places is None else int(places.max(initial=0)) + 1
    found = []
    for size, at, buckets in ngram_buckets(points, SIZES, BUCKETS):
        starts = np.arange(at, at + len(buckets))
        if size > ANYWHERE:
            own = begins[at : at + len(buckets)]
            buckets, starts = buckets[own], starts[own]
        buckets = buckets.astype(np.int64)
        if places is not None:
            buckets = places[buckets]
            hits = np.flatnonzero(buckets >= 0)
            buckets, starts = buckets[hits].astype(np.int64), starts[hits]
        owners = np.searchsorted(offsets, starts, side="right") - 1
        inside = starts + size <= offsets[owners + 1]
        found.append(_distinct(owners[inside] * width + buckets[inside]))
    pairs = _distinct(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs // width, pairs % width


def _parts(table: pa.Table):
    for batch in table.combine_chunks().to_batches():
        yield from slices(batch, "text", 1 << 18)


def fit(sample: pa.Table) -> Model:
    """Fit on texts with labels 0 and 1. Without one of the labels every score is its share."""
    labels = np.asarray(sample.column("label").to_numpy(), dtype=np.float64)
    toxic = labels.sum()
    intercept = float(np.log((toxic + 0.5) / (len(labels) - toxic + 0.5)))
    counts = np.zeros((2, BUCKETS))
    if 0 < toxic < len(labels):
        for part in _parts(sample):
            owners, buckets = _presence(part.column("text"), None)
            own = part.column("label").to_numpy(zero_copy_only=False)[owners].astype(bool)
            counts[1] += np.bincount(buckets[own], minlength=BUCKETS)
            counts[0] += np.bincount(buckets[~own], minlength=BUCKETS)
    ratio = np.log((counts[1] + 1) / (toxic + 2)) - np.log(
        (counts[0] + 1) / (len(labels) - toxic + 2))
    evidence = np.maximum(ratio, 0) * np.sqrt(counts.sum(axis=0))
    chosen = np.argsort(-evidence, kind="stable")[:SELECTED]
    chosen = chosen[evidence[chosen] > 0]
    places = np.full(BUCKETS, -1, dtype=np.int16)
    places[chosen] = np.arange(len(chosen))
    if not len(chosen):
        return Model(places, np.zeros(0), intercept)
    rows, columns, first = [], [], 0
    for part in _parts(sample):
        owners, features = _presence(part.column("text"), places)
        rows.append(owners + first)
        columns.append(features)
        first += part.num_rows
    scale = ratio[chosen]
    weights, intercept = _regress(
        np.concatenate(rows), np.concatenate(columns), scale, labels, intercept)
    return Model(places, weights * scale, intercept)


def _chance(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score, -500, 500)))


def _regress(rows, columns, scale, labels, intercept):
    """Logistic regression by Adam steps over all rows; the last value is the intercept."""
    weights = np.zeros(len(scale) + 1)
    weights[-1] = intercept
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        score = np.bincount(rows, (weights[:-1] * scale)[columns], len(labels)) + weights[-1]
        error = _chance(score) - labels
        slope = np.bincount(columns, error[rows], len(scale)) * scale / len(labels)
        slope = np.append(slope + SHRINKAGE * weights[:-1], error.mean())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        weights -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def score_texts(texts: pa.Array, model: Model) -> np.ndarray:
    rows, columns = _presence(texts, model.places)
    known = np.bincount(rows, model.weights[columns], len(texts)) if len(rows) else 0
    return _chance(np.zeros(len(texts)) + known + model.intercept)


def toxicity_scorer(spark: SparkSession, model: Model):
    """A column function from a text to its toxicity between 0 and 1."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        scores = [score_texts(part.column("text"), shared.value) for part in slices(batch, "text")]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return F.arrow_udf(score, returnType="double").asNondeterministic()


def with_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    usable: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    score_col: str = "toxicity",
) -> DataFrame:
    """Add ``score_col``: how likely each whole text is toxic, learnt from labelled ones.

    ``usable`` says which rows of ``labels`` may be learnt from (default: all).
    Null and empty texts hold no n-grams and get the score of the intercept.
    All other columns stay; an existing ``score_col`` is replaced. Without any
    usable label every score is 0.5.
    """
    sample = labelled_sample(
        docs, labels, F.col(label_col), F.lit(True) if usable is None else usable, id_col, text_col)
    scorer = toxicity_scorer(docs.sparkSession, fit(sample))
    return docs.withColumn(score_col, scorer(F.col(text_col)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table; every fifth id, by its checksum, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = with_toxicity(docs, labels, usable=~held_out, score_col="score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
