"""Benchmark decontamination with suffix arrays over the training texts.

Each task builds a suffix array over its shard of training words and finds the
place of every benchmark suffix in it by binary search. Its neighbours there
share the longest verbatim match with it, and all suffixes that share a window
stand next to each other, which gives every place where the window occurs.

Suffixes are ranked by their first word, then by 2, 4, 8 words and so on,
benchmark and training words together. The ranks of all steps are kept: they
tell how many words two suffixes share in a few comparisons, so long items cost
no more per word than short ones.

Only training suffixes that begin with a benchmark word can match, and a match
can't run past a word unknown to the benchmark. So the array holds the runs of
known words that are long enough for a window, which are a small part of most
corpora, and no training text leaves its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.words import ALNUM, Words, hash_words, slices
from stratus.session import materialise

WINDOW_WORDS = 10
#: Benchmark text searched in one pass, in bytes; it bounds what is broadcast.
BENCHMARK_BLOCK_BYTES = 32 << 20
#: Training text of one suffix array, in bytes.
SHARD_BYTES = 16 << 20


@dataclass
class TestSuffixes:
    """Benchmark words as codes from 1 on, and the suffixes that hold a window."""

    vocabulary: np.ndarray  # sorted word hashes; a word's code is its place plus 1
    codes: np.ndarray
    left: np.ndarray  # words from each place to the item's end
    starts: np.ndarray  # of the suffixes
    windows: np.ndarray  # words of the window at the suffix's start
    items: np.ndarray  # item of each suffix
    longest: int


def prepare(texts: pa.Array, window: int) -> TestSuffixes:
    words = hash_words(texts, ALNUM)
    vocabulary, places = np.unique(words.hashes, return_inverse=True)
    left = np.repeat(words.offsets[1:], words.counts) - np.arange(len(words.hashes))
    widths = np.minimum(np.repeat(words.counts, words.counts), window)
    starts = np.flatnonzero(left >= widths)
    return TestSuffixes(
        vocabulary, places + 1, left, starts, widths[starts], words.owner[starts],
        int(words.counts.max(initial=0)))


@dataclass
class SuffixArray:
    """Training suffixes in order. Benchmark words follow the training words in ``ranks``."""

    ranks: list[np.ndarray]  # by the first 1, 2, 4, ... words of each suffix
    left: np.ndarray  # words from each place to the end of its run or item
    order: np.ndarray
    places: np.ndarray  # of the training words in the shard

    def shared(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How many words the suffixes at ``one`` and ``other`` have in common."""
        depth, most = np.zeros(len(one), np.int64), np.minimum(self.left[one], self.left[other])
        for step in reversed(range(len(self.ranks))):
            at = np.flatnonzero(most - depth >= 1 << step)
            ranks = self.ranks[step]
            same = ranks[one[at] + depth[at]] == ranks[other[at] + depth[at]]
            depth[at[same]] += 1 << step
        return depth


def build_suffix_array(words: Words, tests: TestSuffixes) -> SuffixArray:
    """Sort the shard's runs of known words by their words up to the longest item."""
    found = np.searchsorted(tests.vocabulary, words.hashes)
    found[found == len(tests.vocabulary)] = 0
    known = tests.vocabulary[found] == words.hashes
    # A run ends before an unknown word or the next text.
    size = len(words.hashes)
    stops = np.unique(np.concatenate([np.flatnonzero(~known), words.offsets[1:], [size]]))
    at = np.arange(size)
    ends = stops[np.searchsorted(stops, at, side="right").clip(max=len(stops) - 1)]
    breaks = np.zeros(size + 1, dtype=bool)
    breaks[np.flatnonzero(~known) + 1] = True
    breaks[words.offsets] = True
    begins = np.maximum.accumulate(np.where(breaks[:-1], at, 0)) if size else at
    shortest = int(tests.windows.min())
    places = np.flatnonzero(known & (ends - begins >= shortest))
    left = np.concatenate([(ends - at)[places], tests.left])
    ranks, reach = [np.concatenate([found[places] + 1, tests.codes]).astype(np.int32)], 1
    while reach < tests.longest:
        rank = ranks[-1].astype(np.int64)
        inside = reach < left
        second = np.where(inside, rank[np.where(inside, np.arange(len(rank)) + reach, 0)], 0)
        values, rank = np.unique(rank * (int(rank.max()) + 2) + second, return_inverse=True)
        ranks.append((rank + 1).astype(np.int32))
        reach *= 2
        if len(values) == len(rank):
            break
    return SuffixArray(ranks, left, np.argsort(ranks[-1][: len(places)], kind="stable"), places)


def _nearest(array: SuffixArray, suffixes: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each suffix belongs among ``ordered`` ones, and the most words it shares with any."""
    last = array.ranks[-1]
    at = np.searchsorted(last[ordered], last[suffixes])
    before, after = ordered[np.maximum(at - 1, 0)], ordered[np.minimum(at, len(ordered) - 1)]
    return at, np.maximum(array.shared(suffixes, before), array.shared(suffixes, after))


def _first_sharing(array: SuffixArray, suffixes, widths, low, high, towards: bool) -> np.ndarray:
    """The first entry between ``low`` and ``high`` that shares a width of words (``towards``), or doesn't."""
    low, high = low.copy(), high.copy()
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        shares = array.shared(array.order[middle], suffixes[open_]) >= widths[open_]
        before = shares != towards
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    return low


def search(array: SuffixArray, tests: TestSuffixes) -> tuple[np.ndarray, np.ndarray]:
    """For each test suffix the range of entries that begin with its window; empty if none does."""
    ranges = np.zeros((2, len(tests.starts)), np.int64)
    suffixes = len(array.places) + tests.starts
    at, longest = _nearest(array, suffixes, array.order)
    matched = np.flatnonzero(longest >= tests.windows)
    suffixes, widths, at = suffixes[matched], tests.windows[matched], at[matched]
    # An entry before the suffix's own place shares the window or less, the nearer the more.
    ranges[0, matched] = _first_sharing(array, suffixes, widths, np.zeros_like(at), at, towards=True)
    ranges[1, matched] = _first_sharing(
        array, suffixes, widths, at, np.full_like(at, len(array.order)), towards=False)
    return ranges[0], ranges[1]


def _find(words: Words, tests: TestSuffixes, hit: np.ndarray):
    """Mark hit words in ``hit``; give each text's items and its longest match."""
    texts = len(words.offsets) - 1
    items: list[set[int]] = [set() for _ in range(texts)]
    longest = np.zeros(texts, dtype=np.int64)
    if not len(words.hashes) or not len(tests.starts):
        return items, longest
    array = build_suffix_array(words, tests)
    if not len(array.order):
        return items, longest
    begins, stops = search(array, tests)
    matched = np.flatnonzero(stops > begins)
    edges = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    same: dict[tuple[int, int, int], set[int]] = {}
    for suffix in matched.tolist():
        key = (int(begins[suffix]), int(stops[suffix]), int(tests.windows[suffix]))
        same.setdefault(key, set()).add(int(tests.items[suffix]))
    for (low, high, width), names in same.items():
        starts = array.places[array.order[low:high]]
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + width, -1)
        owners = np.unique(np.searchsorted(words.offsets, starts, side="right") - 1)
        longest[owners] = np.maximum(longest[owners], width)
        for owner in owners.tolist():
            items[owner] |= names
    hit |= np.cumsum(edges[:-1]) > 0
    if len(matched):
        _lengthen(words, array, tests, begins[matched], stops[matched], longest)
    return items, longest


def _lengthen(words, array, tests, begins, stops, longest) -> None:
    """Follow matches beyond their window: to the nearest test suffix of each place."""
    inside = np.zeros(len(array.order) + 1, dtype=np.int64)
    np.add.at(inside, begins, 1)
    np.add.at(inside, stops, -1)
    entries = array.order[np.cumsum(inside[:-1]) > 0]
    suffixes = len(array.places) + tests.starts
    _, shared = _nearest(array, entries, suffixes[np.argsort(array.ranks[-1][suffixes], kind="stable")])
    # Fewer words than the longest window are a part of it at most.
    full = shared >= tests.windows.max()
    owners = np.searchsorted(words.offsets, array.places[entries[full]], side="right") - 1
    np.maximum.at(longest, owners, shared[full])


def _found_type(item_type: T.DataType) -> T.StructType:
    return T.StructType([
        T.StructField("n_words", T.LongType()),
        T.StructField("n_hit", T.LongType()),
        T.StructField("longest", T.LongType()),
        T.StructField("items", T.ArrayType(item_type)),
        T.StructField("spans", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    ])


def _finder(spark: SparkSession, tests: TestSuffixes, ids: list, item_type: T.DataType):
    """A function of (text, what earlier blocks found) for one block of the benchmark."""
    shared = spark.sparkContext.broadcast((tests, ids))
    kind = _found_type(item_type)

    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        tests, ids = shared.value
        batch = pa.RecordBatch.from_arrays([texts, earlier], names=["text", "earlier"])
        out = []
        for part in slices(batch, "text", SHARD_BYTES):
            words = hash_words(part.column("text"), ALNUM)
            before = part.column("earlier").to_pylist()
            hit = np.zeros(len(words.hashes), dtype=bool)
            for text, old in enumerate(before):
                for span in old["spans"] if old else ():
                    start = words.offsets[text]
                    hit[start + span["start"] : start + span["end"]] = True
            items, longest = _find(words, tests, hit)
            edges = np.diff(np.concatenate([[0], hit.view(np.int8), [0]]))
            cuts = words.offsets[1:-1]
            split = cuts[(cuts > 0) & (cuts < len(hit))]
            split = split[hit[split - 1] & hit[split]]
            starts = np.sort(np.concatenate([np.flatnonzero(edges == 1), split]))
            ends = np.sort(np.concatenate([np.flatnonzero(edges == -1), split]))
            bounds = np.searchsorted(starts, words.offsets)
            for text, old in enumerate(before):
                own, first = slice(bounds[text], bounds[text + 1]), int(words.offsets[text])
                names = {ids[item] for item in items[text]} - {None} | set(old["items"] if old else ())
                out.append({
                    "n_words": int(words.offsets[text + 1]) - first,
                    "n_hit": int((ends[own] - starts[own]).sum()),
                    "longest": max(int(longest[text]), old["longest"] if old else 0),
                    "items": sorted(names),
                    "spans": [{"start": s - first, "end": e - first} for s, e in zip(
                        starts[own].tolist(), ends[own].tolist(), strict=True)],
                })
        return pa.array(out, type=earlier.type)

    return F.arrow_udf(find, returnType=kind).asNondeterministic()


def _blocks(benchmark: DataFrame, most: int) -> Iterator[tuple[list, pa.Array]]:
    ids, texts, size = [], [], 0
    for item, text in benchmark.toLocalIterator():
        if texts and size + len(text or "") > most:
            yield ids, pa.array(texts, pa.string())
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text or "")
    yield ids, pa.array(texts, pa.string())


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    found_col: str = "found",
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Add a column that says which words of a text stand in the benchmark too.

    A benchmark item is split into windows of ``window`` words; one with fewer
    words is a single window. ``found_col`` is a struct: ``n_words``; ``n_hit``,
    the words inside any window's occurrence; ``longest``, the longest verbatim
    match in words (0 without a window); ``items``, the sorted ids of items with
    occurring windows; ``spans``, the hit word ranges.

    Words are digits, letters and anything beyond ASCII, with A-Z lower-cased.
    Null and empty texts have none. Items without words match nothing; an item
    without an id marks words but is not named. All other columns stay, except
    that an existing ``found_col`` is replaced.

    The benchmark is read in blocks of bounded size, one pass over the texts each.
    """
    benchmark = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text"))
    item_type = benchmark.schema["id"].dataType
    found: Column = F.lit(None).cast(_found_type(item_type))
    for number, (ids, texts) in enumerate(_blocks(benchmark, block_bytes)):
        finder = _finder(docs.sparkSession, prepare(texts, window), ids, item_type)
        if number:  # so that workers hold one block at a time
            docs, found = materialise(docs), F.col(found_col)
        docs = docs.withColumn(found_col, finder(F.col(text_col), found))
    return docs


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that share no benchmark window, with their columns as they were."""
    found = "_benchmark_matches"
    return with_benchmark_matches(docs, benchmark, text_col, found_col=found).where(
        F.col(f"{found}.n_hit") == 0).drop(found)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What every document shares with the benchmark, word by word."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    names = F.transform("found.items", lambda item: item.cast("string"))
    return with_benchmark_matches(docs, benchmark).select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(names), ","), 256).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
        F.col("found.longest").alias("longest_match"),
        F.col("found.spans").alias("spans"))
