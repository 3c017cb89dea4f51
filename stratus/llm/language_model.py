"""Language-model scores from a log-frequency Bloom filter.

The filter holds how often words and word pairs occur, without the words. A
count is rounded to a level, the number of binary digits it has, and an n-gram
is entered once for each level up to its own. Probing level after level until
one is missing gives the count back within a factor of two, in a few bits per
n-gram. The filter is built in segments on the workers. Where a corpus has more
n-grams than a broadcast of bounded size can hold, the frequent ones are in the
filter, and words and pairs that it doesn't have are looked up among the others by
joins. Words take at most half of it.

Probabilities interpolate pairs with single words; the mass of words seen once
stands for all unseen ones. A pair counts with the least its level allows and the
word before it with the most, so the chances of all words that the corpus has
after a word never add up to more than 1. Some absent pairs, about 3%, pass the
filter's probes and are scored as if they occurred once.

Beside the model every text gets a plain baseline from exact counts. The
counts of frequent words travel to all workers, as only ``FREQUENT`` words can
each make up more than that share of the tokens; the rest are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.words import NOT_SPACE, Words, distinct_per_text, hash_words, mix, slices
from stratus.session import materialise

#: Words that are frequent enough to be sent to every worker, at most.
FREQUENT = 1 << 19
#: Largest size of the filter; n-grams beyond it are joined.
FILTER_BYTES = 96 << 20
BITS_PER_ENTRY, PROBES = 8, 3
#: Trust in a pair's share after a word seen often, and the count at which half of it is reached.
PAIR_TRUST, HALF_TRUST = 0.7, 4.0

_END = np.uint64(0x5851F42D4C957F2D)
_PAIR = np.uint64(0x9E3779B97F4A7C15)
_PROBE_STEPS = np.arange(PROBES, dtype=np.uint64) * _PAIR
#: Bytes of a pair's key that are kept beside its segment.
_KEY_BYTES = 6
#: More often than any n-gram occurs.
_NEVER = 1 << 62


def tokens_of(texts: pa.Array) -> Words:
    """Word hashes of every text, each text followed by its end token."""
    words = hash_words(texts, NOT_SPACE)
    ends = words.offsets[1:]
    return Words(np.insert(words.hashes, ends, _END), words.offsets + np.arange(len(words.offsets)))


def pair_keys(tokens: Words) -> np.ndarray:
    """A key for every token but each text's first, together with the one before it."""
    keys = mix(tokens.hashes[:-1] * _PAIR + tokens.hashes[1:])
    inside = np.ones(len(keys) + 1, dtype=bool)
    inside[tokens.offsets[:-1]] = False
    return keys[inside[1:]]


def _counted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    values = np.sort(values)
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])[: len(values)])
    return values[starts], np.diff(np.append(starts, len(values)))


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    """The part of the filter, by their top bits, that keys belong to."""
    return (keys >> np.uint64(65 - segments.bit_length())).astype(np.int64) if segments > 1 else (
        np.zeros(len(keys), np.int64))


_PARTS = pa.schema([
    ("size", pa.int32()), ("segment", pa.int32()), ("once", pa.binary()),
    ("often", pa.binary()), ("counts", pa.binary())])


def _pack_pairs(keys: np.ndarray) -> bytes:
    """Pair keys without their top bytes, which the segment tells in part."""
    return np.ascontiguousarray(keys.view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]).tobytes()


def _unpack_pairs(packed: bytes) -> np.ndarray:
    data = np.frombuffer(packed, dtype=np.uint8).reshape(-1, _KEY_BYTES)
    keys = np.zeros((len(data), 8), dtype=np.uint8)
    keys[:, :_KEY_BYTES] = data
    return keys.view(np.uint64).reshape(-1)


def _count(segments: int):
    """Count words (size 1) and pairs (size 2) of a slice, packed by segment of their keys."""

    def pack(keys: np.ndarray, size: int) -> bytes:
        return keys.tobytes() if size == 1 else _pack_pairs(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                tokens = tokens_of(part.column("text"))
                rows = []
                for size, values in ((1, tokens.hashes), (2, pair_keys(tokens))):
                    keys, counts = _counted(values)
                    bounds = np.searchsorted(_segment(keys, segments), np.arange(segments + 1))
                    for segment, (start, end) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                        own, n = keys[start:end], counts[start:end]
                        if len(own):
                            rows.append({
                                "size": size, "segment": segment, "once": pack(own[n == 1], size),
                                "often": pack(own[n > 1], size), "counts": n[n > 1].tobytes()})
                yield pa.RecordBatch.from_pylist(rows, schema=_PARTS)

    return count


def _merge(table: pa.Table) -> pa.Table:
    """Add up the counts of one segment; pairs that occur once are packed without a count."""
    size, segment = table.column("size")[0].as_py(), table.column("segment")[0].as_py()

    def unpack(name: str) -> np.ndarray:
        data = b"".join(table.column(name).to_pylist())
        return np.frombuffer(data, dtype=np.uint64) if size == 1 else _unpack_pairs(data)

    once, often = unpack("once"), unpack("often")
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), dtype=np.int64)
    keys = np.concatenate([once, often])
    counts = np.concatenate([np.ones(len(once), np.int64), counts])
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    keys, counts = keys[starts], np.add.reduceat(counts, starts)
    single = b""
    if size == 2:
        single = _pack_pairs(keys[counts == 1])
        keys, counts = keys[counts > 1], counts[counts > 1]
    return pa.table({
        "size": pa.array([size], pa.int32()), "segment": pa.array([segment], pa.int32()),
        "keys": pa.array([keys.view(np.int64)], pa.list_(pa.int64())),
        "counts": pa.array([counts], pa.list_(pa.int64())),
        "once": pa.array([single], pa.binary())})


def levels(counts: np.ndarray) -> np.ndarray:
    """Binary digits of each count."""
    return np.frexp(counts.astype(np.float64))[1]


def typical_counts(level: np.ndarray) -> np.ndarray:
    """The middle (on a log scale) of the counts that share a level; 0 for level 0."""
    return np.where(level > 1, np.sqrt(0.5) * 2.0**level, np.minimum(level, 1))


def least_counts(level: np.ndarray) -> np.ndarray:
    """The smallest count of a level; 0 for level 0."""
    return np.where(level > 0, 2.0 ** (level - 1), 0.0)


def _places(keys: np.ndarray, level, probe: int, sizes) -> np.ndarray:
    """The bit of an n-gram at a level that one of the probes looks at."""
    entry = keys + np.uint64(0xA0761D6478BD642F) * np.asarray(level, dtype=np.uint64)
    return (mix(entry + _PROBE_STEPS[probe]) % np.asarray(sizes, dtype=np.uint64)).astype(np.int64)


def _build(least_words: int, least_pairs: int):
    """Turn each segment's counts into bits, for words and pairs that occur often enough."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, segments, keys, counts, once = (batch.column(name) for name in (
                "size", "segment", "keys", "counts", "once"))
            for row in range(batch.num_rows):
                size = sizes[row].as_py()
                n = counts[row].values.to_numpy()
                kept = n >= (least_words if size == 1 else least_pairs)
                own, level = keys[row].values.to_numpy().view(np.uint64)[kept], levels(n[kept])
                if size == 2 and least_pairs == 1:
                    single = _unpack_pairs(once[row].as_py())
                    own = np.concatenate([own, single])
                    level = np.concatenate([level, np.ones(len(single), level.dtype)])
                entries = int(level.sum())
                places = (entries * BITS_PER_ENTRY + 7) // 8 * 8
                bits = np.zeros(places, dtype=bool)
                for at in range(1, int(level.max(initial=0)) + 1):
                    entered = own[level >= at]
                    for probe in range(PROBES):
                        bits[_places(entered, at, probe, places)] = True
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size], pa.int32()), pa.array([segments[row].as_py()], pa.int32()),
                     pa.array([np.packbits(bits, bitorder="little").tobytes()])],
                    names=["size", "segment", "bits"])

    return build


@dataclass
class CountFilter:
    """Bits of all segments, one after another, with the place and size of each."""

    bits: np.ndarray
    starts: np.ndarray  # in bits, by n-gram size and segment
    sizes: np.ndarray

    def stored_pairs(self, keys: np.ndarray) -> np.ndarray:
        """Pair keys as ``_pairs_from`` names them: the segment, then the bytes kept."""
        segment = _segment(keys, self.sizes.shape[1]).astype(np.uint64)
        low = np.uint64(8 * _KEY_BYTES)
        return (segment << low | keys & ((np.uint64(1) << low) - np.uint64(1))).view(np.int64)

    def level(self, keys: np.ndarray, size: int) -> np.ndarray:
        """Probe level after level; the last one present is the count's, and 0 means none."""
        segment = _segment(keys, self.sizes.shape[1])
        if size == 2:
            keys = keys & np.uint64((1 << 8 * _KEY_BYTES) - 1)
        starts, sizes = self.starts[size - 1, segment], self.sizes[size - 1, segment]
        found = np.zeros(len(keys), dtype=np.int64)
        active = np.flatnonzero(sizes > 0)
        level = 1
        while len(active):
            for probe in range(PROBES):
                places = starts[active] + _places(keys[active], level, probe, sizes[active])
                active = active[self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1]
            found[active] = level
            level += 1
        return found


@dataclass
class OpenPairs:
    """Pairs that the filter doesn't have but the rarer ones may.

    A pair's least count ``n`` multiplies its token's chance by
    ``1 + min(n / before, 1) * gain``.
    """

    tokens: np.ndarray  # places of the second words
    pairs: np.ndarray
    before: np.ndarray
    gain: np.ndarray


def _counts_of(words: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The counts of word hashes in a sorted list of known ones, 0 for all others."""
    if not len(known):
        return np.zeros(len(words), dtype=np.int64)
    own = words.view(np.int64)
    places = np.minimum(np.searchsorted(known, own), len(known) - 1)
    return np.where(known[places] == own, counts[places], 0)


@dataclass
class Model:
    """What a corpus says about its words: the filter, totals, and frequent words' exact counts."""

    counts: CountFilter
    tokens: int
    words: int
    typical: float  # sum of all words' typical counts
    unseen: float  # chance of a word that the corpus doesn't have
    frequent: np.ndarray  # sorted hashes
    frequent_counts: np.ndarray
    least_words: int  # words and pairs seen less often are not in the filter
    least_pairs: int

    def frequent_count(self, words: np.ndarray) -> np.ndarray:
        """The exact counts of frequent words, 0 for all others."""
        return _counts_of(words, self.frequent, self.frequent_counts)

    def absent(self, words: np.ndarray) -> np.ndarray:
        """Which words the model can't tell from unseen ones without looking them up."""
        return (self.counts.level(words, 1) == 0) & (self.frequent_count(words) == 0)

    def log_chances(
        self, tokens: Words, rarer: tuple[np.ndarray, np.ndarray] | None = None
    ) -> tuple[np.ndarray, OpenPairs]:
        """log10 probability of every token given the one before it in its text.

        ``rarer`` has the sorted hashes and the counts of words that the filter
        lacks. Pairs missing from the filter count as unseen here and are returned
        if they may be among the rarer ones.
        """
        distinct, places = np.unique(tokens.hashes, return_inverse=True)
        exact = self.frequent_count(distinct)
        level = self.counts.level(distinct, 1)
        if self.least_words > 1:
            looked_up = exact if rarer is None else np.maximum(exact, _counts_of(distinct, *rarer))
            level = np.where(looked_up > 0, levels(looked_up), level)
        count = typical_counts(level)[places]
        most = np.where(exact > 0, exact, np.maximum(2.0**level - 1, 0))[places]
        chance = np.where(
            count > 0, (1 - self.unseen) * count / max(self.typical, 1.0), self.unseen)
        later = np.ones(len(count), dtype=bool)
        later[tokens.offsets[:-1]] = False
        later = np.flatnonzero(later)
        before = most[later - 1]
        keys = pair_keys(tokens)
        pair = least_counts(self.counts.level(keys, 2))
        share = np.minimum(pair / np.maximum(before, 1), 1)
        trust = np.where(before > 0, PAIR_TRUST * before / (before + HALF_TRUST), 0)
        alone = np.maximum((1 - trust) * chance[later], 1e-300)
        # The corpus has both words of each of its pairs.
        is_open = (pair == 0) & (before > 0) & (count[later] > 0) & (self.least_pairs > 1)
        chance[later] = trust * share + alone
        return np.log10(np.maximum(chance, 1e-300)), OpenPairs(
            later[is_open], self.counts.stored_pairs(keys[is_open]), before[is_open],
            (trust / alone)[is_open])


def _segments(docs: DataFrame) -> int:
    """Enough segments that one stays small: two or more per input partition, a power of two."""
    return 1 << min(2 * docs.rdd.getNumPartitions(), 1 << 15).bit_length()


def count_ngrams(texts: DataFrame, segments: int) -> DataFrame:
    """Exact counts of all words and pairs, one row per size and segment of keys.

    ``once`` has the pairs that occur once, ``keys`` and ``counts`` all else.
    """
    packed = texts.select("text").mapInArrow(_count(segments), (
        "size int, segment int, once binary, often binary, counts binary"))
    return materialise(packed.groupBy("size", "segment").applyInArrow(
        _merge, "size int, segment int, keys array<long>, counts array<long>, once binary"))


def _typical(n: Column) -> Column:
    """``typical_counts`` of the level of a count."""
    return F.when(n > 1, F.sqrt(F.lit(0.5)) * F.pow(F.lit(2.0), F.length(F.bin(n)))).otherwise(1.0)


def _single_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment, once in zip(batch.column("segment"), batch.column("once"), strict=True):
            pairs = _unpack_pairs(once.as_py()) | np.uint64(segment.as_py() << 8 * _KEY_BYTES)
            yield pa.RecordBatch.from_arrays(
                [pa.array(pairs.view(np.int64)), pa.array(np.ones(len(pairs), np.int64))], names=["pair", "n"])


def _pairs_from(counted: DataFrame) -> DataFrame:
    """(pair, n) of all pairs."""
    pairs = counted.where("size = 2")
    repeated = pairs.select("segment", F.explode(F.arrays_zip("keys", "counts")).alias("p")).select(
        F.shiftleft(F.col("segment").cast("long"), 8 * _KEY_BYTES).bitwiseOR(F.col("p.keys")).alias("pair"),
        F.col("p.counts").alias("n"))
    return repeated.unionAll(pairs.select("segment", "once").mapInArrow(_single_pairs, "pair long, n long"))


def _entries(counts: DataFrame) -> list[tuple[int, int]]:
    """How many filter entries the n-grams of each count ``n`` need, the most frequent first."""
    return [tuple(row) for row in counts.groupBy(F.least("n", F.lit(1 << 16)).alias("n")).agg(
        F.sum(F.length(F.bin("n")))).orderBy(F.desc("n")).collect()]


def _fill(entries: list[tuple[int, int]], room: int) -> tuple[int, int]:
    """The least count whose n-grams still fit, and the room left after them."""
    least = _NEVER
    for n, needed in entries:
        if needed > room:
            break
        least, room = n, room - needed
    return least, room


def learn(counted: DataFrame, words: DataFrame, segments: int, filter_bytes: int) -> Model:
    """Gather the model from ``count_ngrams`` and its table of single words."""
    digits, typical = F.length(F.bin("n")), _typical(F.col("n"))
    tokens, distinct, once, levels_sum, all_typical = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1),
        F.coalesce(F.sum(digits), F.lit(0)), F.coalesce(F.sum(typical), F.lit(0.0))).first()
    # N-grams enter from the most frequent down, as long as they fit: words, then pairs.
    room = filter_bytes * 8 // BITS_PER_ENTRY
    least_words, left = 1, room - levels_sum
    if levels_sum > room // 2:
        least_words, left = _fill(_entries(words), room // 2)
        left += room - room // 2
    pairs = counted.where("size = 2")
    single = pairs.agg(F.coalesce(F.sum(F.length("once")), F.lit(0))).first()[0] // _KEY_BYTES
    least_pairs, _ = _fill([*_entries(pairs.select(F.explode("counts").alias("n"))), (1, single)], left)
    rows = counted.mapInArrow(_build(least_words, least_pairs), "size int, segment int, bits binary")
    parts = rows.toArrow()
    size, segment = (parts.column(name).to_numpy() for name in ("size", "segment"))
    bits = [np.frombuffer(part.as_py(), np.uint8) for part in parts.column("bits")]
    starts, sizes = np.zeros((2, segments), np.int64), np.zeros((2, segments), np.int64)
    lengths = np.array([8 * len(part) for part in bits], dtype=np.int64)
    sizes[size - 1, segment] = lengths
    starts[size - 1, segment] = np.cumsum(lengths) - lengths
    # At most FREQUENT words can have such a share of all tokens.
    frequent = words.where(F.col("n") >= max(tokens / FREQUENT, 1)).toArrow().sort_by("word")
    hashes = frequent.column("word").to_numpy()
    return Model(
        CountFilter(np.concatenate(bits) if bits else np.zeros(0, np.uint8), starts, sizes),
        int(tokens), int(distinct), float(all_typical), (once + 1) / (tokens + 2),
        hashes, frequent.column("n").to_numpy(), least_words, least_pairs)


def _absent_words(model):
    """Number the texts and list each one's distinct words that the model lacks."""

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = tokens_of(part.column("text"))
                absent = np.flatnonzero(model.value.absent(tokens.hashes))
                own = distinct_per_text(
                    Words(tokens.hashes[absent], np.searchsorted(absent, tokens.offsets)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(number, number + part.num_rows)), part.column("id"), part.column("text"),
                     pa.ListArray.from_arrays(
                         pa.array(own.offsets.astype(np.int32)), pa.array(own.hashes.view(np.int64)))],
                    names=["row", "id", "text", "absent"])
                number += part.num_rows

    return list_words


def _with_rarer_words(texts: DataFrame, words: DataFrame, model) -> DataFrame:
    """Texts with ``word`` and ``n``: the counts of their words that the filter has no room for."""
    listed = materialise(texts.mapInArrow(_absent_words(model), T.StructType([
        T.StructField("row", T.LongType()),
        *texts.schema.fields,
        T.StructField("absent", T.ArrayType(T.LongType())),
    ])))
    found = listed.select("row", F.explode("absent").alias("word")).join(words, "word").groupBy("row").agg(
        F.collect_list(F.struct("word", "n")).alias("rarer"))
    return listed.join(found, "row", "left").select("id", "text", "rarer.word", "rarer.n")


def _rarer_words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray] | None:
    if "word" not in part.schema.names:
        return None
    words, counts = (part.column(name).flatten().to_numpy() for name in ("word", "n"))
    order = np.argsort(words)
    return words[order], counts[order]


def _score(model):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        own = model.value
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = tokens_of(part.column("text"))
                starts = tokens.offsets[:-1]
                words = tokens.hashes.view(np.int64)
                counts = own.frequent_count(tokens.hashes)
                known = counts > 0
                rare = np.flatnonzero(~known)
                bounds = np.searchsorted(rare, tokens.offsets)
                chances, unsettled = own.log_chances(tokens, _rarer_words(part))
                pair_bounds = np.searchsorted(unsettled.tokens, tokens.offsets)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.arange(number, number + part.num_rows)),
                        part.column("id"),
                        pa.array(tokens.counts),
                        pa.array(np.add.reduceat(known.astype(np.int64), starts)),
                        pa.array(np.add.reduceat(np.log10(counts + 1.0), starts)),
                        pa.array(np.add.reduceat(chances, starts)),
                        pa.ListArray.from_arrays(
                            pa.array(bounds.astype(np.int32)), pa.array(words[rare])),
                        *(pa.ListArray.from_arrays(pa.array(pair_bounds.astype(np.int32)), pa.array(values))
                          for values in (unsettled.pairs, unsettled.before.astype(np.float32),
                                         unsettled.gain.astype(np.float32))),
                    ],
                    names=["row", "id", "n_tokens", "n_known", "base", "score", "rare",
                           "pair", "before", "gain"])
                number += part.num_rows

    return score


def _with_rarer_pairs(scored: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add to the scores what pairs outside the filter contribute."""
    least = F.pow(F.lit(2.0), F.length(F.bin("n")) - 1)
    share = F.least(least / F.col("before"), F.lit(1.0))
    gained = scored.select("row", F.inline(F.arrays_zip("pair", "before", "gain"))).join(pairs, "pair").groupBy("row").agg(
        F.sum(F.log10(1 + share * F.col("gain"))).alias("_gained"))
    return scored.join(gained, "row", "left").withColumn(
        "score", F.col("score") + F.coalesce("_gained", F.lit(0.0)))


def score_texts(
    docs: DataFrame, learnt_from: Column, id_col: str = "doc_id", text_col: str = "text",
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Score all texts with a model of those rows where ``learnt_from`` holds.

    Returns ``id_col``; ``n_tokens``, the words and one end; ``n_known``, those
    that the corpus has; ``train_tokens``, the corpus's tokens; ``base_score``,
    the log10 probability by exact single-word counts plus one; ``score``, the
    log10 probability by the model. Null and empty texts have just their end.
    Every row gives one row, repeated and null ids included. If nothing can be
    learnt from, all words are unseen. ``filter_bytes`` decides which words and pairs
    are broadcast and which are joined; all of them count.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    corpus = docs.where(learnt_from).select(F.col(text_col).alias("text"))
    segments = _segments(corpus)
    counted = count_ngrams(corpus, segments)
    words = counted.where("size = 1").select(
        F.explode(F.arrays_zip("keys", "counts")).alias("w")).select(
        F.col("w.keys").alias("word"), F.col("w.counts").alias("n"))
    model = learn(counted, words, segments, filter_bytes)
    sent = docs.sparkSession.sparkContext.broadcast(model)
    id_type = texts.schema["id"].dataType
    if model.least_words > 1:
        texts = _with_rarer_words(texts, words, sent)
    long, double = T.LongType(), T.DoubleType()
    scored = materialise(texts.mapInArrow(
        _score(sent), T.StructType([
            T.StructField("row", long),
            T.StructField("id", id_type),
            T.StructField("n_tokens", long),
            T.StructField("n_known", long),
            T.StructField("base", double),
            T.StructField("score", double),
            T.StructField("rare", T.ArrayType(long)),
            T.StructField("pair", T.ArrayType(long)),
            T.StructField("before", T.ArrayType(T.FloatType())),
            T.StructField("gain", T.ArrayType(T.FloatType())),
        ])))
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(
        F.count("*").alias("_known"), F.sum(F.log10(F.col("n") + 1)).alias("_base"))
    if model.least_pairs > 1:
        scored = _with_rarer_pairs(scored, _pairs_from(counted).where(F.col("n") < model.least_pairs))
    total = F.log10(F.lit(float(model.tokens + model.words + 1)))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("_base", F.lit(0.0)) - F.col("n_tokens") * total).alias("base_score"),
        "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table; every seventh id, by its checksum, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(docs, ~held_out).withColumn("held_out", held_out)
