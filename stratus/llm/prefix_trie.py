"""The trie of all conversations, to share the work on common beginnings.

Conversations that begin with the same turns share the nodes for them. A node's
conversations stand next to each other in the order of their paths, so a range
partition keeps almost every subtree in one shard, which finishes it by reading
its sorted paths once. Only nodes on the path where one shard ends and the next
begins have conversations in both. The trie of these splitter paths, the
skeleton, is broadcast: shards hand over partial sums for its nodes, and a
reduction adds them up.

A path is cut into segments of ``SEGMENT_TURNS`` turns, each a small trie of its
own below the node where it begins. So no row grows with a conversation, and the
skeleton holds at most that many nodes per shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.session import materialise

#: Turns of a path that one row holds.
SEGMENT_TURNS = 64
#: A path is the 16-byte name of the node it begins at and, per turn, an MD5 and a length.
ROOT_BYTES, TURN_BYTES = 16, 20
#: Ids of conversations with the same path are joined in pieces of ids that agree but for so many bits.
PIECE_BITS = 10
#: Nodes that a task returns at a time.
NODES_PER_BATCH = 10_000

PATHS = T.StructType([
    T.StructField("path", T.BinaryType()),
    T.StructField("offset", T.LongType()),
    T.StructField("next_root", T.BinaryType()),
    T.StructField("conv_id", T.LongType()),
    T.StructField("n_convs", T.LongType()),
    T.StructField("ends_sha256", T.StringType())])
NODES = T.StructType([
    T.StructField("node", T.BinaryType()),  # of skeleton nodes only
    T.StructField("parent", T.BinaryType()),  # where the parent is one
    T.StructField("root", T.BinaryType()),  # of nodes that segments begin at
    T.StructField("top", T.LongType()),
    T.StructField("conv_id", T.LongType()),
    T.StructField("depth", T.LongType()),
    T.StructField("parent_conv_id", T.LongType()),
    T.StructField("n_convs", T.LongType()),
    T.StructField("n_children", T.LongType()),
    T.StructField("n_leaves", T.LongType()),
    T.StructField("saved_tokens", T.LongType()),
    T.StructField("ends_sha256", T.StringType())])
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _bytes(number: Column, digits: int) -> Column:
    return F.unhex(F.lpad(F.hex(number), digits, "0"))


def _segments(turns: DataFrame, members: DataFrame, segment_turns: int) -> DataFrame:
    """(conv_id, segment, path, next_root): each conversation's path in segments.

    ``turns`` has conv_id, turn and step, the turn's bytes in a path. ``next_root``
    names the node where the next segment begins; the last segment has none.
    """
    in_order = Window.partitionBy("conv_id").orderBy(
        F.col("step").isNull(), F.col("turn").asc_nulls_first(), "step")
    rows = turns.unionByName(members, allowMissingColumns=True).withColumn(
        "at", F.row_number().over(in_order) - 1)
    step = F.when(F.col("step").isNotNull(), F.struct("at", F.hex("step").alias("step")))
    cut = rows.groupBy(
        "conv_id", F.when(F.col("step").isNull(), 0).otherwise(
            F.floor(F.col("at") / segment_turns)).cast("long").alias("segment"),
    ).agg(F.array_sort(F.collect_list(step)).alias("steps")).select(
        "conv_id", "segment",
        F.unhex(F.array_join(F.transform("steps", lambda one: one["step"]), "")).alias("steps"))
    # A node is named by all steps up to it: two hashes of each segment, combined by exclusive or.
    on_path = Window.partitionBy("conv_id").orderBy("segment")
    so_far = on_path.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = cut.withColumn("end", F.concat(
        _bytes(F.bit_xor(F.xxhash64("segment", "steps")).over(so_far), 16),
        _bytes(F.bit_xor(F.xxhash64("steps", "segment", F.lit(1))).over(so_far), 16)))
    first = F.unhex(F.lit("00" * ROOT_BYTES))
    return named.select(
        "conv_id", "segment",
        F.concat(F.coalesce(F.lag("end").over(on_path), first), "steps").alias("path"),
        F.when(F.lead("segment").over(on_path).isNotNull(), F.col("end")).alias("next_root"))


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its pieces, which come in the order of their ids."""
    kind, current, digest = PATHS.names, None, None

    def finished(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(column, type_) for column, type_ in zip(
                zip(*rows, strict=True), (pa.binary(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.string()),
                strict=True)], names=kind)

    for batch in batches:
        rows = []
        for path, offset, next_root, conv_id, n_convs, ids in zip(*(
                batch.column(name).to_pylist() for name in (*kind[:-1], "ids")), strict=True):
            if current is None or current[0] != path:
                if current is not None:
                    rows.append((*current, digest.hexdigest()))
                current, digest, ended = [path, offset, next_root, conv_id, 0], hashlib.sha256(), False
            current[2] = current[2] or next_root
            current[3] = min(current[3], conv_id)
            current[4] += n_convs
            if ids:
                digest.update(f",{ids}".encode() if ended else ids.encode())
                ended = True
        if rows:
            yield finished(rows)
    if current is not None:
        yield finished([(*current, digest.hexdigest())])


def _distinct_paths(segments: DataFrame, segment_turns: int) -> DataFrame:
    """One row per path segment, however many conversations run through it (``PATHS``)."""
    piece = F.shiftright("conv_id", PIECE_BITS)
    ending = F.array_sort(F.collect_list(F.when(F.col("next_root").isNull(), F.col("conv_id"))))
    pieces = segments.groupBy("path", piece.alias("piece")).agg(
        (F.max("segment") * segment_turns).alias("offset"), F.max("next_root").alias("next_root"),
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.array_join(ending.cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("path").sortWithinPartitions("path", "piece").mapInArrow(_join_pieces, PATHS)


@dataclass(slots=True)
class _Node:
    """An open node of the path that a shard is reading."""

    end: int  # of its path in bytes
    depth: int
    chars: int
    begun_before: bool  # its first conversations are in an earlier shard
    goes_on: bool  # its last ones are in a later shard
    top: int | None = None
    continues: bool = False
    smallest: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str = NO_ENDS
    waiting: list = field(default_factory=list)  # finished children, until the smallest id is sure

    @property
    def in_skeleton(self) -> bool:
        return self.begun_before or self.goes_on

    def add(self, n_convs: int, smallest: int, children: int, leaves: int, saved: int) -> None:
        self.n_convs += n_convs
        self.smallest = smallest if self.smallest is None else min(self.smallest, smallest)
        self.n_children += children
        self.n_leaves += leaves
        self.saved += saved


def shared_path(one: bytes, other: bytes) -> bytes:
    """The path down to the last node that both paths run through; empty if there is none."""
    if one[:ROOT_BYTES] != other[:ROOT_BYTES]:
        return b""
    at, most = ROOT_BYTES, min(len(one), len(other))
    while at < most and one[at : at + TURN_BYTES] == other[at : at + TURN_BYTES]:
        at += TURN_BYTES
    return one[:at]


def _name(path: bytes) -> bytes:
    return hashlib.md5(path, usedforsecurity=False).digest()


class _Shard:
    """Builds the nodes of sorted paths; ``rows`` are finished ones."""

    def __init__(self, before: bytes, after: bytes) -> None:
        self.before, self.after = before, after  # paths shared with the neighbouring shards
        self.path, self.open, self.rows = b"", [], []

    def read(self, path: bytes, offset: int, continues: bool, top: int | None, ends: str, sums: tuple) -> None:
        shared = len(shared_path(self.path, path))
        while self.open and self.open[-1].end > shared:
            self.close()
        is_first, self.path = not self.path, path
        for end in range(self.open[-1].end + TURN_BYTES if self.open else ROOT_BYTES, len(path) + 1, TURN_BYTES):
            level = (end - ROOT_BYTES) // TURN_BYTES
            self.open.append(_Node(
                end, offset + level, int.from_bytes(path[end - 4 : end], "big") if level else 0,
                begun_before=is_first and end <= len(self.before),
                goes_on=end <= len(self.after) and self.after[:end] == path[:end],
                top=None if level else top))
        node = self.open[-1]
        node.continues, node.ends = continues, ends
        node.add(*sums)

    def close(self) -> None:
        node = self.open.pop()
        parent = self.open[-1] if self.open else None
        if not (node.n_children or node.continues or node.in_skeleton):
            node.n_leaves += 1
        # One copy of the text has to be read; it is subtracted where the node begins.
        node.saved += (node.n_convs - (not node.begun_before)) * node.chars
        path = self.path[: node.end]
        name = _name(path) if node.in_skeleton else None
        for row in node.waiting:
            row[6] = node.smallest if node.top is None else node.top
        self.rows += node.waiting
        above = _name(path[:-TURN_BYTES]) if parent is not None and parent.in_skeleton else None
        row = [name, above, None if parent else path, node.top, node.smallest, node.depth, None,
               node.n_convs, node.n_children, node.n_leaves, node.saved, node.ends]
        (self.rows if parent is None or parent.in_skeleton else parent.waiting).append(row)
        if parent is not None:
            parent.add(node.n_convs, node.smallest, not node.begun_before, node.n_leaves, node.saved)

    def batches(self, least: int) -> Iterator[pa.RecordBatch]:
        kinds = {T.BinaryType(): pa.binary(), T.LongType(): pa.int64(), T.StringType(): pa.string()}
        while self.rows and len(self.rows) >= least:
            part, self.rows = self.rows[:NODES_PER_BATCH], self.rows[NODES_PER_BATCH:]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kinds[of.dataType]) for column, of in zip(
                    zip(*part, strict=True), NODES.fields, strict=True)], names=NODES.names)


def _finish_shards(skeleton: Broadcast):
    """Read each shard's sorted paths once and return its nodes."""
    columns = ("path", "offset", "next_root", "top", "ends_sha256",
               "n_convs", "conv_id", "more_children", "more_leaves", "more_saved")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for path, offset, next_root, top, ends, *sums in zip(
                    *(batch.column(name).to_pylist() for name in columns), strict=True):
                shard = shard or _Shard(*skeleton.value[path])
                shard.read(path, offset, next_root is not None, top, ends, sums)
            if shard:
                yield from shard.batches(NODES_PER_BATCH)
        if shard:
            while shard.open:
                shard.close()
            yield from shard.batches(0)

    return finish


def _nodes(paths: DataFrame) -> DataFrame:
    """All nodes of the paths' tries (``NODES``), those that segments begin at included.

    ``paths`` has, besides ``PATHS``, what lies below a segment's last node (more_children,
    more_leaves, more_saved), and ``top``, the smallest id at the node where it begins.
    """
    shards = materialise(paths.repartitionByRange("path").sortWithinPartitions("path"))
    ranges = shards.groupBy(F.spark_partition_id()).agg(
        F.min("path").alias("first"), F.max("path").alias("last")).orderBy("first").collect()
    ranges = [(bytes(row["first"]), bytes(row["last"])) for row in ranges]
    splitters = [b"", *(shared_path(one[1], other[0]) for one, other in zip(ranges, ranges[1:])), b""]
    skeleton = {first: (splitters[at], splitters[at + 1]) for at, (first, _) in enumerate(ranges)}
    found = materialise(shards.mapInArrow(
        _finish_shards(shards.sparkSession.sparkContext.broadcast(skeleton)), NODES))
    reduced = materialise(found.where(F.col("node").isNotNull()).groupBy("node").agg(
        *(F.max(name).alias(name) for name in ("parent", "root", "top", "depth", "parent_conv_id")),
        F.min("conv_id").alias("conv_id"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        # The node's own conversations come first, in the shard that it begins in.
        F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS))
        .alias("ends_sha256")))
    # At most one node per turn of a segment and shard.
    parents = F.broadcast(reduced.select(
        F.col("node").alias("parent"), F.coalesce("top", "conv_id").alias("found_parent")))
    return found.where(F.col("node").isNull()).unionByName(reduced).join(parents, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "found_parent"))


def _with_segments_below(paths: DataFrame, segments: DataFrame) -> DataFrame:
    """Add to each path what follows it in later segments, and the id at the node it begins at."""
    nothing = {"more_children": F.lit(0).cast("long"), "more_leaves": F.lit(0).cast("long"),
               "more_saved": F.lit(0).cast("long")}
    root = F.substring("path", 1, ROOT_BYTES)
    whole = (F.col("offset") == 0) & F.col("next_root").isNull()
    tops = paths.where(F.col("next_root").isNotNull()).select(
        F.col("next_root").alias("root"), F.col("conv_id").alias("top"))
    later = _nodes(paths.where(F.col("offset") > 0).withColumns(
        {**nothing, "top": F.lit(None).cast("long")})).where(F.col("root").isNotNull())
    # Each later trie counts once, for its smallest conversation, and so for every node above it.
    down = Window.partitionBy("conv_id").orderBy(F.desc("segment")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    below = segments.where(F.col("segment") > 0).select("conv_id", "segment", root.alias("root")).join(
        later.select("root", "conv_id", "n_children", "n_leaves", "saved_tokens"),
        ["root", "conv_id"], "left").select(
        F.col("root").alias("next_root"), F.coalesce("n_children", F.lit(0)).alias("children"),
        F.coalesce(F.sum("n_leaves").over(down), F.lit(0)).alias("leaves"),
        F.coalesce(F.sum("saved_tokens").over(down), F.lit(0)).alias("saved")).groupBy("next_root").agg(
        F.sum("children").alias("more_children"), F.sum("leaves").alias("more_leaves"),
        F.sum("saved").alias("more_saved"))
    cut = paths.where(~whole).withColumn("root", root).join(tops, "root", "left").join(
        below, "next_root", "left").select(
        *PATHS.names, "top", *(F.coalesce(name, zero).alias(name) for name, zero in nothing.items()))
    return paths.where(whole).withColumns({**nothing, "top": F.lit(None).cast("long")}).unionByName(cut)


def conversation_trie(
    conversations: DataFrame,
    members: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Every distinct beginning of the conversations, one row each.

    A node stands for the conversations that start with the same ``depth`` turns,
    equal in role and text. ``conv_id`` is the smallest of them, ``n_convs`` their
    number, ``parent_conv_id`` the parent's ``conv_id`` (null at depth 0).
    ``n_leaves`` counts the childless nodes from here down, ``saved_tokens`` the
    characters that need not be read again when each node is read once.
    ``ends_sha256`` is the digest of the ids, ascending and joined by commas,
    that have no further turn.

    Ids are whole numbers. Turns are ordered by ``turn_col``, null first, then
    turns with equal numbers in a fixed order of their contents; repeated rows are
    turns of their own. Null roles and texts are empty ones. Rows without an id
    belong to no conversation. ``members`` may name conversations without turns in
    its column ``id_col``. No conversations at all have no nodes.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turns = conversations.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.concat(digest, _bytes(F.length(text), 8)).alias("step"))
    ids = turns.select("conv_id") if members is None else members.where(
        F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id"))
    segments = materialise(_segments(turns, ids.distinct() if members is not None else ids.limit(0), segment_turns))
    paths = materialise(_distinct_paths(segments, segment_turns))
    nodes = _nodes(_with_segments_below(paths, segments))
    # Where a segment begins, the segment before has the same node.
    return nodes.where(F.col("root").isNull() | (F.col("depth") == 0)).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        "ends_sha256")
