"""Byte-level BPE encoding and decoding with overlapping chunks for long texts.

A text is first split into pre-tokens by a pattern, and each of them is merged
on its own. Most texts are encoded as they are. A long text is cut into chunks
that overlap a little, so that many tasks share it: each chunk is pre-tokenised
from its own start, which may lie inside a pre-token, but soon its boundaries
fall together with those of the chunk before. The pattern never looks back, so
from such a place on both agree, and the text can be cut there into pieces
that are encoded independently.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How texts are split into pre-tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10


@lru_cache(maxsize=2)
def _codec(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in ranks.splitlines() if line.strip())
    }
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def _id_lists(lists: Iterator[list[int]]) -> pa.Array:
    parts, offsets = [], [0]
    for ids in lists:
        parts.append(np.array(ids, dtype=np.int32))
        offsets.append(offsets[-1] + len(ids))
    values = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _encoder(ranks: bytes, pattern: str):
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks, pattern)
        return _id_lists(codec.encode_ordinary(text.as_py() or "") for text in texts)

    return F.arrow_udf(encode, returnType=T.ArrayType(T.IntegerType())).asNondeterministic()


def decoder(ranks: bytes, pattern: str = SPLIT_PATTERN):
    """A column function from a list of token ids to the bytes they stand for; null stays null."""

    def decode(lists: pa.Array) -> pa.Array:
        codec = _codec(ranks, pattern)
        return pa.array(
            # One text at a time: a batch's ids as Python numbers would take much memory.
            (codec.decode_bytes(ids.values.to_numpy().tolist()) if ids.is_valid else None
             for ids in lists),
            pa.binary())

    return F.arrow_udf(decode, returnType=T.BinaryType()).asNondeterministic()


def boundaries(text: str, start: int, pattern: str) -> list[int]:
    """Where pre-tokens end when splitting begins at ``start``; the last may be cut short."""
    return [match.end() for match in regex.compile(pattern).finditer(text, start)]


def _split(chunk: int, overlap: int):
    """Cut texts into chunks that reach ``overlap`` characters into the next one."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kind = pa.schema([
                ("row", batch.schema.field("row").type),
                ("number", pa.int32()),
                ("text", pa.string()),
                ("last", pa.bool_()),
            ])
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py()
                for number, start in enumerate(range(0, len(text), chunk)):
                    yield pa.RecordBatch.from_pylist([{
                        "row": row, "number": number,
                        "text": text[start : start + chunk + overlap],
                        "last": start + chunk >= len(text),
                    }], schema=kind)

    return split


def _seams(chunk: int, overlap: int, pattern: str):
    """Pre-token boundaries near both ends of a chunk, each from its seam on.

    Those in the last characters aren't sure, as the text goes on beyond them.
    """
    kind = T.StructType([
        T.StructField("head", T.ArrayType(T.IntegerType())),
        T.StructField("tail", T.ArrayType(T.IntegerType()))])

    def seams(texts: pa.Array) -> pa.Array:
        heads, tails = [], []
        for text in texts.to_pylist():
            ends = [0, *boundaries(text, 0, pattern)]
            if len(ends) > 1:
                ends.pop()
            heads.append([end for end in ends if end <= overlap])
            tails.append([end - chunk for end in ends if end >= chunk])
        numbers = pa.list_(pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(heads, numbers), pa.array(tails, numbers)], names=["head", "tail"])

    return F.arrow_udf(seams, returnType=kind).asNondeterministic()


def _pieces(chunks: DataFrame, chunk: int, overlap: int, pattern: str) -> DataFrame:
    """(row, number, text): pieces of long texts that start and end at pre-token boundaries."""
    in_text = Window.partitionBy("row").orderBy("number")
    cut = F.array_min(F.array_intersect("seams.head", F.lag("seams.tail").over(in_text)))
    # A seam without a common boundary leaves the rest of the text in one piece.
    found = chunks.withColumn("seams", _seams(chunk, overlap, pattern)("text")).withColumn(
        "cut", F.when(F.col("number") == 0, 0).otherwise(cut)).withColumn(
        "lost", F.max(F.col("cut").isNull()).over(in_text)).withColumn(
        "cut", F.when(~F.col("lost"), F.col("cut")))
    start = F.coalesce("cut", F.lit(0))
    end = F.when(F.col("last"), F.length("text")).otherwise(
        chunk + F.coalesce(F.lead("cut").over(in_text), F.lit(0)))
    parts = found.select(
        "row", "number", F.substring(F.col("text"), start + 1, end - start).alias("text"),
        F.max(F.when(F.col("cut").isNotNull(), F.col("number"))).over(in_text).alias("piece"))
    whole = F.array_sort(F.collect_list(F.struct("number", "text")))
    return parts.groupBy("row", "piece").agg(
        F.array_join(F.transform(whole, lambda part: part["text"]), "").alias("text"))


def encode_texts(
    docs: DataFrame,
    ranks: bytes,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Encode every text: ``id_col`` and ``ids``, the token ids without special tokens.

    ``ranks`` is the content of a rank file: a base64 token and its rank per
    line. Null and empty texts have no tokens. Every row gives one row, repeated
    and null ids included; other columns are not returned.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encode = _encoder(ranks, pattern)
    is_long = F.length("text") > chunk_chars
    short = docs.where(F.coalesce(~is_long, F.lit(True))).select("id", encode("text").alias("ids"))
    long = docs.where(is_long).select(
        F.struct(F.monotonically_increasing_id().alias("n"), "id").alias("row"), "text")
    chunks = long.mapInArrow(_split(chunk_chars, overlap_chars), T.StructType([
        T.StructField("row", long.schema["row"].dataType),
        T.StructField("number", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("last", T.BooleanType()),
    ])).repartition("row", "number")
    encoded = _pieces(chunks, chunk_chars, overlap_chars, pattern).repartition(
        "row", "piece").select("row", "piece", encode("text").alias("ids"))
    ordered = F.array_sort(F.collect_list(F.struct("piece", "ids")))
    joined = encoded.groupBy("row").agg(
        F.flatten(F.transform(ordered, lambda part: part["ids"])).alias("ids"))
    return short.unionByName(joined.select("row.id", "ids")).withColumnRenamed("id", id_col)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The content of a rank file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode, decode again, and give both results' lengths and SHA-256 digests per document."""
    encoded = encode_texts(docs, ranks)
    numbers = F.transform("ids", lambda token: token.cast("string"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(numbers, ","), 256).alias("ids_sha256"),
        F.sha2(decoder(ranks)("ids"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of the whole ``documents`` table."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), read_ranks())
