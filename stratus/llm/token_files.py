"""Token ids of a corpus as Arrow files of equal-length sequences.

Documents are laid end to end in the order of their ids and cut into sequences
of one length, each with a mask of the places that hold tokens. A shard is an
Arrow IPC file whose batches hold fixed-size lists, so that a reader maps it
into memory and gets any sequence without copying or parsing. A second file
per shard says where each document lies.

Texts are encoded with the ``tokenizers`` library. Its time goes into the same
words again and again, so a text is cut at blanks, line breaks, commas and full
stops, where the tokenizer's own split pattern always cuts too, and each
distinct piece is encoded once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.llm.words import hash_spans, slices, text_buffer
from stratus.session import materialise, run_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
#: Tokens of a sequence, sequences of a batch.
SEQUENCE, BATCH = 2048, 256
#: Id that ends every document.
END_ID = 2
#: Distinct pieces remembered by a worker.
PIECES = 500_000

_CODES = np.arange(256)
#: ASCII characters that are surely not white space, and the letters and digits among them.
_SIGN = (_CODES > 32) & (_CODES < 127)
_LETTER = np.array([chr(code).isalnum() and code < 128 for code in range(256)])
#: First bytes of characters that are never white space.
_SOLID_LEAD = (_CODES >= 0xC3) & (_CODES < 0xE0) | (_CODES >= 0xE4)


def cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places in UTF-8 texts where pre-tokens always begin; every filled text's start is one.

    These are blanks with something solid on either side, both ends of a line
    break between solid characters, and commas and full stops after a letter.
    """
    around = np.concatenate([[10, 10], data, [10]]).astype(np.uint8)
    before, after, last_but_one = around[1:-2], around[3:], around[:-3]
    solid_before = _SIGN[before] | (before >= 128) & (last_but_one >= 0xC3) & (last_but_one < 0xE0)
    solid_after = _SIGN[after] | _SOLID_LEAD[after]
    is_break = (data == 10) & solid_before & solid_after
    cut = (data == 32) & (solid_before | solid_after) | is_break
    cut |= ((data == 44) | (data == 46)) & _LETTER[before]
    cut[1:] |= is_break[:-1]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


def _gather(ids: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs ``ids[starts[i]:starts[i] + counts[i]]``, one after another."""
    before = np.cumsum(counts) - counts
    return ids[np.repeat(starts - before, counts) + np.arange(counts.sum())]


class PieceEncoder:
    """Encodes texts without special tokens, remembering the pieces that they are cut into."""

    def __init__(self, vocabulary: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.encode_special_tokens = True
        self.keys = np.zeros(0, np.uint64)  # sorted hashes of the known pieces
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.again = np.zeros(0, bool)  # met in a second batch too
        self.ids = np.zeros(0, np.uint32)

    def forget(self) -> None:
        """Drop the pieces not met again since they were learned or last kept here."""
        starts, self.keys, self.counts = (
            values[self.again] for values in (self.starts, self.keys, self.counts))
        self.ids = _gather(self.ids, starts, self.counts)
        self.starts = np.cumsum(self.counts) - self.counts
        self.again = np.zeros(len(self.keys), bool)

    def _learn(self, keys: np.ndarray, pieces: list[str]) -> None:
        found = [encoding.ids for encoding in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        new = np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(counts.sum()))
        places = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, places, keys)
        self.starts = np.insert(self.starts, places, len(self.ids) + np.cumsum(counts) - counts)
        self.counts = np.insert(self.counts, places, counts)
        self.again = np.insert(self.again, places, False)
        self.ids = np.concatenate([self.ids, new])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids, one text after another, and each text's bounds in them."""
        data, offsets = text_buffer(texts)
        if not len(data):
            return np.zeros(0, np.uint32), offsets
        if len(self.keys) > PIECES:
            self.forget()
        starts = cuts(data, offsets)
        ends = np.append(starts[1:], len(data))
        keys, examples, places = np.unique(
            hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(keys, self.keys, assume_unique=True)
        self.again[np.searchsorted(self.keys, keys[~new])] = True
        if new.any():
            self._learn(keys[new], [
                data[starts[at] : ends[at]].tobytes().decode() for at in examples[new].tolist()])
        known = np.searchsorted(self.keys, keys)[places]
        counts = self.counts[known]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return _gather(self.ids, self.starts[known], counts), bounds[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _encoder(vocabulary: bytes) -> PieceEncoder:
    return PieceEncoder(vocabulary)


def _file_system(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(folder)


def sequence_schema(wide: bool) -> pa.Schema:
    token = pa.uint32() if wide else pa.uint16()
    return pa.schema([("tokens", pa.list_(token, SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))])


class SequenceWriter:
    """Packs ids into sequences and writes them batch by batch."""

    def __init__(self, sink, wide: bool) -> None:
        self.schema = sequence_schema(wide)
        self.writer = pa.ipc.new_file(sink, self.schema)
        self.waiting: list[np.ndarray] = []
        self.count = 0

    def add(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.count += len(ids)
        if self.count >= SEQUENCE * BATCH:
            ids = np.concatenate(self.waiting)
            full = len(ids) // (SEQUENCE * BATCH) * SEQUENCE * BATCH
            for at in range(0, full, SEQUENCE * BATCH):
                self._write(ids[at : at + SEQUENCE * BATCH])
            self.waiting, self.count = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray) -> None:
        places = -(-len(ids) // SEQUENCE) * SEQUENCE
        tokens = np.zeros(places, dtype=self.schema.field("tokens").type.value_type.to_pandas_dtype())
        tokens[: len(ids)] = ids
        self.writer.write_batch(pa.RecordBatch.from_arrays(
            [pa.FixedSizeListArray.from_arrays(pa.array(values), SEQUENCE)
             for values in (tokens, np.arange(places) < len(ids))], schema=self.schema))

    def close(self) -> None:
        if self.count:
            self._write(np.concatenate(self.waiting))
        self.writer.close()


class SequenceFile:
    """Random access to the sequences of a shard; a local file is mapped, not read."""

    def __init__(self, folder: str, name: str) -> None:
        files, path = _file_system(folder)
        local = isinstance(files, pyarrow.fs.LocalFileSystem)
        source = pa.memory_map(f"{path}/{name}") if local else files.open_input_file(f"{path}/{name}")
        self.reader = pa.ipc.open_file(source)

    def batch(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Token ids (a view, one row per sequence) and masks of a batch."""
        batch = self.reader.get_batch(number)
        return batch.column(0).flatten().to_numpy().reshape(-1, SEQUENCE), batch.column(1)

    def __getitem__(self, sequence: int) -> np.ndarray:
        return self.batch(sequence // BATCH)[0][sequence % BATCH]

    def read(self, start: int, count: int) -> Iterator[np.ndarray]:
        """The ids at places ``start`` to ``start + count`` of the shard, in parts."""
        while count > 0:
            number, at = divmod(start, SEQUENCE * BATCH)
            part = self.batch(number)[0].reshape(-1)[at : at + count]
            yield part
            start, count = start + len(part), count - len(part)


def _writer(folder: str, vocabulary, wide: bool):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        attempt = f"{TaskContext.get().taskAttemptId()}"
        files, path = _file_system(folder)
        files.create_dir(path, recursive=True)
        names = [f"{kind}-{shard:06d}.arrow" for kind in ("tokens", "documents")]
        unfinished = [f"{path}/.{attempt}-{name}" for name in names]
        start, index = 0, None
        with files.open_output_stream(unfinished[0]) as tokens_sink, \
                files.open_output_stream(unfinished[1]) as index_sink:
            sequences = SequenceWriter(tokens_sink, wide)
            for batch in batches:
                for part in slices(batch, "text"):
                    ids, bounds = _encoder(vocabulary.value).encode(part.column("text"))
                    ids = np.insert(ids, bounds[1:], END_ID)
                    lengths = np.diff(bounds) + 1
                    sequences.add(ids)
                    rows = pa.RecordBatch.from_arrays(
                        [part.column("id"), pa.array(start + np.cumsum(lengths) - lengths),
                         pa.array(lengths)], names=["id", "start", "length"])
                    index = index or pa.ipc.new_file(index_sink, rows.schema)
                    index.write_batch(rows)
                    start += len(ids)
            sequences.close()
            if index:
                index.close()
        if index:
            for source, name in zip(unfinished, names, strict=True):
                files.move(source, f"{path}/{name}")
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "tokens_file": [names[0]],
                "documents_file": [names[1]], "n_tokens": pa.array([start], pa.int64())})
        else:
            for source in unfinished:
                files.delete_file(source)

    return write


def write_token_files(
    docs: DataFrame, vocabulary: bytes, folder: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write all texts into ``folder`` in ascending order of their ids; return the shards.

    ``vocabulary`` is the content of a tokenizer file. Every document ends with
    ``END_ID``, so null and empty texts have one token. Rows with equal ids are
    ordered by their text, null ids come first. A shard's last sequence is
    filled up; its mask tells. The result has ``shard``, both file names,
    ``n_tokens`` and ``start``, the tokens of all shards before.

    The folder must be one that the workers can reach too. A repeated task
    writes under another name first and then replaces its shard as a whole.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    wide = _encoder(vocabulary).tokenizer.get_vocab_size() > 1 << 16
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange(
        "id").sortWithinPartitions("id", "text")
    shards = materialise(ordered.mapInArrow(
        _writer(folder, shared, wide),
        "shard int, tokens_file string, documents_file string, n_tokens long"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_documents(shards: DataFrame, folder: str, id_type: T.DataType, id_col: str = "doc_id") -> DataFrame:
    """Read the documents of the files: id, ``start``, ``n_tokens``, and ``ids_crc32``.

    ``start`` counts the tokens of all documents before. The checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _file_system(folder)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            tokens = SequenceFile(folder, shard["tokens_file"])
            with files.open_input_file(f"{path}/{shard['documents_file']}") as source:
                index = pa.ipc.open_file(source)
                for number in range(index.num_record_batches):
                    rows = index.get_batch(number)
                    starts, lengths = (rows.column(name).to_numpy() for name in ("start", "length"))
                    sums = np.zeros(len(starts), dtype=np.int64)
                    for row, (start, length) in enumerate(zip(starts, lengths, strict=True)):
                        for part in tokens.read(int(start), int(length)):
                            sums[row] = zlib.crc32(part.astype("<u4").tobytes(), int(sums[row]))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column("id"), pa.array(starts + shard["start"]), pa.array(lengths),
                         pa.array(sums)], names=[id_col, "start", "n_tokens", "ids_crc32"])

    long = T.LongType()
    # A shard is one small row here but much to read, so the number of tasks is stated.
    return shards.repartitionByRange(max(shards.count(), 1), "shard").mapInArrow(read, T.StructType([
        T.StructField(id_col, id_type), T.StructField("start", long),
        T.StructField("n_tokens", long), T.StructField("ids_crc32", long)]))


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY_FILE) -> bytes:
    """The content of a tokenizer file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the whole ``documents`` table as token files and read them back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = run_folder(spark, "token-files")
    shards = write_token_files(docs, read_vocabulary(), target)
    return read_documents(shards, target, docs.schema["doc_id"].dataType)
