"""Token ids in Arrow files of equal-length sequences, for training straight from memory-mapped files.

Documents are encoded in ascending order of their id and joined to one stream of
ids, each document closed by an end id. Every part of the stream is an Arrow IPC
file whose record batches hold two fixed-size-list columns: ``ids`` and ``mask``
(false behind the last id of a part). All batches but a part's last have
``BATCH_SEQUENCES`` rows, so sequence i is row i % BATCH_SEQUENCES of batch
i // BATCH_SEQUENCES, read in place. A second Arrow file per part says where each
document lies. Part files carry the attempt's number until they are complete and
are then moved to their name, so a repeated task replaces its part as a whole.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesladder.llm.tables import corpus_table, keep
from salesladder.session import scratch_folder

SEQUENCE_IDS = 2048
BATCH_SEQUENCES = 256
END_ID = 2
CACHED_PIECES = 700_000

# How byte-level tokenizers split text before they merge bytes.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class _Pieces(dict):
    """Encoded ids of the pieces a text splits into, filled by the tokenizer as new ones turn up."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        self.tokenizer, self.dtype = tokenizer, dtype

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = self[piece] = array(self.dtype.char, self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        return ids


class _Chunks(dict):
    """Encoded ids of what stands between two single spaces, together with the space before it."""

    def __init__(self, pieces: _Pieces):
        self.pieces = pieces

    def __missing__(self, chunk: str) -> bytes:
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise ValueError("white space meets a space: its split depends on what follows")
        if len(self) >= CACHED_PIECES:
            self.clear()
        if chunk.isalpha():  # one piece, as most are
            ids = self.pieces[" " + chunk]
        else:
            ids = b"".join(map(self.pieces.__getitem__, _PIECE.findall(" " + chunk)))
        self[chunk] = ids
        return ids


class TextEncoder:
    """Encodes texts with a tokenizer definition; the result equals encoding each text as a whole.

    Byte-level tokenizers encode each piece of a text on its own, so pieces seen
    before are looked up. Any other tokenizer, and text with an added token in it,
    is encoded as a whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.dtype = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.added = [t["content"] for t in parts.get("added_tokens") or []]
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
                         and not parts.get("normalizer") and not parts["model"].get("dropout"))
        self.pieces = _Pieces(self.tokenizer, self.dtype)
        self.chunks = _Chunks(self.pieces)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian integers of ``dtype``; NULL is empty."""
        text = (text or "").encode("utf-8", "replace").decode("utf-8")
        if not self.by_piece or any(t in text for t in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        first, *rest = text.split(" ")
        try:
            if first[-1:].isspace():
                raise ValueError
            return b"".join([*map(self.pieces.__getitem__, _PIECE.findall(first)), *map(self.chunks.__getitem__, rest)])
        except ValueError:
            return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text)))


_ENCODERS: dict[int, TextEncoder] = {}  # a reused worker keeps what it has looked up


def _encoder(definition: str) -> TextEncoder:
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(definition)
    return _ENCODERS[key]


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them batch by batch."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int):
        self.dtype, self.length, self.waiting, self.size = dtype, length, [], 0
        kind = pa.uint16() if dtype.itemsize == 2 else pa.uint32()
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)

    def _write(self, ids: np.ndarray) -> None:
        rows = -(-len(ids) // self.length)
        padded = np.zeros(rows * self.length, self.dtype)
        padded[:len(ids)] = ids
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(padded), self.length),
                   pa.FixedSizeListArray.from_arrays(pa.array(np.arange(len(padded)) < len(ids)), self.length)]
        self.writer.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def add(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.size += len(ids)
        full = BATCH_SEQUENCES * self.length * self.dtype.itemsize
        if self.size >= full:
            data = b"".join(self.waiting)
            for at in range(0, len(data) - full + 1, full):
                self._write(np.frombuffer(data[at:at + full], self.dtype))
            self.waiting = [data[len(data) - len(data) % full:]]
            self.size = len(self.waiting[0])

    def close(self) -> None:
        if self.size:
            self._write(np.frombuffer(b"".join(self.waiting), self.dtype))
        self.writer.close()


def _store(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder)


def part_files(folder: str, part: int) -> tuple[str, str]:
    """Paths of a part's sequences and of its document positions."""
    return f"{folder}/ids-{part:06d}.arrow", f"{folder}/documents-{part:06d}.arrow"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, length: int = SEQUENCE_IDS) -> DataFrame:
    """Encode ``doc_id`` and ``text`` into the Arrow files of ``folder``, which every executor must reach.

    Returns one row per part: part, n_docs and n_ids. Parts follow each other in
    ascending doc_id order, NULL first; repeated rows are written repeatedly.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    _store(folder)[0].create_dir(_store(folder)[1], recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(definition.value)
        end = np.array([end_id], encoder.dtype).tobytes()
        store, at = _store(folder)
        task = TaskContext.get()
        final = part_files(at, task.partitionId())
        mine = [f"{name}.{task.taskAttemptId()}" for name in final]
        kind = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_ids", pa.int64())])
        n_docs = start = 0
        with store.open_output_stream(mine[0]) as ids_file, store.open_output_stream(mine[1]) as docs_file:
            sequences, places = SequenceWriter(ids_file, encoder.dtype, length), pa.ipc.new_file(docs_file, kind)
            for batch in batches:
                sizes = []
                for text in batch["text"]:
                    ids = encoder.encode(text) + end
                    sequences.add(ids)
                    sizes.append(len(ids) // encoder.dtype.itemsize)
                sizes = np.array(sizes, np.int64)
                places.write_batch(pa.RecordBatch.from_arrays(
                    [pa.Array.from_pandas(batch["doc_id"], type=pa.int64()), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes)], schema=kind))
                n_docs, start = n_docs + len(batch), start + int(sizes.sum())
            sequences.close()
            places.close()
        for own, name in zip(mine, final):
            store.move(own, name)
        yield pd.DataFrame({"part": [task.partitionId()], "n_docs": [n_docs], "n_ids": [start]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return keep(ordered.mapInPandas(write, "part int, n_docs long, n_ids long"), "token-parts")


def read_ids(reader: pa.ipc.RecordBatchFileReader, start: int, n_ids: int, length: int) -> Iterator[np.ndarray]:
    """Ids ``start`` to ``start + n_ids`` of a part, batch by batch and without a copy."""
    per_batch = BATCH_SEQUENCES * length
    while n_ids:
        batch, inside = divmod(start, per_batch)
        ids = reader.get_batch(batch).column("ids").flatten().to_numpy()[inside:inside + n_ids]
        yield ids
        start, n_ids = start + len(ids), n_ids - len(ids)


def document_checksums(spark: SparkSession, folder: str, parts: DataFrame, length: int = SEQUENCE_IDS) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read back from the files.

    ``start`` counts the ids of all documents before it, and the checksum covers
    the ids as little-endian unsigned 32-bit integers. One row per file passes
    through the driver, to tell where each part begins.
    """
    sizes = sorted((r["part"], r["n_ids"]) for r in parts.collect())
    files, begins = [p for p, _ in sizes], np.cumsum([0, *(n for _, n in sizes)]).tolist()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, at = _store(folder)
        for number in (n for batch in batches for n in batch["id"]):
            ids_file, docs_file = part_files(at, files[number])
            local = isinstance(store, pa.fs.LocalFileSystem)
            source = pa.memory_map(ids_file) if local else store.open_input_file(ids_file)
            reader, places = pa.ipc.open_file(source), pa.ipc.open_file(store.open_input_file(docs_file))
            for i in range(places.num_record_batches):
                rows, sums = places.get_batch(i).to_pandas(), []
                for start, n_ids in zip(rows["start"], rows["n_ids"]):
                    crc = 0
                    for ids in read_ids(reader, int(start), int(n_ids), length):
                        crc = zlib.crc32(ids.astype("<u4"), crc)
                    sums.append(crc)
                yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "start": rows["start"] + begins[number],
                                    "n_tokens": rows["n_ids"], "ids_crc32": np.array(sums, np.int64)})

    # One task for each file.
    return spark.range(0, len(files), 1, max(1, len(files))).mapInPandas(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Write all documents as token files in the shared scratch folder and return what the files hold of each."""
    folder = scratch_folder(docs.sparkSession, "token-files")
    return document_checksums(docs.sparkSession, folder, write_token_files(docs, folder, tokenizer_file))


def encode_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return encode_documents(corpus_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
