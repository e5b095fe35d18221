"""A binary store of token ids in bit- or byte-plane order.

Files hold documents in ascending ``doc_id`` order.  Ids are cut into blocks
of fixed size; each block is transposed into planes (the ids' lowest bytes,
then the next bytes, and so on, or the same by bit), and each plane is
compressed with zstandard.  Planes of high bytes are nearly constant, so they
shrink to almost nothing.  Layout of a file::

    magic | compressed planes of each block | documents | chunk index | tail

``documents`` holds each document's id, whether it has one, and its number of
tokens; the chunk index holds each block's position, number of ids and plane
sizes; the tail says where both begin.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.tokens import encoder
from dockpulse.llm.words import slices
from dockpulse.session import saved, work_dir

MAGIC = b"TOKPLN01"
_TAIL = struct.Struct("<QQQQ")  # where documents and index begin, their number, planes a block
BLOCK = 65_536


def to_planes(ids: np.ndarray, bits: bool = False) -> np.ndarray:
    """Transpose unsigned 32-bit ids: row i holds every id's byte (or bit) i, lowest first."""
    planes = np.ascontiguousarray(ids.astype("<u4")).view(np.uint8).reshape(-1, 4)
    if bits:
        return np.packbits(np.unpackbits(planes, axis=1, bitorder="little").T, axis=1)
    return np.ascontiguousarray(planes.T)


def from_planes(planes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that ``to_planes`` was given."""
    if len(planes) == 32:
        planes = np.packbits(np.unpackbits(planes, axis=1, count=count).T, axis=1, bitorder="little").T
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


class _Writer:
    """Appends blocks as ids come in; holds one block and the document list."""

    def __init__(self, out, bits: bool):
        self.out, self.bits, self.zip = out, bits, zstandard.ZstdCompressor(level=3)
        self.waiting, self.held, self.index, self.docs = [], 0, [], []
        out.write(MAGIC)
        self.at = len(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id or 0, doc_id is not None, len(ids) // 4))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= 4 * BLOCK:
            self._flush(last=False)

    def _flush(self, last: bool) -> None:
        data = b"".join(self.waiting)
        whole = len(data) if last else len(data) - len(data) % (4 * BLOCK)
        for start in range(0, whole, 4 * BLOCK):
            ids = np.frombuffer(data[start : min(start + 4 * BLOCK, whole)], "<u4")
            packed = [self.zip.compress(plane.tobytes()) for plane in to_planes(ids, self.bits)]
            self.index.append([self.at, len(ids), *map(len, packed)])
            for plane in packed:
                self.out.write(plane)
                self.at += len(plane)
        self.waiting, self.held = [data[whole:]], len(data) - whole

    def close(self) -> None:
        self._flush(last=True)
        columns = zip(*self.docs) if self.docs else ((), (), ())
        parts = [np.array(c, t).tobytes() for c, t in zip(columns, ("<i8", "u1", "<u8"))]
        docs = self.zip.compress(b"".join(parts))
        self.out.write(docs)
        self.out.write(np.array(self.index, "<u8").tobytes())
        self.out.write(_TAIL.pack(self.at, self.at + len(docs), len(self.docs), 32 if self.bits else 4))


def read_file(source) -> Iterator[tuple[int | None, bytes]]:
    """Documents of an open store file in order: id, and token ids as little-endian 32-bit bytes.

    Holds one block and one document at a time.
    """
    size = source.size()
    source.seek(size - _TAIL.size)
    docs_at, index_at, n_docs, planes = _TAIL.unpack(source.read(_TAIL.size))
    source.seek(docs_at)
    unzip = zstandard.ZstdDecompressor()
    packed = unzip.decompress(source.read(index_at - docs_at))
    doc_ids = np.frombuffer(packed, "<i8", n_docs)
    filled = np.frombuffer(packed, "u1", n_docs, 8 * n_docs)
    counts = np.frombuffer(packed, "<u8", n_docs, 9 * n_docs)
    index = np.frombuffer(source.read(size - _TAIL.size - index_at), "<u8").reshape(-1, 2 + planes)

    def blocks():
        for at, count, *sizes in index.tolist():
            source.seek(at)
            rows = [np.frombuffer(unzip.decompress(source.read(n)), np.uint8) for n in sizes]
            yield from_planes(np.stack(rows), count).tobytes()

    ahead, held = blocks(), b""
    at = 0
    for doc_id, known, count in zip(doc_ids.tolist(), filled.tolist(), counts.tolist()):
        parts, missing = [], 4 * count
        while missing:
            if at == len(held):
                held, at = next(ahead), 0
            parts.append(held[at : at + missing])
            at += len(parts[-1])
            missing -= len(parts[-1])
        yield (doc_id if known else None), b"".join(parts)


def write_tokens(
    docs: DataFrame, tokenizer: str, folder: str | None = None, end_id: int = 2, bits: bool = False
) -> DataFrame:
    """Encode every ``text`` of ``docs`` and write the ids, one file per range of ``doc_id``.

    ``end_id`` closes each document.  A null text is empty; rows repeated in
    ``doc_id`` each stay a document, ordered by text; null ids come first.
    Other columns are ignored.  Returns the table of files: ``part`` (in id
    order), ``path``, ``docs``, ``tokens``.  A task that runs again writes a
    new file, and only files listed in the table count.  ``folder`` may be in
    any store that ``pyarrow.fs`` opens; by default it lies under the shared
    work folder.
    """
    folder = folder or work_dir(docs.sparkSession, "token-files")
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part, name = TaskContext.get().partitionId(), f"{uuid.uuid4().hex}.tok"
        encode, writer, docs_in, tokens = encoder(tokenizer).encode, None, 0, 0
        for batch in slices(batches):
            if writer is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{part:06d}-{name}")
                writer = _Writer(out, bits)
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                writer.add(doc_id, ids + end)
                docs_in, tokens = docs_in + 1, tokens + len(ids) // 4 + 1
        if writer:
            writer.close()
            out.close()
            row = {"part": [part], "path": [f"{part:06d}-{name}"], "docs": [docs_in], "tokens": [tokens]}
            yield pa.RecordBatch.from_pydict(row)

    ranged = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ranged = ranged.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = ranged.mapInArrow(write, "part bigint, path string, docs bigint, tokens bigint")
    return saved(files, "token-index").withColumn("path", F.concat(F.lit(folder + "/"), "path"))


def read_tokens(files: DataFrame) -> DataFrame:
    """Every document of the listed files: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.  The running total is over one
    row per file.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(file["path"])
                at, rows, held = file["start"], [], 0
                with store.open_input_file(path) as source:
                    for doc_id, ids in read_file(source):
                        rows.append((doc_id, at, ids))
                        at, held = at + len(ids) // 4, held + len(ids)
                        if held > 8_000_000:
                            yield _documents(rows)
                            rows, held = [], 0
                if rows:
                    yield _documents(rows)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    spread = placed.repartition(max(1, files.count()), "part")
    return spread.mapInArrow(read, "doc_id bigint, start bigint, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    doc_ids, starts, ids = zip(*rows)
    columns = [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(ids, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])
