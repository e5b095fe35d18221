"""Pack documents into training sequences with little padding (minimum bin slack).

Whole windows are cut off long documents first.  What remains of each document
is shorter than a window, and a bitset subset-sum over the remaining lengths
finds the multiset that fills a window closest to its capacity.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from dockpulse.llm.tokens import encoder
from dockpulse.llm.words import slices

SCHEMA = "doc_id bigint, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def closest_fill(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length give the largest sum up to ``capacity``.

    ``lengths`` maps a length to how many pieces have it.  Bit s of ``reach``
    says whether sum s can be formed; the bitset before each length is kept,
    from which the counts are traced back.
    """
    reach, steps = 1, []
    below = (1 << (capacity + 1)) - 1
    for length in sorted((x for x in lengths if x <= capacity), reverse=True):
        before = reach
        for _ in range(min(lengths[length], capacity // length)):
            wider = reach | (reach << length) & below
            if wider == reach:
                break
            reach = wider
        steps.append((length, before))
        if reach >> capacity & 1:
            break
    total, used = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            used[length] = used.get(length, 0) + 1
            total -= length
    return used


class Packer:
    """Fills sequences from a pool of document rests, holding at most ``pool`` of them."""

    def __init__(self, window: int, pool: int, first_sequence: int):
        self.window, self.most, self.sequence = window, pool, first_sequence
        self.rests: dict[int, list[tuple]] = defaultdict(list)
        self.counts: dict[int, int] = {}
        self.held = 0

    def _put(self, piece: tuple) -> None:
        size = len(piece[2]) // 4
        self.rests[size].append(piece)
        self.counts[size] = self.counts.get(size, 0) + 1
        self.held += 1

    def _take(self, size: int) -> tuple:
        self.counts[size] -= 1
        if not self.counts[size]:
            del self.counts[size]
        self.held -= 1
        return self.rests[size].pop()

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for piece in pieces:
            yield (*piece, self.sequence, offset)
            offset += len(piece[2]) // 4
        self.sequence += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Give the sequences that are complete once this document is in."""
        total, step = len(ids) // 4, 4 * self.window
        whole = len(ids) - len(ids) % step
        for at in range(0, whole, step):
            yield from self._sequence([(doc_id, at // 4, ids[at : at + step], total)])
        if whole < len(ids):
            self._put((doc_id, whole // 4, ids[whole:], total))
        if self.held >= self.most:
            while self.held > self.most // 2:
                yield from self._fill()

    def _fill(self) -> Iterator[tuple]:
        """One sequence: the longest rest and what fills the space after it best."""
        pieces = [self._take(max(self.counts))]
        space = self.window - len(pieces[0][2]) // 4
        for size, times in closest_fill(self.counts, space).items():
            pieces += [self._take(size) for _ in range(times)]
            space -= size * times
        if space and self.counts:  # only longer rests are left: cut one
            doc_id, start, ids, total = self._take(min(self.counts))
            pieces.append((doc_id, start, ids[: 4 * space], total))
            self._put((doc_id, start + space, ids[4 * space :], total))
        elif space:
            yield from self._last(pieces)
            return
        yield from self._sequence(pieces)

    def _last(self, pieces: list[tuple]) -> Iterator[tuple]:
        """Cut the last, short sequence into powers of two, which need no padding."""
        left = sum(len(ids) for _, _, ids, _ in pieces) // 4
        pieces = pieces[::-1]
        while left:
            size = space = 1 << (left.bit_length() - 1)
            chosen = []
            while space:
                doc_id, start, ids, total = pieces.pop()
                chosen.append((doc_id, start, ids[: 4 * space], total))
                if len(ids) > 4 * space:
                    pieces.append((doc_id, start + space, ids[4 * space :], total))
                space -= len(chosen[-1][2]) // 4
            yield from self._sequence(chosen)
            left -= size

    def finish(self) -> Iterator[tuple]:
        while self.held:
            yield from self._fill()


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = 1024, end_id: int = 0, pool: int = 4096, most_pieces: int = 500_000
) -> DataFrame:
    """Encode every ``text``, close it with ``end_id`` and pack it into sequences.

    Returns one row per piece: its document, where it starts in the document,
    its ``ids`` (little-endian unsigned 32-bit), the document's number of
    tokens, the sequence and the offset there.  Sequences hold ``window``
    tokens, but for up to log2(``window``) shorter ones per task, whose
    lengths are powers of two.  Tasks pack what they read, so nothing is
    shuffled; sequence ids carry the task's number.  A null text is only its
    end id; repeated rows are documents of their own; an empty table gives no
    rows; other columns are ignored.  ``most_pieces`` bounds what a worker
    remembers of texts it has encoded: fewer take less memory and more time.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(window, pool, TaskContext.get().partitionId() << 40)
        encode = encoder(tokenizer, most_pieces).encode
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode(batch["text"].to_pylist())):
                rows += packer.add(doc_id, ids + end)
            yield _pieces(rows)
        yield _pieces(list(packer.finish()))

    return docs.select("doc_id", "text").mapInArrow(pack, SCHEMA)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
    columns = list(zip(*rows)) if rows else [()] * len(types)
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)
