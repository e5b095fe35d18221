"""Words of a text and 64-bit hashes of them, shared by the text jobs.

A word is a run of characters other than ASCII white space
(``[^\\x20\\x09-\\x0D]+``), which is what ``bytes.split`` gives.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def words(text: str | None) -> list[bytes]:
    """The words of a whole text as UTF-8; none for null."""
    return text.encode().split() if text else []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(found: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, found), np.uint64, len(found))


def shingle_hashes(found: list[bytes], size: int = SHINGLE_WORDS) -> np.ndarray:
    """One hash per run of ``size`` words; a shorter text is one shingle, an empty one has none."""
    hashes = word_hashes(found)
    size = min(size, len(hashes))
    if not size:
        return hashes
    total = np.zeros(len(hashes) - size + 1, np.uint64)
    for i in range(size):
        total = mix(total + hashes[i : i + len(total)] + np.uint64(0x9E3779B97F4A7C15))
    return total
