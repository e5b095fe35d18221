"""Main text of web pages, found by a recurrent network over their blocks.

A small bidirectional LSTM reads a page's blocks in order, each as hashed
vectors of its tag path and its words, and says of every block whether it is
main text, with the whole page as context.  It is trained in numpy on made-up
pages of many layouts; see ``html_blocks``.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockpulse.llm.html_blocks import Block, made_up_page, page_blocks
from dockpulse.llm.words import slices, word_hashes, words

_PATH, _WORDS, _HIDDEN = 96, 32, 16
_INPUTS = _PATH + _WORDS + 5


@lru_cache(maxsize=20_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Where the names on the path hash to; those of the innermost tags weigh more."""
    out = np.zeros(_PATH, np.float32)
    for i, name in enumerate(reversed(path)):
        at = zlib.crc32(name.encode()) % _PATH
        out[at] = max(out[at], 1.0 if i < 3 else 0.7)
    return out


def block_vector(block: Block) -> np.ndarray:
    found = words(block.text.lower())
    said = np.bincount(word_hashes(found).astype(np.int64) % _WORDS, minlength=_WORDS) / len(found) ** 0.5
    size = len(block.text)
    facts = [np.log1p(size) / 6, min(1, block.linked / size), block.text[-1] in ".!?", len(found) > 20, len(block.path) / 10]
    return np.concatenate([_path_vector(block.path), np.minimum(said, 1), facts]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _read(weights: np.ndarray, x: np.ndarray, mask: np.ndarray, order: range):
    """Run one direction over pages (page, block, input); gives the states and what the way back needs."""
    pages, steps, inputs = x.shape
    size = weights.shape[1] // 4
    hidden = cell = np.zeros((pages, size), np.float32)
    states, kept = np.zeros((pages, steps, size), np.float32), {}
    driven = x @ weights[:inputs] + weights[-1]
    for t in order:
        gates = driven[:, t] + hidden @ weights[inputs:-1]
        take, keep, show = np.split(_sigmoid(gates[:, : 3 * size]), 3, axis=1)
        new = np.tanh(gates[:, 3 * size :])
        here = mask[:, t, None]
        kept[t] = (take, keep, show, new, cell, hidden)
        cell = here * (keep * cell + take * new)
        hidden = here * show * np.tanh(cell)
        states[:, t] = hidden
    return states, kept


def _learn(weights: np.ndarray, x: np.ndarray, mask: np.ndarray, order: range, kept: dict, wrong: np.ndarray) -> np.ndarray:
    """The slope of the weights, given that of the states."""
    inputs = x.shape[2]
    slope = np.zeros_like(weights)
    to_hidden = to_cell = 0.0
    for t in reversed(order):
        take, keep, show, new, cell, hidden = kept[t]
        here = mask[:, t, None]
        out = (wrong[:, t] + to_hidden) * here
        now = np.tanh(keep * cell + take * new)
        inner = out * show * (1 - now**2) + to_cell * here
        gates = np.concatenate(
            [inner * new * take * (1 - take), inner * cell * keep * (1 - keep), out * now * show * (1 - show), inner * take * (1 - new**2)],
            axis=1,
        )
        slope[:inputs] += x[:, t].T @ gates
        slope[inputs:-1] += hidden.T @ gates
        slope[-1] += gates.sum(axis=0)
        to_hidden, to_cell = gates @ weights[inputs:-1].T, inner * keep
    return slope


class BlockLabeller:
    """Weights of the two directions and of the verdict drawn from both."""

    def __init__(self, seed: int = 0):
        draw = np.random.default_rng(seed)
        shape = (_INPUTS + _HIDDEN + 1, 4 * _HIDDEN)
        self.weights = [(draw.normal(size=shape) * 0.15).astype(np.float32) for _ in range(2)]
        for weights in self.weights:
            weights[-1] = np.repeat([0, 1, 0, 0], _HIDDEN)
        self.weights.append((draw.normal(size=2 * _HIDDEN + 1) * 0.1).astype(np.float32))

    def _pages(self, pages: list[list[np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        steps = max(map(len, pages), default=0)
        x, mask = np.zeros((len(pages), steps, _INPUTS), np.float32), np.zeros((len(pages), steps), np.float32)
        for i, page in enumerate(pages):
            if page:
                x[i, : len(page)], mask[i, : len(page)] = page, 1
        return x, mask

    def _forward(self, x: np.ndarray, mask: np.ndarray):
        orders = range(x.shape[1]), range(x.shape[1] - 1, -1, -1)
        read = [_read(w, x, mask, order) for w, order in zip(self.weights, orders)]
        states = np.concatenate([read[0][0], read[1][0]], axis=2)
        return _sigmoid(states @ self.weights[2][:-1] + self.weights[2][-1]), states, orders, read

    def chances(self, pages: list[list[np.ndarray]]) -> list[np.ndarray]:
        """For every page, how likely each block is main text."""
        x, mask = self._pages(pages)
        return [row[: len(page)] for row, page in zip(self._forward(x, mask)[0], pages)]

    def train(self, pages: list[list[np.ndarray]], wanted: list[list[bool]], rounds: int, rate: float = 0.01) -> None:
        """Fit by Adam on 32 pages at a time, sorted by length so that little is padding."""
        order = sorted(range(len(pages)), key=lambda i: len(pages[i]))
        groups = [order[i : i + 32] for i in range(0, len(order), 32)]
        first, second, step = [0.0] * 3, [0.0] * 3, 0
        draw = random.Random(0)
        for _ in range(rounds):
            for group in draw.sample(groups, len(groups)):
                x, mask = self._pages([pages[i] for i in group])
                target = np.zeros_like(mask)
                for row, i in enumerate(group):
                    target[row, : len(wanted[i])] = wanted[i]
                chance, states, orders, read = self._forward(x, mask)
                wrong = (chance - target) * mask / mask.sum()
                back = wrong[:, :, None] * self.weights[2][:-1]
                halves = back[:, :, :_HIDDEN], back[:, :, _HIDDEN:]
                slopes = [_learn(w, x, mask, o, r[1], b) for w, o, r, b in zip(self.weights, orders, read, halves)]
                slopes.append(np.append(np.einsum("pt,pth->h", wrong, states), wrong.sum()))
                step += 1
                for i, slope in enumerate(slopes):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.99 * second[i] + 0.01 * slope**2
                    move = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
                    self.weights[i] = (self.weights[i] - rate * move).astype(np.float32)


@lru_cache(maxsize=1)
def trained_labeller(pages: int = 1600, rounds: int = 10) -> BlockLabeller:
    """A labeller trained on ``pages`` made-up pages, the same one every time; takes some seconds once."""
    draw = random.Random(0)
    made = [(blocks, wanted) for blocks, wanted in (made_up_page(draw) for _ in range(pages)) if blocks]
    labeller = BlockLabeller()
    labeller.train([[block_vector(b) for b in blocks] for blocks, _ in made], [wanted for _, wanted in made], rounds)
    return labeller


def main_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """Each page's main text, its blocks joined by newlines; empty if none is found."""
    blocks = [page_blocks(page) for page in pages]
    out = [""] * len(pages)
    order = sorted(range(len(pages)), key=lambda i: len(blocks[i]))
    while order:  # pages of like length together, as many as fit a bounded array
        group = order[-max(1, min(64, 20_000 // max(1, len(blocks[order[-1]])))) :]
        del order[-len(group) :]
        for i, chances in zip(group, labeller.chances([[block_vector(b) for b in blocks[i]] for i in group])):
            out[i] = "\n".join(b.text for b, chance in zip(blocks[i], chances) if chance >= 0.5)
    return out


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``.

    Null and empty pages, and pages without main text, give an empty text;
    repeated rows are extracted alike; an empty table gives no rows; other
    columns are ignored.
    """
    labeller = trained_labeller()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            texts = pa.array(main_texts(batch["html"].to_pylist(), labeller), pa.string())
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], texts], ["page_id", "url", "text"])

    rows = pages.selectExpr("cast(page_id as bigint) page_id", "cast(url as string) url", "html")
    return rows.mapInArrow(extract, "page_id bigint, url string, text string")
