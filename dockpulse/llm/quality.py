"""A text quality classifier trained without labels.

Several simple labellers look at a text and vote good, bad or not at all.
Expectation-maximisation estimates how reliable each one is from how they
agree over all documents, and so how likely each document is good.  A linear
scorer on hashed features learns these likelihoods and generalises to texts on
which the labellers are silent.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.words import mix, slices, word_hashes, words

LABELLERS = ("symbols", "capitals", "repeats", "separators", "sentences", "plain_words", "variety")
FEATURES = 1 << 14
_SHAPE = bytes.maketrans(
    bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256)) + b"123456789",
    b"A" * 26 + b"a" * 26 + b"a" * 128 + b"0" * 9,
)
_PLAIN_WORD = re.compile(rb"(?<!\S)[^\W_]*[A-Za-z\x80-\xff]+[,.;:]?(?!\S)")


def _share(low: float, high: float, value: float) -> int:
    """A vote on a share that is small in good texts: good to ``low``, bad from ``high``, else none."""
    return 1 if value <= low else 0 if value >= high else 2


def label_votes(text: str | None) -> list[int]:
    """Each labeller's vote on a text: 0 bad, 1 good, 2 no opinion."""
    found = words(text)
    if not found:
        return [0] * len(LABELLERS)
    raw, n = text.encode(), len(found)
    letters = sum(map(str.isalpha, text)) if n < 20 else len(re.sub(rb"[^A-Za-z\x80-\xff]", b"", raw))
    capitals = len(re.sub(rb"[^A-Z]", b"", raw))
    symbols = len(raw) - len(raw.translate(None, b"#*$%&<>{}=~^"))
    hashes = word_hashes(found)
    repeats = float((hashes[1:] == hashes[:-1]).mean()) if n > 1 else 0.0
    alone = sum(len(w) == 1 and not w.isalnum() for w in found) / n
    ends = len(re.findall(rb"[a-z\x80-\xff][.!?](?:\s|$)", raw)) / n
    plain = len(_PLAIN_WORD.findall(raw)) / n
    variety = len(np.unique(hashes)) / n
    return [
        _share(0.02, 0.2, symbols / n),
        _share(0.1, 0.4, capitals / max(1, letters)),
        _share(0.01, 0.1, repeats),
        _share(0.01, 0.15, alone),
        _share(-0.02, 0.0, -ends) if n > 30 else 2,
        _share(0.2, 0.4, 1 - plain),
        _share(-0.4, -0.2, -variety) if n > 30 else 2,
    ]


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely documents with each vote pattern are good.

    ``votes`` has a row per pattern and ``counts`` its number of documents.
    Each labeller has, for good and for bad documents, its own chance of voting
    bad; having no opinion says nothing.  These chances and the share of good documents are estimated in turn with the
    patterns' likelihoods.  Each labeller knows one kind of fault, and few texts
    have several, so a majority would excuse them all: at first every bad vote
    makes a document three times less likely to be good.
    """
    chance = 0.9 / 3.0 ** (votes == 0).sum(1)
    for _ in range(rounds):
        logs = []
        for part in (counts * (1 - chance), counts * chance):
            log = np.log(part.sum() + 1)
            for column in votes.T:
                given = np.bincount(column, part, minlength=3)[:2] + 1.0
                log = log + np.append(np.log(given / given.sum()), 0)[column]
            logs.append(log)
        chance = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))
    return chance


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of a text and their shares: words, word shapes, and repeats of the last word."""
    found = words(text)
    if not found:
        return np.array([0]), np.array([1.0])
    shapes = words((text or "").encode().translate(_SHAPE).decode("latin-1"))
    shapes = word_hashes([s[:1] + s[-2:] for s in shapes])
    hashes = word_hashes(found)
    again = np.full(int((hashes[1:] == hashes[:-1]).sum()), 1, np.uint64)
    keys = np.concatenate([mix(hashes), mix(shapes + np.uint64(1 << 40)), again]) % np.uint64(FEATURES - 2) + np.uint64(2)
    keys[len(keys) - len(again) :] = 1
    which, times = np.unique(keys.astype(np.int64), return_counts=True)
    return which, times / len(found)


def train_scorer(features: list[tuple], chances: np.ndarray, rounds: int = 300, rate: float = 0.5) -> np.ndarray:
    """Weights of a logistic scorer fitted to likelihoods; the last one is the constant.

    Good and bad documents weigh the same in total, however rare one is.
    """
    columns = np.concatenate([which for which, _ in features])
    values = np.concatenate([share for _, share in features])
    rows = np.repeat(np.arange(len(features)), [len(which) for which, _ in features])
    weights, seen = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-8)
    balance = chances / max(chances.sum(), 1e-9) + (1 - chances) / max((1 - chances).sum(), 1e-9)
    for _ in range(rounds):
        score = np.bincount(rows, values * weights[columns], len(features)) + weights[-1]
        miss = balance * (1 / (1 + np.exp(-score)) - chances)
        slope = np.append(np.bincount(columns, values * miss[rows], FEATURES), miss.sum()) + 1e-5 * weights
        seen += slope**2
        weights -= rate * slope / np.sqrt(seen)
    return weights


@dataclass(frozen=True)
class QualityModel:
    """A trained scorer; ``chance(text)`` gives a column with the likelihood that a text is good."""

    weights: np.ndarray

    def score(self, text: str | None) -> float:
        """0 for a text without words."""
        if not words(text):
            return 0.0
        which, share = text_features(text)
        return float(1 / (1 + np.exp(-(share @ self.weights[which] + self.weights[-1]))))

    def chance(self, text: Column | str) -> Column:
        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            return pd.Series([self.score(t) for t in texts], dtype=float)

        return scored(text)


def train_quality_model(docs: DataFrame, train_rows: int = 4000) -> QualityModel:
    """Estimate the labellers over all of ``docs`` and fit a scorer to what they imply.

    Vote patterns are counted over every document (there are at most 3 to the
    power of the number of labellers).  The scorer is fitted on about
    ``train_rows`` documents chosen by hash.  An empty table gives a scorer
    that is undecided.
    """

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            votes = ["".join(map(str, label_votes(t))) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.string())], ["votes"])

    patterns = docs.select("text").mapInArrow(vote, "votes string").groupBy("votes").count().collect()
    if not patterns:
        return QualityModel(np.zeros(FEATURES + 1))
    patterns.sort()
    votes = np.array([list(map(int, p["votes"])) for p in patterns])
    chances = estimate_labels(votes, np.array([p["count"] for p in patterns], float))
    known = {p["votes"]: c for p, c in zip(patterns, chances)}

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch["text"].to_pylist()
            features = [text_features(t) for t in texts]
            good = [known["".join(map(str, label_votes(t)))] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in features]), pa.array([s for _, s in features]), pa.array(good, pa.float64())],
                ["which", "share", "good"],
            )

    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.lit((1 << 30) * train_rows / sum(p["count"] for p in patterns))
    chosen = docs.where(part).select("text")
    sample = chosen.mapInArrow(describe, "which array<bigint>, share array<double>, good double").toArrow()
    if not sample.num_rows:
        return QualityModel(np.zeros(FEATURES + 1))
    features = [(np.array(w), np.array(s)) for w, s in zip(sample["which"].to_pylist(), sample["share"].to_pylist())]
    return QualityModel(train_scorer(features, sample["good"].to_numpy()))


def keep_good_documents(docs: DataFrame, threshold: float = 0.5, train_rows: int = 4000) -> DataFrame:
    """``docs`` without the rows whose likelihood of being good is under ``threshold``, all columns kept.

    Texts without words and null ones go; repeated rows are judged alike.
    """
    return docs.where(train_quality_model(docs, train_rows).chance("text") >= threshold)
