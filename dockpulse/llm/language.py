"""Languages of texts, word by word, by a linear-chain conditional random field.

Every word speaks for each language by its byte n-grams (those at its ends are
its affixes) and by a lexicon of common words.  Learned transitions say how
likely one language follows another, and forward-backward combines both into a
chance for every word and language.  So a text may change its language on the
way, and a word that could be either goes with its neighbours.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockpulse.llm.words import mix, slices, words

FEATURES = 1 << 16
UNDETERMINED = "und"
_GRAMS = (2, 3, 4)
_PIECE = 32  # words that forward-backward takes step by step; texts are cut into pieces of this length


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def word_features(found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of distinct words: the feature of each, and the number of the word it is from."""
    text = np.frombuffer(b" " + b" ".join(found) + b" " * max(_GRAMS), np.uint8)
    space = text == 32
    word = np.cumsum(space) - 1  # the space before a word is its first letter
    gram, features, owners = text.astype(np.uint64), [], []
    inner = np.zeros(len(text), bool)  # whether a space lies inside the n-gram
    for n in range(2, max(_GRAMS) + 1):
        if n > 2:
            inner[: 2 - n or None] |= space[n - 2 :]
        gram = gram[:-1] | text[n - 1 :].astype(np.uint64) << np.uint64(8 * (n - 1))
        whole = ~inner[: len(gram)] & (word[: len(gram)] < len(found))
        features.append((mix(gram[whole] + np.uint64(n << 40)) % np.uint64(FEATURES)).astype(np.int64))
        owners.append(word[: len(gram)][whole])
    return np.concatenate(features), np.concatenate(owners)


def forward_backward(speaks: np.ndarray, follows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forward and backward chances of every word, for texts laid end to end.

    ``speaks`` has each word's factor for each language, ``follows`` that of one
    language after another.  Texts are cut into pieces.  What a piece does to the
    chances before it is a small matrix, so all pieces are worked on side by side,
    and only the matrices are chained along a text.
    """
    langs = len(follows)
    pieces = -(-lengths // _PIECE)
    text_start, first = np.cumsum(lengths) - lengths, np.cumsum(pieces) - pieces
    owner = np.repeat(np.arange(len(lengths)), pieces)
    number = np.arange(len(owner)) - first[owner]
    start = text_start[owner] + number * _PIECE
    size = np.minimum(lengths[owner] - number * _PIECE, _PIECE)
    order = np.argsort(-size, kind="stable")
    start, size = start[order], size[order]
    active = [int(np.searchsorted(-size, -t)) for t in range(_PIECE)]  # pieces longer than t come first

    def scaled(x: np.ndarray) -> np.ndarray:
        return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)

    change = np.repeat(np.eye(langs)[None], len(start), axis=0)
    for t, n in enumerate(active):
        if n:
            change[:n] = scaled((change[:n].reshape(-1, langs) @ follows).reshape(n, langs, langs) * speaks[start[:n] + t][:, None, :])
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))

    before = np.full((len(order), langs), 1 / langs)
    after = before.copy()
    texts = np.argsort(-pieces, kind="stable")
    for i in range(1, int(pieces.max(initial=0))):
        longer = texts[: np.searchsorted(-pieces[texts], -i)]
        now, last = place[first[longer] + i], place[first[longer] + i - 1]
        before[now] = scaled(np.einsum("nl,nlm->nm", before[last], change[last]))
        end = first[longer] + pieces[longer] - i
        now, last = place[end - 1], place[end]
        after[now] = scaled(np.einsum("nlm,nm->nl", change[last], after[last]))

    forward, backward = np.empty_like(speaks), np.empty_like(speaks)
    for t, n in enumerate(active):
        if n:
            before[:n] = scaled(before[:n] @ follows * speaks[start[:n] + t])
            forward[start[:n] + t] = before[:n]
    for t in range(_PIECE - 1, -1, -1):
        n = active[t]
        if n:
            backward[start[:n] + t] = after[:n]
            after[:n] = scaled((after[:n] * speaks[start[:n] + t]) @ follows.T)
    return forward, backward


class _Features:
    """Features of distinct words: hashed n-grams with the word each is from, its weight in it, and lexicon entries."""

    def __init__(self, found: list[bytes], lexicon: dict[bytes, int]):
        self.grams, self.owner = word_features(found)
        self.share = 1 / np.sqrt(np.bincount(self.owner, minlength=len(found)) + 1.0)
        self.listed = np.array([lexicon.get(w, -1) for w in found])


@dataclass
class LanguageModel:
    """Weights per feature and language, the lexicon (word to language number) and log transitions."""

    langs: list[str]
    weights: np.ndarray
    lexicon: dict[bytes, int]
    follows: np.ndarray
    _known: dict[bytes, int] = field(default_factory=dict, repr=False)
    _speaks: np.ndarray | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}, "_speaks": None}

    def scores(self, found: _Features) -> np.ndarray:
        """What distinct words say for each language."""
        grams = [np.bincount(found.owner, w[found.grams], len(found.listed)) for w in self.weights[:FEATURES].T]
        lexicon = np.vstack([self.weights[FEATURES:], np.zeros(len(self.langs))])
        return np.stack(grams, axis=1) * found.share[:, None] + lexicon[found.listed]

    def _look_up(self, found: list[bytes], most: int = 300_000) -> np.ndarray:
        """A row of ``_speaks`` for each word: its factors, then whether it has a letter; ``most`` bounds the table."""
        if self._speaks is None or len(self._known) > most:
            self._known, self._speaks = {}, np.zeros((0, len(self.langs) + 1), np.float32)
        new = list(set(found).difference(self._known))
        if new:
            scores = self.scores(_Features(new, self.lexicon))
            letters = np.array([_has_letter(w.decode()) for w in new])
            scores = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)) * letters[:, None] + ~letters[:, None]
            self._speaks = np.vstack([self._speaks, np.column_stack([scores, letters]).astype(np.float32)])
            self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        return np.fromiter(map(self._known.__getitem__, found), np.int64, len(found))

    def label(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Chances of every word of ``texts`` for each language, which words have letters, and words per text."""
        split = [words((text or "").lower()) for text in texts]
        lengths = np.array([len(w) for w in split], np.int64)
        at = self._look_up([w for part in split for w in part])
        speaks = self._speaks[at, :-1].astype(float)
        forward, backward = forward_backward(speaks, np.exp(self.follows), lengths)
        chance = forward * backward
        return chance / chance.sum(axis=1, keepdims=True), self._speaks[at, -1], lengths

    def languages(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Each text's main language, and its share of the words with letters."""
        if not self.langs or not texts:
            return [UNDETERMINED] * len(texts), [0.0] * len(texts)
        chance, letters, lengths = self.label(texts)
        owner = np.repeat(np.arange(len(texts)), lengths)
        total = np.stack([np.bincount(owner, c * letters, len(texts)) for c in chance.T], axis=1)
        best, count = total.argmax(axis=1), total.sum(axis=1)
        found = [self.langs[i] if n else UNDETERMINED for i, n in zip(best, count)]
        return found, np.minimum(total.max(axis=1) / np.maximum(count, 1e-9), 1.0).tolist()


def train_crf(samples: list[tuple[str, list[bytes]]], rounds: int = 30, rate: float = 0.3, seed: int = 0) -> LanguageModel:
    """Fit a model to runs of words of known language.

    Runs are joined in pairs, half of them of two languages, so that the
    transitions meet changes of language.  Words that occur five times or more,
    nine in ten of them in one language, form the lexicon.
    """
    samples = [(lang, run) for lang, run in samples if run]
    langs = sorted({lang for lang, _ in samples})
    size = len(langs)
    model = LanguageModel(langs, np.zeros((FEATURES + size, size)), {}, np.zeros((size, size)))
    if not samples:
        return model
    draw = random.Random(seed)
    by_lang = [[run for other, run in samples if other == lang] for lang in langs]
    found, labels, lengths = [], [], []
    for lang, run in samples:
        first = langs.index(lang)
        second = draw.randrange(size) if draw.random() < 0.5 else first
        other = draw.choice(by_lang[second])
        found += run + other
        labels += [first] * len(run) + [second] * len(other)
        lengths.append(len(run) + len(other))
    counts = Counter(zip(found, labels))
    times = Counter(found)
    model.lexicon = {w: lang for (w, lang), n in counts.items() if n >= 5 and n >= 0.9 * times[w]}

    distinct = {w: i for i, w in enumerate(times)}
    at, labels, lengths = np.array([distinct[w] for w in found]), np.array(labels), np.array(lengths)
    features = _Features(list(distinct), model.lexicon)
    inside = np.ones(len(at), bool)
    inside[np.cumsum(lengths) - lengths] = False
    here = np.flatnonzero(inside)
    truth = np.eye(size)[labels]
    seen = np.bincount(labels[here - 1] * size + labels[here], minlength=size * size).reshape(size, size)
    speed, slow = np.full(model.weights.shape, 1e-6), np.full((size, size), 1e-6)
    for _ in range(rounds):
        scores = model.scores(features)[at]
        speaks, follows = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(model.follows)
        forward, backward = forward_backward(speaks, follows, lengths)
        chance = forward * backward
        wrong = truth - chance / chance.sum(axis=1, keepdims=True)
        words_wrong = np.stack([np.bincount(at, w, len(distinct)) for w in wrong.T], axis=1)
        grams = [np.bincount(features.grams, w[features.owner], FEATURES) for w in (words_wrong * features.share[:, None]).T]
        lexicon = [np.bincount(features.listed + 1, w, size + 1)[1:] for w in words_wrong.T]
        slope = np.vstack([np.stack(grams, axis=1), np.stack(lexicon, axis=1)]) / len(at) - 1e-6 * model.weights
        pair = forward[here - 1][:, :, None] * follows * (speaks * backward)[here][:, None, :]
        change = (seen - (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)) / len(at)
        speed += slope**2
        slow += change**2
        model.weights += rate * slope / np.sqrt(speed)
        model.follows += rate * change / np.sqrt(slow)
    return model


def train_language_model(docs: DataFrame, rows: int = 400, runs: int = 5, run_words: int = 12) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``docs``; rows where either is null are left out.

    About ``rows`` documents a language are picked by hash, or all if there are
    fewer, and up to ``runs`` runs of ``run_words`` words from all over each text.
    Only these reach the driver.  Without labelled texts the model knows no
    language.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("doc_id", "text").alias("at"))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return train_crf([])
    limit = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, rows / n) * (1 << 30))))
    chosen = labelled.where(F.pmod("at", F.lit(1 << 30)) < F.element_at(limit, F.col("lang"))).select("lang", "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            langs, parts = [], []
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found = [w for w in words(text.lower()) if _has_letter(w.decode())]
                places = sorted({i * max(0, len(found) - run_words) // max(1, runs - 1) for i in range(runs)})
                parts += [b" ".join(found[i : i + run_words]) for i in places]
                langs += [lang] * len(places)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(parts, pa.binary())], ["lang", "run"])

    found = chosen.mapInArrow(cut, "lang string, run binary").toArrow()
    samples = sorted(zip(found["lang"].to_pylist(), found["run"].to_pylist()))
    return train_crf([(lang, run.split()) for lang, run in samples])


def document_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    The language is the one with the greatest chances over all words of the
    whole text, and ``score`` its part of them.  A null text, or one without a
    letter, is 'und' with score 0.  Repeated rows are labelled alike; an empty
    table gives no rows; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            langs, scores = model.languages(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def language_runs(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The stretches of each text in one language: ``doc_id``, ``first_word`` (from 0), ``n_words`` and ``lang``.

    Words without letters belong to the stretch around them; texts without a
    letter have no rows.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            out = []
            if model.langs and batch.num_rows:
                chance, letters, lengths = model.label(batch["text"].to_pylist())
                best, end = chance.argmax(axis=1), 0
                for doc_id, n in zip(batch["doc_id"].to_pylist(), lengths.tolist()):
                    own, end = best[end : end + n], end + n
                    if letters[end - n : end].any():
                        starts = np.flatnonzero(np.diff(own, prepend=-1))
                        out += [(doc_id, s, e - s, model.langs[own[s]]) for s, e in zip(starts.tolist(), [*starts[1:].tolist(), n])]
            columns, types = list(zip(*out)) or [()] * 4, (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "first_word", "n_words", "lang"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(runs, "doc_id bigint, first_word bigint, n_words bigint, lang string")
