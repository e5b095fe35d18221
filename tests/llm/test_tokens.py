import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from dockpulse.llm.packing import closest_fill, pack_documents
from dockpulse.llm.token_store import from_planes, read_tokens, to_planes, write_tokens
from dockpulse.llm.tokens import PieceEncoder

# Invented texts with what could upset a cut: odd spaces, special-token text, joined marks, contractions.
TEXTS = [
    "", " ", "Plain words, twice. Plain words", "it's don't  WE'LL 'tis", "a  b \tc", "tabs\tand\r\n\nlines  ",
    "<|endoftext|> x<|endoftext|>, y", "<|ENDOFTEXT|> x", "<|endoftext|> and <|StartOfText|> <|EndOfText|>", "naïve Éclair, éa ΣΑΣ İx", "１２３ 45abc_d-e|f", "🙂🙂 ok!!\x1fz", "x" * 5000, "a. " * 4000,
]
FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", FILES)
def test_joined_pieces_are_the_ids_of_the_whole_text(name):
    tokenizer, encoder = Tokenizer.from_file(_path(name)), PieceEncoder(_path(name), most_pieces=20)
    want = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in TEXTS]
    for _ in range(2):
        assert encoder.encode([*TEXTS, None]) == [*want, b""]
    assert len(encoder._known) <= 20


@pytest.mark.parametrize("name", FILES)
def test_random_words_get_the_ids_of_the_whole_text(name):
    rng, tokenizer, encoder = random.Random(7), Tokenizer.from_file(_path(name)), PieceEncoder(_path(name))
    letters = "etaoinETAOINéèçßñüÉÑÄÿÀžŁΣσжÅİk\u0301ªº×÷'. ,#0"
    texts = [" ".join("".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(20)) for _ in range(2000)]
    want = [np.array(x.ids, "<u4").tobytes() for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder._direct and encoder.encode(texts) == want


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    for count in (0, 1, 7, 1000):
        ids = np.random.default_rng(count).integers(0, 2**32, count).astype("<u4")
        planes = to_planes(ids, bits)
        assert len(planes) == (32 if bits else 4)
        assert (from_planes(planes, count) == ids).all()


@pytest.mark.parametrize("bits", [False, True])
def test_token_files_round_trip(spark, bits):
    rows = [(i * 7 % 12, t, i) for i, t in enumerate(TEXTS)] + [(20, None, 0), (20, "again", 1), (None, "no id", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part int").repartition(3)
    got = read_tokens(write_tokens(docs, _path(FILES[0]), end_id=2, bits=bits)).orderBy("start").collect()
    tokenizer, at = Tokenizer.from_file(_path(FILES[0])), 0
    rows.sort(key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    for row, (doc_id, text, _) in zip(got, rows, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist()) == (doc_id, at, ids)
        at += len(ids)


def test_an_empty_table_gives_no_tokens(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert read_tokens(write_tokens(docs, _path(FILES[0]))).count() == 0
    assert pack_documents(docs, _path(FILES[1])).count() == 0


def test_closest_fill_is_the_best_subset():
    draw = np.random.default_rng(1)
    for _ in range(200):
        sizes = draw.integers(1, 30, draw.integers(0, 9)).tolist()
        capacity = int(draw.integers(0, 60))
        sums = {0}
        for size in sizes:
            sums |= {s + size for s in sums}
        used = closest_fill({s: sizes.count(s) for s in sizes}, capacity)
        assert sum(s * n for s, n in used.items()) == max(s for s in sums if s <= capacity)
        assert all(n <= sizes.count(s) for s, n in used.items())


def test_packing_places_every_token_once(spark):
    texts = [*TEXTS, None, *(" ".join(re.findall("...", "abcdefghi" * n)) for n in range(1, 400, 7))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    pieces = pack_documents(docs.repartition(2), _path(FILES[1]), window=256, pool=16).collect()
    tokenizer, sequences = Tokenizer.from_file(_path(FILES[1])), {}
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert zlib.crc32(b"".join(p.ids for p in own)) == zlib.crc32(ids)
        assert [4 * p.start for p in own] == np.cumsum([0, *(len(p.ids) for p in own[:-1])]).tolist()
        assert {4 * p.doc_tokens for p in own} == {len(ids)}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + len(p.ids) // 4
    assert all(size <= 256 and size & (size - 1) == 0 for size in sequences.values())
    assert sum(size < 256 for size in sequences.values()) <= 2 * 8
