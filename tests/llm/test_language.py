"""Word-by-word languages, on data with held-out labels and on texts invented for the tests."""

import random

import duckdb
import numpy as np
import pytest

from dockpulse.llm import language
from dockpulse.llm.language import document_languages, forward_backward, language_runs, train_crf, train_language_model, word_features

SCHEMA = "doc_id long, text string, lang string, score string"


def made_up(draw, letters, n):
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(n))


def labelled(draw):
    """Two invented languages with few letters in common."""
    rows = [(i, made_up(draw, "abcdeést", 60), "one", "x") for i in range(40)]
    return rows + [(100 + i, made_up(draw, "mnopqrse", 60), "two", "x") for i in range(40)]


def test_pieces_give_the_chances_of_the_whole_chain():
    draw = np.random.default_rng(1)
    lengths = np.array([0, 1, 5, 70, 33, 32, 0, 200])
    speaks, follows = draw.random((lengths.sum(), 3)) + 0.05, draw.random((3, 3)) + 0.05
    forward, backward = forward_backward(speaks, follows, lengths)
    got, at = forward * backward, 0
    for n in lengths:
        before, ahead = [np.full(3, 1 / 3)], [np.ones(3)]
        for word in speaks[at : at + n]:
            before.append(before[-1] @ follows * word / word.sum())
        for word in speaks[at : at + n][::-1]:
            ahead.append(follows @ (ahead[-1] * word) / word.sum())
        want = np.array(before[1:]).reshape(-1, 3) * np.array(ahead[:-1][::-1]).reshape(-1, 3)
        own = got[at : at + n]
        assert np.allclose(own / own.sum(axis=1, keepdims=True), want / want.sum(axis=1, keepdims=True))
        at += n


def test_features_are_the_grams_of_a_word_with_its_ends():
    alone, _ = word_features([b"tree"])
    assert len(alone) == 5 + 4 + 3  # of " tree " with 2, 3 and 4 letters
    both, owner = word_features([b"a", b"tree"])
    assert sorted(both[owner == 1]) == sorted(alone) and (owner == 0).sum() == 3


def test_mixed_text_is_cut_where_its_language_changes(spark):
    draw = random.Random(2)
    model = train_language_model(spark.createDataFrame(labelled(draw), SCHEMA))
    first, second = made_up(draw, "abcdeést", 20), made_up(draw, "mnopqrse", 30)
    docs = spark.createDataFrame([(1, f"{first} 123 {second}", None, None), (2, "12 ?!", None, None), (3, None, None, None)], SCHEMA)
    runs = [tuple(r) for r in language_runs(docs, model).collect()]
    assert [r[3] for r in runs] == ["one", "two"] and runs[0][:2] == (1, 0) and abs(runs[0][2] - 20) <= 1
    assert sum(r[2] for r in runs) == 51
    (doc, lang, score), *others = map(tuple, document_languages(docs, model).collect())
    assert (doc, lang, round(score, 1)) == (1, "two", 0.6) and others == [(2, "und", 0.0), (3, "und", 0.0)]


def test_odd_rows_and_no_labels(spark):
    odd = [(1, "", "one", "a"), (1, "", "one", "a"), (None, "abc " * 50_000, None, "b"), (4, " —", "two", None), (5, "é", None, None)]
    model = train_language_model(spark.createDataFrame(labelled(random.Random(3)) + odd, SCHEMA))
    got = [tuple(r) for r in document_languages(spark.createDataFrame(odd, SCHEMA), model).collect()]
    assert [r[:2] for r in got] == [(1, "und"), (1, "und"), (None, "one"), (4, "und"), (5, "one")]
    assert all(0 <= r[2] <= 1 for r in got)
    nothing = spark.createDataFrame([], SCHEMA)
    assert document_languages(nothing, model).count() == language_runs(nothing, model).count() == 0
    untaught = train_language_model(nothing)
    assert {r.lang_pred for r in document_languages(spark.createDataFrame(odd, SCHEMA), untaught).collect()} == {"und"}
    assert language_runs(spark.createDataFrame(odd, SCHEMA), untaught).count() == 0


def test_held_out_documents_get_their_language(data_dir):
    rows = duckdb.sql(f"select text, lang from '{data_dir}/sf0.01/documents.parquet' where text is not null order by doc_id").fetchall()
    half = len(rows) // 2
    model = train_crf([(lang, text.lower().encode().split()[:40]) for text, lang in rows[:half]], rounds=15)
    found, _ = model.languages([text for text, _ in rows[half:]])
    assert np.mean([a == b for a, (_, b) in zip(found, rows[half:])]) > 0.97


@pytest.mark.parametrize("most", [0, 10])
def test_a_bounded_word_table_changes_nothing(most):
    model = train_crf([(lang, text.encode().split()) for _, text, lang, _ in labelled(random.Random(5))], rounds=5)
    texts = [text for _, text, _, _ in labelled(random.Random(6))]
    want = model.languages(texts)
    look_up = language.LanguageModel._look_up
    model._look_up = lambda found: look_up(model, found, most)
    assert [model.languages([t]) for t in texts] == [([lang], [pytest.approx(score)]) for lang, score in zip(*want)]
