"""Every stage of the corpus pipeline, the whole of it, and the columns of the training-data reports."""

import random
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from dockpulse.llm import queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, doc string, line string"


def sentences(draw, n):
    """Invented prose."""
    return " ".join(" ".join("".join(draw.choices("abcdeilmnorst", k=draw.randint(2, 8))) for _ in range(9)).capitalize() + "." for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    notice = "This notice stands on the pages of every site."
    made = [(i, f"{sentences(draw, 6)}\n{notice}\n{sentences(draw, 6)}", f"s{i % 6}") for i in range(90)]
    made += [(100 + i, made[i][1], "s1") for i in range(5)]  # copies
    made += [(200 + i, "### $$$ %%% &&& " * 40, "s2") for i in range(5)]
    made += [(300, None, "s3"), (301, "", None), (302, " \n", "s3"), (0, made[0][1], "s0"), (None, sentences(draw, 9), None)]
    return [(i, text, None, source, len(text or ""), "x", None) for i, text, source in made]


def test_stages_on_their_own(spark, rows, data_dir):
    stages = dict(corpus_pipeline.STAGES)
    docs, empty = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, data_dir).columns == docs.columns, name
        assert stage(spark, empty, data_dir).count() == 0, name

    good = {r.doc_id for r in stages["quality classifier"](spark, docs, data_dir).collect()}
    assert good >= set(range(90)) and not good & {*range(200, 205), 300, 301, 302}
    cleaned = stages["line dedup"](spark, docs, data_dir).collect()
    assert len(cleaned) == len(rows) and not any("This notice" in (r.text or "") for r in cleaned)
    assert all(r.n_chars == len(r.text) for r in cleaned if r.text is not None)
    kept = Counter(r.doc_id for r in stages["near dedup"](spark, docs, data_dir).collect())
    assert kept == Counter([*range(90), 200, 300, 301, 302, None])
    packed = stages["packing"](spark, docs, data_dir)
    assert Counter(r.doc_id for r in packed.where("start = 0").collect()) == Counter(r[0] for r in rows)


def test_a_mix_repeats_documents_toward_the_targets(spark, data_dir):
    draw = random.Random(2)
    rows = [(i, sentences(draw, draw.randint(1, 9)), None, "ab"[i % 2], 1, "x", None) for i in range(600)]
    mixed = dict(corpus_pipeline.STAGES)["source mix"](spark, spark.createDataFrame(rows, SCHEMA), data_dir).collect()
    words = Counter()
    for r in mixed:
        words[r.source] += len(r.text.split())
    total = sum(len(r[1].split()) for r in rows)
    assert abs(words["a"] / total - 5 / 7) < 0.04 and abs(words["b"] / total - 2 / 7) < 0.04
    assert max(Counter(r.doc_id for r in mixed).values()) <= 3


def test_the_whole_pipeline(spark, rows, scratch):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert packed and {r.doc_id for r in packed} <= {*range(90), None}
    sizes = Counter()
    for r in packed:
        sizes[r.sequence_id] += len(r.ids) // 4
    assert max(sizes.values()) <= 1024


COLUMNS = {
    "document_rules": "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    "document_shards": "doc_id size text_crc32 law shard slot grown_shard",
    "source_mix": "doc_id size source_size target taken",
    "stored_tokens": "doc_id start n_tokens ids_crc32",
    "packed_sequences": "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    "languages": "doc_id held_out lang_pred score",
}
