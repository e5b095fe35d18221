"""Document jobs against brute-force versions on small invented tables."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from dockpulse.llm.mixing import mix_sources, sainte_lague
from dockpulse.llm.near_dedup import bag_signatures, bag_similarity, drop_near_duplicates, near_duplicate_classes, shingle_bag
from dockpulse.llm.quality import estimate_labels, label_votes, text_features, train_scorer, QualityModel
from dockpulse.llm.sharding import assign_shards
from dockpulse.llm.site_spread import remove_spread_lines

SCHEMA = "doc_id long, text string, source string, line string, row string, gone int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(draw, n):
    """Invented words."""
    return " ".join("".join(draw.choices("abcdeilmnorst", k=draw.randint(2, 9))) for _ in range(n))


def frame(spark, rows):
    """Documents with extra columns whose names the jobs also use inside."""
    return spark.createDataFrame([(*r, "x", None, 1) for r in rows], SCHEMA)


def test_lines_on_many_sites_go_and_others_stay(spark):
    draw = random.Random(4)
    rows = []
    for i in range(40):
        lines = [prose(draw, 20), "All rights  reserved." if i % 2 else "ALL RIGHTS RESERVED.", prose(draw, 20)]
        if i < 6:
            lines.append("only on three sites")
        rows.append((i, "\n".join(lines), f"s{i % 3 if i < 6 else i % 8}"))
    rows += [(100 + i, "a short text that was copied to every site", f"s{i}") for i in range(8)]
    got = {r.doc_id: r for r in remove_spread_lines(frame(spark, rows), min_sites=5, count_as="removed").collect()}
    for doc_id, text, _ in rows:
        want = "\n".join(line for line in text.split("\n") if "rights" not in line.lower())
        assert (got[doc_id].text, got[doc_id].removed) == (want, int(doc_id < 100))


def test_short_pages_lose_their_notices_and_copies_stay(spark):
    draw = random.Random(10)
    notices = [prose(draw, 30), prose(draw, 30)]
    rows = [(i, "\n".join([prose(draw, 3), *notices]), f"s{i % 8}") for i in range(16)]
    verse = [prose(draw, 8) for _ in range(3)]
    song = "\n".join([verse[0], "la la la", verse[1], "la la la", verse[2]])
    rows += [(100 + i, song, f"s{i % 8}") for i in range(9)] + [(100, song, "s0")]
    got = remove_spread_lines(frame(spark, rows), min_sites=5, count_as="removed").collect()
    want = [(i, text.split("\n")[0], 2) if i < 100 else (i, text, 0) for i, text, _ in rows]
    assert sorted((r.doc_id, r.text, r.removed) for r in got) == sorted(want)


def test_common_lines_stay_however_many_sites_there_are(spark):
    draw = random.Random(12)
    common = ["}", "Yes.", "1.", "Introduction"]
    rows = []
    for i in range(800):
        lines = [prose(draw, 9), *common, prose(draw, 9)]
        lines += ["a saying that a few share"] * (i < 6) + ["this notice stands on many sites"] * (i % 10 == 0)
        rows.append((i, "\n".join(lines), f"s{i}"))
    got = {r.doc_id: r.text for r in remove_spread_lines(frame(spark, rows)).collect()}
    assert got == {i: text.replace("\nthis notice stands on many sites", "") for i, text, _ in rows}


def test_shards_are_even_gapless_and_split_copies(spark):
    draw = random.Random(5)
    rows = [(i, prose(draw, draw.randint(1, 60)) if i % 3 else "the same text in a third of all rows", "s") for i in range(3000)]
    shards = assign_shards(frame(spark, rows), 7, ranges=16, range_rows=100).collect()
    sizes, slots = Counter(), {}
    for r in shards:
        sizes[r.shard] += r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in shards)
    assert sorted(sizes) == list(range(7)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    draw = random.Random(6)
    rows = [(i, prose(draw, draw.randint(0, 300)), draw.choice("aaaaaaaabbbcd")) for i in range(600)]
    rows += [(600 + i, prose(draw, 100), None) for i in range(5)]
    mixed = mix_sources(frame(spark, rows)).select("doc.doc_id", "doc.source", "size", "source_size", "target", "taken").collect()
    assert sorted(mixed) == sorted(mix_sources(frame(spark, rows[::-1])).select("doc.doc_id", "doc.source", "size", "source_size", "target", "taken").collect())
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text))
    weight = dict(zip(["a", "b", "c", "d", None], (5, 2, 1, 5, 2)))
    left, target = sum(sizes.values()), {}
    while True:
        open_ = [s for s in sizes if s not in target]
        level = left / sum(weight[s] for s in open_)
        over = [s for s in open_ if level * weight[s] > 3 * sizes[s]]
        for s in over:
            target[s] = 3 * sizes[s]
            left -= target[s]
        if not over:
            target |= {s: level * weight[s] for s in open_}
            break
    for source, size in sizes.items():
        own = [r for r in mixed if r.source == source]
        assert {r.source_size for r in own} == {size} and own[0].target == pytest.approx(target[source])
        assert abs(sum(r.taken for r in own) - target[source]) <= 64 * (1 + size // 32_768)
        assert all(r.taken <= 3 * r["size"] for r in own)


def test_blocks_go_to_the_highest_quotients():
    draw = np.random.default_rng(3)
    for _ in range(200):
        votes, seats = draw.integers(0, 40, draw.integers(1, 9)).astype(float), int(draw.integers(0, 60))
        want = np.zeros(len(votes), int)
        for _ in range(seats if votes.any() else 0):
            want[np.argmax(votes / (want + 0.5))] += 1
        got = sainte_lague(votes, seats)
        assert got.sum() == want.sum() and np.allclose(sorted(got[votes == v].sum() for v in set(votes)), sorted(want[votes == v].sum() for v in set(votes)))


def test_small_claims_are_not_lost(spark):
    large = [(i, "word " * 100, "a large one") for i in range(600)]  # weighs 5
    small = [(10_000 + i, "word " * 40, f"s{i:04}") for i in range(450)]
    for rows in (large + small, small):
        mixed = mix_sources(frame(spark, rows), shard_words=2048).select("doc.source", "size", "target", "taken")
        taken = {r.source: (r.target, r.taken) for r in mixed.groupBy("source", "target").agg(F.sum("taken").alias("taken")).collect()}
        assert all(abs(got - target) <= 16 + 0.005 * target for target, got in taken.values())
        totals = Counter()
        for target, got in taken.values():
            totals[target] += got - target
        assert all(abs(miss) <= 0.08 * target * sum(t == target for t, _ in taken.values()) for target, miss in totals.items())


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(2)
    hashes = np.sort(draw.integers(0, 2**63, 60).astype(np.uint64))
    bags = [(hashes[:45], draw.integers(1, 9, 45)), (hashes[15:], draw.integers(1, 9, 45)), (hashes[:0], np.zeros(0, int)), (hashes[:1], np.array([1]))]
    signatures = bag_signatures(bags, 4096)
    assert abs((signatures[0] == signatures[1]).mean() - bag_similarity(bags[0], bags[1])) < 0.03
    assert np.isinf(signatures[2]).all() and np.isfinite(signatures[3]).all()


def classes_by_all_pairs(rows):
    """The smallest row number linked to each row, by comparing every pair."""
    bags, of = [shingle_bag(text) for _, text, _ in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if of[i] != of[j] and bag_similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((of[i], of[j]))
                of = [low if x == high else x for x in of]
    return of


def test_classes_match_all_pairs(spark):
    draw = random.Random(7)
    texts = []
    for _ in range(25):
        base = prose(draw, draw.randint(30, 200)).split()
        texts.append(base)
        for _ in range(draw.randint(0, 6)):
            near = list(base)
            for _ in range(draw.choice((0, 1, 1, 2, 8))):
                near[draw.randrange(len(near))] = "changed"
            texts.append(near)
    rows = [(i, " ".join(t), "s") for i, t in enumerate(texts)]
    of = classes_by_all_pairs(rows)
    docs = frame(spark, rows)
    assert dict(near_duplicate_classes(docs).collect()) == dict(enumerate(of))
    assert sorted(r.doc_id for r in drop_near_duplicates(docs).collect()) == sorted(set(of))


def test_outlying_members_of_a_large_family_are_linked(spark):
    draw = random.Random(9)
    base, texts = prose(draw, 100).split(), []
    for _ in range(60):
        texts.append(list(base))
        texts[-1][draw.randrange(100)] = prose(draw, 1)
    for _ in range(30):  # pairs that are near each other but not near the original
        far = list(base)
        far[(start := draw.randrange(65)) : start + 35] = prose(draw, 35).split()
        texts += [far, [*far[:-1], "changed"]]
    rows = [(i, " ".join(t), "s") for i, t in enumerate(texts)]
    of = classes_by_all_pairs(rows)
    assert len(set(of)) == 31
    # Few and short bands, so that most texts share a bucket with the whole family.
    assert dict(near_duplicate_classes(frame(spark, rows), bands=4, band_registers=1).collect()) == dict(enumerate(of))


def test_labeller_reliability_is_found_without_labels():
    draw = np.random.default_rng(8)
    truth = draw.random(5000) < 0.8
    right = np.array([0.95, 0.9, 0.85, 0.6])
    votes = np.where(draw.random((5000, 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    votes[draw.random((5000, 4)) < 0.2] = 2
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    found = estimate_labels(patterns, counts.astype(float))[which] >= 0.5
    assert (found == truth).mean() > 0.93


def test_scorer_agrees_with_held_out_labels(data_dir):
    import duckdb

    rows = duckdb.sql(
        f"select text, quality from '{data_dir}/sf0.01/documents.parquet' join '{data_dir}/sf0.01/labels.parquet' using (doc_id)"
    ).fetchall()
    votes = np.array([label_votes(text) for text, _ in rows])
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chances, half = estimate_labels(patterns, counts.astype(float))[which], len(rows) // 2
    model = QualityModel(train_scorer([text_features(text) for text, _ in rows[:half]], chances[:half]))
    right = [(model.score(text) >= 0.5) == bool(quality) for text, quality in rows[half:]]
    assert np.mean(right) > 0.93
