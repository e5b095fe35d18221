import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from dockpulse.llm.html_text import extract_main_text
from dockpulse.llm.vector_search import top_inner_products


SAID = "The harbour was quiet when the first boats came in, and nobody on the quay spoke."
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li><li><a href=/s>Sport</a></li></ul>"
FOOT = "<footer><p>Copyright 2024. All rights reserved.</p></footer>"
LAYOUTS = {  # made-up pages with %s for their paragraphs
    "generated names": f'<div class="css-1ab">{MENU}</div><div class="css-7"><h1>Boats</h1>%s</div><aside class="sc-3z"><a href=1>Ten tips</a></aside>{FOOT}',
    "no names": f"<div>{MENU}</div><div><h1>Boats</h1>%s</div>{FOOT}",
    "article": f"<nav>{MENU}</nav><article><h1>Boats</h1>%s</article>{FOOT}",
    "table": f"<table><tr><td>{MENU}</td><td><h1>Boats</h1>%s</td></tr></table>{FOOT}",
    "named": f'<div id="menu">{MENU}</div><div class="post"><h1>Boats</h1>%s</div><div class="sidebar"><p>Popular</p></div>{FOOT}',
}


def test_odd_pages(spark):
    rows = [(1, None, None, "a"), (2, "u", "", "b"), (2, "u", "<nav><a>menu</a></nav>", "c"), (None, "u", "<p>" * 3000, "d")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert [(r.page_id, r.url, r.text) for r in got] == [(1, None, ""), (2, "u", ""), (2, "u", ""), (None, "u", "")]
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_best_matches_are_exact(spark):
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=12).tolist(), "q") for i in range(400)] + [(1000 + i, [1.0] * 12, "q") for i in range(60)]
    odd = [(2000, None, "q"), (2001, [1.0, None], "q"), (2002, [float("nan")] * 12, "q"), (2003, [float("inf")] * 12, "q"), (None, [9.0] * 12, "q"), (2004, [], "q")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id string")
    got = top_inner_products(vectors, F.col("vec_id") % 100 == 0, k=5, block_rows=64, block_queries=2, step=4).collect()
    ids = np.array([i for i, _, _ in rows] + [2004])
    whole = np.floor(np.array([v for _, v, _ in rows] + [[0.0] * 12], np.float32).astype(float) * 1024).astype(int)
    want = []
    for at in np.flatnonzero(ids % 100 == 0):
        scores = whole @ whole[at]
        order = [i for i in np.lexsort((ids, -scores)) if i != at][:5]
        want += [(ids[at], rank + 1, ids[i], scores[i]) for rank, i in enumerate(order)]
    assert sorted(map(tuple, got)) == sorted(want)
    assert top_inner_products(vectors.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_large_components_and_repeated_ids_take_part(spark):
    draw = np.random.default_rng(6)
    rows = [(int(i) % 50, (draw.normal(size=4) * draw.choice([1, 1e5, 3e9])).tolist()) for i in range(120)]
    got = top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 10 == 0, k=3, block_rows=16, step=2)
    whole, want = [[int(np.floor(x * 1024)) for x in v] for _, v in rows], []
    for at, (query_id, _) in enumerate(rows):
        scores = [(-sum(a * b for a, b in zip(whole[at], v)), i) for n, (v, (i, _)) in enumerate(zip(whole, rows)) if n != at]
        if query_id % 10 == 0:
            want += [(query_id, rank + 1, i, -s if -s < 2**63 else None) for rank, (s, i) in enumerate(sorted(scores)[:3])]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))
