"""The reading-time parser agrees with Python's calendar on many generated texts."""

import datetime as dt
import random

from dockpulse.functions import reading_time, with_reading_time


def expected(text):
    parts = text.split(" ")
    if len(parts) != 2:
        return None
    date, time = parts[0].split("-"), parts[1].split(":")
    if len(date) != 3 or len(time) != 3:
        return None
    widths = [(1, 2), (1, 2), (4, 4), (1, 2), (1, 2), (1, 2)]
    for piece, (lo, hi) in zip(date + time, widths):
        if not (piece.isascii() and piece.isdigit() and lo <= len(piece) <= hi):
            return None
    d, m, y, hh, mm, ss = (int(p) for p in date + time)
    try:
        return dt.datetime(y, m, d, hh, mm, ss)
    except ValueError:
        return None


def generated(n, seed=5):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        fields = [rng.randint(0, 32), rng.randint(0, 13), rng.choice([2023, 2024, 1900, 2000, 999, 10000]),
                  rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)]
        text = "{}-{}-{} {}:{}:{}".format(*[
            (f"{v:02d}" if rng.random() < 0.5 else str(v)) if i != 2 else str(v)
            for i, v in enumerate(fields)
        ])
        roll = rng.random()
        if roll < 0.05:
            text = " " + text
        elif roll < 0.1:
            text = text.replace(" ", "  ")
        elif roll < 0.13:
            text = text.replace("-", "/")
        out.append(text)
    return out + ["", "n/a", "2024-03-12 07:45:00", "4-3-2024 8:5:9", "29-02-2023 00:00:00"]


def test_parser_matches_calendar(spark):
    texts = generated(3000)
    df = spark.createDataFrame([(t,) for t in texts], "ts_text string")
    single = [r[0] for r in df.select(reading_time("ts_text")).collect()]
    staged = [r.ts for r in with_reading_time(df).select("ts").collect()]
    want = [expected(t) for t in texts]
    assert single == want
    assert staged == want
    assert sum(w is not None for w in want) > 1000
