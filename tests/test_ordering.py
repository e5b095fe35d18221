import random

from pyspark.sql import functions as F

from dockpulse.operators.ordering import number_in_order


def test_positions_follow_the_order_across_partitions(spark):
    rng = random.Random(1)
    keys = [(rng.randint(0, 500), f"f{i:05d}") for i in range(5000)]
    df = spark.createDataFrame(keys, "t int, name string").repartition(13)
    for reuse in ("true", "false"):  # positions don't depend on two branches sharing a shuffle
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            order = [F.col("t").asc(), F.col("name").asc()]
            got = number_in_order(df, order, F.floor(F.col("t") / 50), "pos", start=0).collect()
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
        check_positions(keys, got)


def check_positions(keys, got):
    expected = {k: i for i, k in enumerate(sorted(keys))}
    assert len(got) == len(keys)
    assert all(r.pos == expected[(r.t, r.name)] for r in got)


def test_start_and_empty_input(spark):
    df = spark.createDataFrame([("b",), ("a",)], "k string")
    assert sorted((r.k, r.n) for r in number_in_order(df, [F.col("k")], F.lit(0), "n", start=1).collect()) == [("a", 1), ("b", 2)]
    assert number_in_order(df.where(F.lit(False)), [F.col("k")], F.lit(0), "n").count() == 0
