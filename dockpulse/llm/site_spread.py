"""Removal of lines that spread over many sites (licences, notices, slogans).

All of it is DataFrame operations.  One HyperLogLog sketch of sites per line
hash merges by aggregation, so a line on every page costs each task one
sketch.  Only lines whose estimate is near the threshold get an exact count.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockpulse.session import saved


_SALTS = 16


def site_threshold(sites: int, min_sites: int, min_share: float) -> int:
    """On how many of all ``sites`` a line has to be found: at least ``min_sites``, and a share of them."""
    return max(min_sites, math.ceil(min_share * sites))


def _line_key(line: Column) -> Column:
    """A hash of the line without regard to case and outer or repeated white space."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"\s+", " "))))


def spread_lines(lines: DataFrame, min_sites: int, sketch_bits: int = 10) -> DataFrame:
    """The ``line`` values found on at least ``min_sites`` distinct ``site`` values.

    Estimates within five standard errors of the threshold, and at least one
    site around it, are replaced by exact counts.
    """
    error = max(1.0, 5 * 1.04 / 2 ** (sketch_bits / 2) * min_sites)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimated = lines.groupBy("line").agg(estimate.alias("sites")).where(F.col("sites") >= min_sites - error)
    estimated = saved(estimated, "line-spread")
    near = estimated.where(F.col("sites") <= min_sites + error)
    exact = lines.join(near.select("line"), "line").groupBy("line").agg(F.count_distinct("site").alias("sites"))
    sure = estimated.where(F.col("sites") > min_sites + error)
    return sure.select("line").union(exact.where(F.col("sites") >= min_sites).select("line"))


def _lines_to_remove(found: DataFrame, min_sites: int) -> DataFrame:
    """Positions ``gone`` for each text (``id``, ``text_key``) that isn't a copy as a whole.

    ``found`` has every occurrence of a spread line.  A notice stands beside a
    text's own lines, but all lines of a copied text stand between the same
    two neighbours on ``min_sites`` or more sites.  A much copied text puts
    the same lines and neighbours into many rows, so those are dealt over
    ``_SALTS`` tasks, each with its copy of the settled pairs.
    """
    settled = found.groupBy("line", "beside").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites)
    settled = settled.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salted = found.withColumn("salt", F.pmod(F.xxhash64("id", "text_key"), F.lit(_SALTS)).cast("int"))
    marked = salted.join(settled, ["line", "beside", "salt"], "left")
    texts = marked.groupBy("id", "text_key").agg(
        F.collect_set("position").alias("gone"), F.count_if(F.col("sites").isNull()).alias("moving")
    )
    return texts.where("moving > 0").drop("moving")


def remove_spread_lines(
    docs: DataFrame, min_sites: int = 5, min_share: float = 0.01, min_words: int = 3, count_as: str | None = None
) -> DataFrame:
    """``docs`` with lines taken out of ``text`` that are found on too many sites.

    Too many are ``min_sites`` or more that are also at least ``min_share`` of
    all sites, since any common line gets around as sites are added.  Lines of
    fewer than ``min_words`` words, such as "}" or "Introduction", are part of
    how texts are written and always stay.

    Needs ``doc_id``, ``source`` (the site) and ``text``; every column and row
    comes back.  A text whose spread lines all have the same neighbouring
    lines on as many sites is itself a copy of something widespread and stays as
    it is, for document deduplication to judge.  Null texts stay null, blank
    lines stay, null sources are one site, and repeated rows are treated alike.
    ``count_as`` names an extra column with the number of lines removed.
    """
    doc_key = [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"), F.xxhash64("text").alias("text_key")]
    split = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("position"), line.alias("line")))
    filled = F.filter(split, lambda x: x["line"].rlike(r"\S"))
    long = r"\S" + r"\s+\S+" * (min_words - 2) + r"\s+\S" * (min_words > 1)
    keys = F.transform(filled, lambda x: F.struct(
        x["position"].alias("position"), _line_key(x["line"]).alias("line"), x["line"].rlike(long).alias("long")))

    def key_at(i: Column) -> Column:
        return F.coalesce(F.get("keys", i)["line"], F.lit(0))

    lines = (
        docs.select(*doc_key, F.xxhash64("source").alias("site"), keys.alias("keys"))
        .select("*", F.posexplode("keys").alias("i", "key"))
        .select(
            "id", "text_key", "site", "key.position", "key.line", "key.long",
            F.xxhash64(key_at(F.col("i") - 1), key_at(F.col("i") + 1)).alias("beside"),
        )
    )
    lines = saved(lines, "site-lines")
    min_sites = site_threshold(lines.select("site").distinct().count(), min_sites, min_share)
    lines = lines.where("long")
    spread = saved(spread_lines(lines, min_sites), "spread-lines")
    found = saved(lines.join(spread, "line").select("id", "text_key", "site", "position", "line", "beside"), "spread-places")

    rows = docs.select(F.struct("*").alias("doc"), *doc_key)
    text = F.col("doc.text")
    left = F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("gone", i))
    cut = F.when(F.col("gone").isNotNull(), F.array_join(left, "\n"))
    cleaned = rows.join(_lines_to_remove(found, min_sites), ["id", "text_key"], "left").withColumn("cut", cut)
    columns = [F.col("doc").withField("text", F.coalesce("cut", text)).alias("doc")]
    if count_as:
        columns.append(F.when(F.col("gone").isNotNull(), F.size("gone")).otherwise(0).cast("bigint").alias("gone"))
        return cleaned.select(*columns).select("doc.*", F.col("gone").alias(count_as))
    return cleaned.select(*columns).select("doc.*")
