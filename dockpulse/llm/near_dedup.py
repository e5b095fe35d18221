"""Near-duplicate documents by weighted Jaccard similarity of word shingles.

BagMinHash signatures find candidates: each distinct shingle of a text starts
a Poisson process over its possible weights, and a register keeps the earliest
point that lies within the shingle's count.  Two texts agree on a register
with a probability equal to the weighted Jaccard similarity of their shingle
bags.  Texts that share a band of registers are in one bucket, and only an
exact comparison of the bags links them.

Most members of a bucket are copies of one text, so each is first compared
with two others.  Where a bucket still holds several classes after that, an
exact join on the rarest shingles finds every link between them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockpulse.llm.words import mix, shingle_hashes, slices, words
from dockpulse.session import saved


def bag_signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """BagMinHash signatures of bags given as (distinct hashes, counts); an empty bag stays at infinity.

    Weights are cut into the intervals [0,1), [1,2), [2,4), [4,8), ...; each
    one a shingle's count reaches runs its own process, with points at the
    rate of its length.  A point counts if its place lies below the shingle's
    count, so equal shingles give equal points whatever their counts.  Points
    are made only up to the time by which all registers are likely to be
    full; texts where one isn't run again for twice as long.
    """
    out = np.full((len(bags), registers), np.inf)
    mass = np.array([counts.sum() for _, counts in bags], float)
    until = registers * (np.log(registers) + 3) / np.maximum(mass, 1)
    left = np.flatnonzero(mass)
    while len(left):
        out[left] = np.inf
        owner = np.repeat(left, [len(bags[i][0]) for i in left])
        hashes = np.concatenate([bags[i][0] for i in left])
        counts = np.concatenate([bags[i][1] for i in left])
        low, high, level = 0, 1, 0
        while len(hashes):
            _run_processes(out, mix(hashes + np.uint64(level)), owner, counts, until, low, high)
            low, high, level = high, 2 * high, level + 1
            more = counts > low
            hashes, owner, counts = hashes[more], owner[more], counts[more]
        left = left[np.isinf(out[left]).any(axis=1)]
        until[left] *= 2
    return out


def _run_processes(out, hashes, owner, counts, until, low, high) -> None:
    """Enter the points of one weight interval into the registers ``out``."""
    registers, flat = np.uint64(out.shape[1]), out.reshape(-1)
    time, step = np.zeros(len(hashes)), 0
    while len(hashes):
        step += 1
        draw = mix(hashes + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / (high - low)
        alive = time <= until[owner]
        hashes, owner, counts, time, draw = (x[alive] for x in (hashes, owner, counts, time, draw))
        draw = mix(draw)
        place = low + (high - low) * (draw >> np.uint64(32)).astype(float) * 2.0**-32
        inside = place < counts
        slot = owner[inside] * int(registers) + (draw[inside] % registers).astype(np.int64)
        np.minimum.at(flat, slot, time[inside])


def shingle_bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of a text and how often each occurs."""
    return np.unique(shingle_hashes(words(text)), return_counts=True)


def bag_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity: shared occurrences over all occurrences; 0 for empty bags."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / max(1, a[1].sum() + b[1].sum() - shared))


def _signer(bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            texts = batch["text"].to_pylist()
            found = bag_signatures([shingle_bag(t) for t in texts], bands * rows)
            bits = mix(found.view(np.uint64)).reshape(len(texts), bands, rows)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), bits.shape[:2])
            for i in range(rows):
                keys = mix(keys + bits[:, :, i])
            names = [xxhash.xxh3_128_digest(b" ".join(found)) if (found := words(t)) else None for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(names, pa.binary()), pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))],
                ["doc_id", "content", "buckets"],
            )

    return sign


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and the number of ``members`` for every bucket with more than one."""
    buckets = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = saved(buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    return saved(buckets.join(shared, "bucket"), "bucket-members")


def _candidates(members: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that share a bucket, in proportion to the buckets' sizes.

    Every member meets two members of each of its buckets.  One is the most
    connected (the one whose buckets are the largest: in a family of copies,
    their common original), the other is drawn anew for each bucket, so that
    members of small families meet each other too.
    """
    ties = saved(members.groupBy("node").agg(F.sum("members").alias("ties")), "bucket-ties")
    chosen = (
        members.join(ties, "node")
        .groupBy("bucket")
        .agg(
            F.max(F.struct("ties", -F.col("node"), "node"))["node"].alias("central"),
            F.min(F.struct(F.xxhash64("node", "bucket"), "node"))["node"].alias("drawn"),
        )
    )
    other = F.explode(F.array_distinct(F.array("central", "drawn"))).alias("other")
    met = members.join(saved(chosen, "bucket-leaders"), "bucket").select("node", other).where("node <> other")
    return met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each shingle of a text; the n-th time a shingle occurs is a part of its own."""
    for batch in slices(batches, 100):
        bags = [shingle_bag(text) for text in batch["text"].to_pylist()]
        sizes = np.array([counts.sum() for _, counts in bags], np.int64)
        parts = [np.zeros(0, np.uint64)]
        for hashes, counts in bags:
            nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            parts.append(mix(np.repeat(hashes, counts) + mix(nth)))
        columns = [np.repeat(batch[c].to_numpy(), sizes) for c in ("node", "class_id")]
        columns += [np.repeat(sizes, sizes), np.concatenate(parts).view(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["node", "class_id", "size", "part"])


def _candidates_between(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` of different classes, with every pair similar at ``threshold`` among them.

    Similar texts share at least ``threshold`` of the parts of each.  With all
    parts in one order, they then share one of the first ``1 - threshold`` (and
    one more) of each.  Parts that only one class has come first and can't
    be shared, then the rarest.  A part's most frequent class meets only the
    others, so a large class costs no comparison with itself.
    """
    parts = saved(texts.mapInArrow(_parts, "node bigint, class_id bigint, size bigint, part bigint"), "text-parts")
    shared = (
        parts.groupBy("part", "class_id")
        .agg(F.count("*").alias("members"))
        .groupBy("part")
        .agg(F.sum("members").alias("texts"), F.count("*").alias("classes"), F.max_by("class_id", "members").alias("main"))
        .where("classes > 1")
    )
    text = Window.partitionBy("node")
    place = F.row_number().over(text.orderBy("texts", "part")) + F.col("size") - F.count("*").over(text)
    first = parts.join(shared.drop("classes"), "part").withColumn("place", place)
    first = first.where(F.col("place") <= F.floor(F.col("size") * F.lit(1 - threshold) + 1e-6) + 1)
    first = saved(first.select("part", "node", "class_id", "size", "place", "main"), "rarest-parts")

    x, y = first.where("class_id <> main").alias("x"), first.drop("main").alias("y")
    # What both can still share from this part on, against what similar texts of these sizes share.
    rest = F.least(F.col("x.size") - F.col("x.place"), F.col("y.size") - F.col("y.place")) + 1
    enough = rest + 1e-6 >= (F.col("x.size") + F.col("y.size")) * F.lit(threshold / (1 + threshold))
    met = x.join(y, (F.col("x.part") == F.col("y.part")) & (F.col("x.class_id") != F.col("y.class_id")) & enough)
    return met.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _similar(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            known: dict[int, tuple] = {}
            keep = []
            for a, b, text_a, text_b in zip(*(batch[c].to_pylist() for c in ("a", "b", "text_a", "text_b"))):
                for key, text in ((a, text_a), (b, text_b)):
                    if key not in known:
                        known[key] = shingle_bag(text)
                keep.append(bag_similarity(known[a], known[b]) >= threshold)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return compare


def _linked(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` whose texts are similar; ``texts`` has ``node`` and ``text``."""
    compared = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return compared.mapInArrow(_similar(threshold), "a bigint, b bigint")


def _joined_classes(rows: DataFrame, members: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Classes that links within a bucket still join: ``class_id``, ``joined_id``."""
    placed = members.join(classes, "node", "left").select("bucket", "node", F.coalesce("class_id", "node").alias("class_id"))
    placed = saved(placed, "bucket-classes")
    mixed = placed.groupBy("bucket").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high")).where("low < high")
    several = placed.join(mixed, "bucket").select("node", "class_id").distinct()
    texts = rows.withColumnRenamed("doc_id", "node").join(several.hint("merge"), "node")
    texts = saved(texts.select("node", "class_id", "text"), "texts-between-classes")

    pairs = saved(_candidates_between(texts, threshold), "pairs-between-classes")
    links = saved(_linked(pairs, texts.select("node", "text"), threshold), "links-between-classes")
    of = texts.select("node", "class_id").distinct()
    ends = links.join(of.toDF("a", "class_a"), "a").join(of.toDF("b", "class_b"), "b")
    return connected(ends.select("class_a", "class_b").distinct().toDF("a", "b")).toDF("class_id", "joined_id")


def connected(links: DataFrame) -> DataFrame:
    """The smallest node connected to each linked node: ``node``, ``class_id``.

    Labels spread along links and then jump to their label's label, so chains
    shorten by half or more each time.  Nothing but a count reaches the driver.
    """
    both = saved(links.union(links.select("b", "a")).toDF("node", "other"), "links")
    labels = saved(both.groupBy("node").agg(F.min("other").alias("m")).select("node", F.least("node", "m").alias("class_id")), "labels")
    while True:
        named = labels.toDF("other", "near")
        near = both.join(named, "other").groupBy("node").agg(F.min("near").alias("near"))
        nearer = labels.join(near, "node").select("node", "class_id", F.least("class_id", "near").alias("near"))
        jump = labels.toDF("near", "jump")
        moved = saved(nearer.join(jump, "near").select("node", "class_id", F.least("near", "jump").alias("now")), "labels")
        labels = moved.select("node", F.col("now").alias("class_id"))
        if moved.where("now <> class_id").isEmpty():
            return labels


def near_duplicate_classes(
    docs: DataFrame, threshold: float = 0.8, bands: int = 16, band_registers: int = 4
) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among documents similar to it, for every row.

    Similarity is the weighted Jaccard index of five-word shingles with their
    counts, and classes join documents linked at ``threshold`` or above,
    directly or through others.  Equal texts (but for white space) are
    compared as one.  A text without words is similar to nothing and is its
    own class, a null ``doc_id`` has a null class, and rows that repeat an id
    are one document.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = rows.mapInArrow(_signer(bands, band_registers), "doc_id bigint, content binary, buckets array<bigint>")
    signed = saved(signed, "signatures")
    known = signed.where("doc_id is not null and content is not null")
    nodes = known.groupBy("content").agg(F.min("doc_id").alias("node"), F.any_value("buckets").alias("buckets"))
    nodes = saved(nodes, "distinct-texts")

    members = _bucket_members(nodes)
    pairs = saved(_candidates(members), "candidate-pairs")
    involved = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # The ids grow with the documents, so they are never broadcast, however few there are here.
    texts = saved(rows.join(involved.hint("merge"), "doc_id"), "candidate-texts")
    similar = _linked(pairs, texts, threshold)
    copies = known.join(nodes.select("content", "node"), "content").select("doc_id", "node").where("doc_id <> node")
    classes = connected(similar.union(copies))
    joined = _joined_classes(rows, members, classes, threshold)
    return (
        signed.select("doc_id")
        .join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
        .join(joined, "class_id", "left")
        .select("doc_id", F.coalesce("joined_id", "class_id").alias("class_id"))
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row left of each class, the one with the smallest ``doc_id``, all columns kept.

    Rows are told apart by a number of their own, so it doesn't matter if ids
    are null or repeated.  Texts without words, and null ones, all stay; an
    empty table gives no rows.
    """
    numbered = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    rows = saved(numbered, "numbered-documents")
    classes = near_duplicate_classes(rows.select(F.col("row").alias("doc_id"), "doc.text"), threshold).toDF("row", "class_id")
    members = rows.select("row", F.col("doc.doc_id").alias("id")).join(classes, "row")
    first = members.groupBy("class_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "row"))["row"].alias("row"))
    return rows.join(first, "row", "left_semi").select("doc.*")
