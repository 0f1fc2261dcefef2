"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

Distinct fingerprints are dealt to shards by a tree of vantage points grown on
a bounded sample: near a vantage point or far from it.  By the triangle
bound, two fingerprints within the radius can part only in a narrow band
beyond the dividing distance, so those in the band go to both sides, and every
close pair meets in a shard.  A shard grows a tree of its own and compares
exactly in the leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from parcelvault.llm.components import components
from parcelvault.llm.tables import LAST, documents, saved

WORDS = 3
BITS = 2
#: Fingerprints aimed at in a shard, the most shards, and sampled fingerprints for each.
SHARD = 2048
MOST_SHARDS = 4096
SAMPLED = 16
LEAF = 512
#: A split must leave at most this share of a node's comparisons.  So each side has at most its
#: square root of the points, and a tree over a million points is under 100 nodes deep.
WORTH = 0.8
#: Comparisons made at once, and hashes counted at once.
COMPARED = 1 << 21
COUNTED = 1 << 16


def fingerprint(text: str | None, words: int = WORDS) -> int:
    """SimHash of a text's word shingles; 0 without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    if len(found) > words:
        shingles = map(b" ".join, zip(*(found[k:] for k in range(words)), strict=False))
    else:
        shingles = iter([b" ".join(found)])
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), COUNTED):
        ones += np.unpackbits(hashes[k : k + COUNTED].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


class Node:
    """A vantage point with the distance up to which fingerprints count as near, or a leaf with its number."""

    def __init__(self, points: np.ndarray, leaf: int, radius: int, rng: np.random.Generator):
        self.near: Node | None = None
        self.leaf = 0
        if len(points) <= leaf:
            return
        self.point = points[rng.integers(len(points))]
        counts = np.bincount(np.bitwise_count(points ^ self.point), minlength=65)
        near = np.cumsum(counts)
        reach = near[np.minimum(np.arange(65) + radius, 64)]  # near, or in the band that goes to both sides
        cost = reach.astype(float) ** 2 + (len(points) - near).astype(float) ** 2
        self.within = int(np.argmin(cost))
        if cost[self.within] > WORTH * len(points) ** 2:  # too close to each other to part
            return
        distances = np.bitwise_count(points ^ self.point)
        self.near = Node(points[distances <= self.within], leaf, radius, rng)
        self.far = Node(points[distances > self.within], leaf, radius, rng)

    def number(self, first: int = 0) -> int:
        """Number the leaves from first on; returns the next number."""
        if self.near is None:
            self.leaf = first
            return first + 1
        return self.far.number(self.near.number(first))

    def dealt(self, points: np.ndarray, at: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, places in points) such that every pair within the radius meets in a leaf."""
        if self.near is None or not len(at):
            if len(at):
                yield self.leaf, at
            return
        distances = np.bitwise_count(points[at] ^ self.point)
        yield from self.near.dealt(points, at[distances <= self.within + radius], radius)
        yield from self.far.dealt(points, at[distances > self.within], radius)


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least place linked to each of n places."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], least)
        np.minimum.at(label, label[b], least)
        label = label[label]
        if (label == before).all():
            return label


def leaf_pairs(own: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all places of own within the radius.

    Few points are compared with each other.  Of very many that lie too close
    to part, each is looked up with every choice of up to radius bits turned.
    """
    turned = [m for k in range(1, radius + 1) for m in combinations(range(64), k)]
    if len(own) <= 2 * len(turned):
        step = max(1, COMPARED // max(1, len(own)))
        for k in range(0, len(own), step):
            a, b = np.nonzero(np.bitwise_count(own[k : k + step, None] ^ own[None, k:]) <= radius)
            yield a[a < b] + k, b[a < b] + k
        return
    order = np.argsort(own)
    ranked = own[order]
    for bits in turned:
        other = ranked ^ np.uint64(sum(1 << b for b in bits))
        a = np.flatnonzero(ranked < other)
        place = np.minimum(np.searchsorted(ranked, other[a]), len(ranked) - 1)
        hit = ranked[place] == other[a]
        yield order[a[hit]], order[place[hit]]


def close_pairs(points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all places of points within the radius; at most one for each point of a leaf."""
    tree = Node(points, LEAF, radius, np.random.default_rng(len(points)))
    tree.number()
    for _, at in tree.dealt(points, np.arange(len(points)), radius):
        label = np.arange(len(at))
        for a, b in leaf_pairs(points[at], radius):
            a, b = label[a], label[b]
            if (a != b).any():
                label = joined(len(at), a, b)[label]
        linked = np.flatnonzero(label != np.arange(len(label)))
        yield at[linked], at[label[linked]]


def near_fingerprints(prints: DataFrame, radius: int = BITS) -> DataFrame:
    """(a, b): links that join all fingerprints (a column, print) which differ in at most radius bits.

    prints must be distinct.  Joined fingerprints needn't be close themselves:
    of many within the radius, a chain of links is returned and not all pairs.
    """
    count = prints.count()
    shards = min(MOST_SHARDS, 1 + count // SHARD)
    wanted = SAMPLED * shards
    sample = prints.orderBy(F.xxhash64("print")).limit(wanted) if shards > 1 else prints.limit(0)
    points = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    tree = Node(points, SAMPLED, radius, np.random.default_rng(0))
    tree.number()

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            own = frame["print"].to_numpy().view(np.uint64)
            for leaf, at in tree.dealt(own, np.arange(len(own)), radius):
                yield pd.DataFrame({"shard": leaf, "print": own[at].view(np.int64)})

    def link(frame: pd.DataFrame) -> pd.DataFrame:
        own = frame["print"].to_numpy().view(np.uint64)
        found = [(own[a].view(np.int64), own[b].view(np.int64)) for a, b in close_pairs(own, radius)]
        return pd.DataFrame({"a": np.concatenate([x[0] for x in found]), "b": np.concatenate([x[1] for x in found])} if found else {"a": [], "b": []}).astype("int64")

    return prints.mapInPandas(deal, "shard int, print long").groupBy("shard").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, tie, print, root, component) for every row: its fingerprint and the least id reachable over links.

    Texts without words, null ones too, have the fingerprint 0 and link like
    any other.  Rows without an id take part; a component in which no row has
    one gets null.  root names the component; tie is a hash of the text.
    """

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t) for t in texts], dtype="int64")

    tie = F.xxhash64(F.coalesce(text_col, F.lit("")))
    known = saved(docs.select(F.col(id_col).cast("long").alias("id"), tie.alias("tie"), prints(text_col).alias("print")), "prints")
    least = saved(known.groupBy("print").agg(F.min("id").alias("id")), "prints")
    roots = components(near_fingerprints(least.select("print")))
    least = least.join(roots, F.col("print") == F.col("node"), "left").select("print", "id", F.coalesce("root", "print").alias("root"))
    ids = least.groupBy("root").agg(F.min("id").alias("component"))
    return known.join(least.join(ids, "root").select("print", "root", "component"), "print")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of docs for each group of near copies: that with the least id, a row without one only if none has.

    Whole texts are shuffled once: repeated rows meet where the join brings them.
    """
    first = near_duplicates(docs).groupBy("root").agg(F.min(F.struct(F.coalesce("id", F.lit(LAST)).alias("id"), "tie")).alias("first"))
    first = first.select(F.col("first.id").alias("_copy_id"), F.col("first.tie").alias("_copy_tie"))
    rows = docs.withColumn("_copy_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)))
    rows = rows.withColumn("_copy_tie", F.xxhash64(F.coalesce("text", F.lit(""))))
    return rows.join(first, ["_copy_id", "_copy_tie"]).dropDuplicates(["_copy_id", "_copy_tie"]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, and the least id among its near copies, reached over links of at most two bits."""
    found = near_duplicates(documents(spark, sf_dir))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
