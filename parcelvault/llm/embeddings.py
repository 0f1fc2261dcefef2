"""Near-duplicate vectors by an inverted multi-index.

Unit vectors are cut in halves, and each half has a codebook of its own; the
pairs of codes form a grid of cells.  A vector is stored in one cell and looks
for partners in the cells nearest to it.  A walk over both sorted lists of codes
visits cells in the order of their summed distances, until partners at the least
similarity are found with the wanted recall.  Partners are verified by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.llm.components import components
from parcelvault.llm.simhash import joined
from parcelvault.llm.tables import saved

SIMILARITY = 0.93
RECALL = 0.995
#: Vectors that the codebooks are fitted on, vectors aimed at in a cell, and the most codes of a half.
SAMPLE = 4096
CELL = 512
MOST_CODES = 64
#: About how many stored vectors of a cell one task compares with as many that look there.
BLOCK = 4096


def unit(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ codes.T + (codes * codes).sum(axis=1)


def codebook(x: np.ndarray, codes: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of k-means."""
    centres = x[rng.choice(len(x), min(codes, len(x)), replace=False)]
    for _ in range(8):
        near = distances(x, centres).argmin(axis=1)
        centres = np.array([x[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(len(centres))])
    return centres


class Index(NamedTuple):
    first: np.ndarray  # codes of the first half
    second: np.ndarray
    visits: int  # cells in which a vector looks

    def walk(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """Cells of the grid for each unit vector, one at a time, the nearest first.

        Both lists of codes are sorted by distance.  Of each code of the first
        half only the cell with the next code of the second can be next, and a
        code waits until the one before it has been visited.
        """
        half = x.shape[1] // 2
        a, b = distances(x[:, :half], self.first), distances(x[:, half:], self.second)
        rows, columns = a.argsort(axis=1, kind="stable"), b.argsort(axis=1, kind="stable")
        a, b = np.take_along_axis(a, rows, axis=1), np.take_along_axis(b, columns, axis=1)
        b = np.c_[b, np.full(len(b), np.inf)]  # no cell comes after a code's last
        each, front, ahead = np.arange(len(x)), a + b[:, :1], np.zeros(a.shape, np.int64)
        for step in range(len(self.first) * len(self.second)):
            row = front[:, : step + 1].argmin(axis=1)
            column = ahead[each, row]
            yield rows[each, row] * len(self.second) + columns[each, column]
            ahead[each, row] += 1
            front[each, row] = a[each, row] + b[each, column + 1]

    def cells(self, x: np.ndarray) -> np.ndarray:
        """For each unit vector, the cells in which it looks, the own one first."""
        return np.stack(list(islice(self.walk(x), self.visits)), axis=1)


def indexed(sample: np.ndarray, codes: int, similarity: float, recall: float) -> Index:
    """Codebooks of a sample of unit vectors, and the visits at which partners of the least similarity are found.

    For each sampled vector a partner is drawn in a random direction; a pair
    is found if either looks into the other's cell.
    """
    rng = np.random.default_rng(0)
    half = sample.shape[1] // 2
    index = Index(codebook(sample[:, :half], codes, rng), codebook(sample[:, half:], codes, rng), 1)
    aside = rng.normal(size=sample.shape)
    aside = unit(aside - (aside * sample).sum(axis=1, keepdims=True) * sample + 1e-300)
    other = similarity * sample + np.sqrt(1 - similarity**2) * aside
    here, there = index.walk(sample), index.walk(other)
    own, others = next(here), next(there)
    found, visits = own == others, 1
    while found.sum() < min(len(found), int(recall * len(found)) + 1):
        found |= (next(here) == others) | (next(there) == own)
        visits += 1
    return index._replace(visits=visits)


def close_vectors(found: pd.DataFrame, index: Index, similarity: float) -> pd.DataFrame:
    """Links between the stored and the looking vectors of a cell's block: (node, links, root)."""
    own = found[found["stored"]]
    lookers = np.flatnonzero(found["looking"])
    if own.empty or not len(lookers):
        return pd.DataFrame({"node": [], "links": [], "root": []}, dtype="int64")
    x, y = unit(np.stack(found["vector"].iloc[lookers])), unit(np.stack(own["vector"]))
    stored, cell = np.flatnonzero(found["stored"]), int(found["cell"].iloc[0])
    homes, copies = found["home"].to_numpy(), found["copies"].to_numpy()
    nodes, looks = found["node"].to_numpy(), index.cells(y)
    links, a_all, b_all = np.zeros(len(found), np.int64), [], []
    for k in range(0, len(x), BLOCK // 4):
        a, b = np.nonzero(x[k : k + BLOCK // 4] @ y.T >= similarity)
        a = lookers[a + k]
        own_home = homes[a] == cell
        # A pair of one cell counts once; one that meets in both cells counts in the smaller.
        once = np.where(own_home, nodes[a] < nodes[stored[b]], True)
        apart = np.flatnonzero(~own_home)
        met = (looks[b[apart]] == homes[a[apart]][:, None]).any(axis=1)
        once[apart] = ~met | (cell < homes[a[apart]])
        a, b = a[once], stored[b[once]]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        if len(a):
            label = joined(len(found), a, b)
            linked = np.flatnonzero(label != np.arange(len(label)))
            a_all.append(linked)
            b_all.append(label[linked])
    a, b = (np.concatenate(v) if v else np.zeros(0, np.int64) for v in (a_all, b_all))
    counted = np.flatnonzero(links)
    return pd.DataFrame({"node": np.r_[nodes[counted], nodes[a]], "links": np.r_[links[counted], np.zeros(len(a), np.int64)],
                         "root": np.r_[nodes[counted], nodes[b]]})


def near_vectors(vectors: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of vectors (vec_id, embedding, label).

    Vectors link if their labels are equal and not null and their cosine is at
    least the similarity.  A vector that is null, empty, zero or has null or
    non-finite components links with nothing, nor do vectors of different
    lengths.  component_id is the least vec_id reachable; kept tells whether
    it is the row's own.  A row without an id counts as others' link and gets
    the component of those.
    """
    values = F.transform("embedding", lambda v: v.cast("double"))
    fine = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(values, lambda v: v != 0)
    rows = vectors.select("vec_id", "label", values.alias("vector"), F.coalesce(fine & F.col("label").isNotNull(), F.lit(False)).alias("fine"))
    rows = rows.withColumn("node", F.when(F.col("fine"), F.xxhash64("label", "vector")))
    # Equal vectors are one node with a number of copies.
    nodes = saved(rows.where("fine").groupBy("node").agg(
        F.first("label").alias("label"), F.first("vector").alias("vector"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least")), "vectors")
    links = None
    for size, count in nodes.groupBy(F.size("vector")).agg(F.count(F.lit(1))).collect():  # lengths of vectors, nearly always one
        own = nodes.where(F.size("vector") == size)
        found = _linked(own, count, similarity, recall)
        links = found if links is None else links.unionByName(found)
    if links is None:
        links = nodes.select("node", F.lit(0).cast("long").alias("links"), F.col("node").alias("root"))
    links = saved(links, "vectors")
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    roots = components(links.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "linked").withColumnRenamed("root", "top")
    nodes = nodes.select("node", "copies", "least").join(counts, "node", "left").join(roots, F.col("node") == F.col("linked"), "left")
    nodes = saved(nodes.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "least", F.coalesce("top", "node").alias("top")), "vectors")
    tops = nodes.groupBy("top").agg(F.min("least").alias("component_id"))
    found = rows.select("vec_id", "node").join(nodes.join(tops, "top").select("node", "n_links", "component_id"), "node", "left")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def _linked(nodes: DataFrame, count: int, similarity: float, recall: float) -> DataFrame:
    sample = unit(np.array([r[0] for r in nodes.orderBy("node").limit(SAMPLE).select("vector").collect()]))
    codes = min(MOST_CODES, max(1, round((count / CELL / 8) ** 0.5)))
    index = indexed(sample, codes, similarity, recall)

    @F.pandas_udf("array<int>")
    def looks(found: pd.Series) -> pd.Series:
        return pd.Series(list(index.cells(unit(np.stack(found))).astype(np.int32)))

    placed = saved(nodes.select("node", "label", "copies", "vector", looks("vector").alias("looks")).withColumn("home", F.col("looks")[0]), "vectors")
    return in_blocks(placed).groupBy("label", "cell", "block", "view").applyInPandas(lambda f: close_vectors(f, index, similarity), "node long, links long, root long")


def in_blocks(placed: DataFrame) -> DataFrame:
    """Deal the vectors of each cell to pairs of a block of stored and a view of looking ones.

    Each stored vector meets each looking one in one pair.
    """
    placed = placed.withColumn("cell", F.explode("looks")).drop("looks")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = placed.groupBy("label", "cell").agg(blocks(F.count_if(F.col("home") == F.col("cell"))).alias("blocks"), blocks(F.count(F.lit(1))).alias("views"))
    placed = placed.join(sizes.where("blocks > 0"), ["label", "cell"])
    placed = placed.withColumn("own_block", F.when(F.col("home") == F.col("cell"), F.pmod("node", "blocks"))).withColumn("own_view", F.pmod("node", "views"))
    pairs = F.expr("""array_union(
        transform(sequence(0, blocks - 1), b -> struct(cast(b as long) as block, own_view as view)),
        if(own_block is null, array(), transform(sequence(0, views - 1), v -> struct(own_block as block, cast(v as long) as view))))""")
    placed = placed.withColumn("pair", F.explode(pairs)).select("*", "pair.*")
    return placed.withColumn("stored", F.coalesce(F.col("own_block") == F.col("block"), F.lit(False))).withColumn(
        "looking", F.col("own_view") == F.col("view")).drop("pair", "own_block", "own_view", "blocks", "views")


def vector_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.93 or more under one label."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
