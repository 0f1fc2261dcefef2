"""The trie of conversation prefixes: what conversations share when they start alike.

A node is a distinct sequence of first turns.  Equal conversations are counted
once, and the different ones are put in trie order and cut into shards of
bounded size.  Each shard writes its part of the trie as balanced parentheses,
one pair a node: where a pair closes tells a subtree's end, the number of
innermost pairs before a place counts leaves, and running sums over the nodes
give any subtree's totals as a difference.

The path to the last conversation of a shard may go on in the next one.  The
nodes on such shared paths are merged by adding up what each shard found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelvault.llm.mixing import word_count
from parcelvault.llm.tables import saved

#: Bytes a turn takes in a path: a digest of role and text, and its number of words.
STEP = 20
#: Turns in a shard, about.
SHARD = 1 << 19
#: Ids written into one block of an id list: all whose quotient by this number is equal.
BLOCK = 1 << 16
NO_ENDS = hashlib.sha256().hexdigest()
STEPS = np.dtype([("digest", "V16"), ("words", ">u4")])


class Parentheses:
    """A balanced sequence, and the least and greatest excess of its blocks of 1, 2, 4, ... places.

    The excess of a place is the number of pairs still open after it.
    """

    def __init__(self, opens: np.ndarray):
        self.opens = opens
        low = high = np.cumsum(np.where(opens, 1, -1))
        self.blocks = [(low, high)]
        while len(low) > 1:
            if len(low) % 2:
                low, high = np.r_[low, low[-1]], np.r_[high, high[-1]]
            low, high = np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])
            self.blocks.append((low, high))

    def close(self, places: np.ndarray) -> np.ndarray:
        """Where the pairs that open at the given places close.

        That is the next place whose excess is one less.  Excess changes by
        one at a time, so a block has that place if its range holds the value.
        All places are looked up together: up to the first block that has it, then down into it.
        """
        wanted = self.blocks[0][0][places] - 1
        at, level = places + 1, np.zeros(len(places), np.int64)
        found = np.zeros(len(places), bool)
        for k, (low, high) in enumerate(self.blocks):
            mine = np.flatnonzero(~found)
            if not len(mine):
                break
            # An odd block is looked at before going up; an even one is the first half of its parent.
            block = at[mine] >> k
            inside = block < len(low)
            holds = inside & (low[np.minimum(block, len(low) - 1)] <= wanted[mine]) & (wanted[mine] <= high[np.minimum(block, len(low) - 1)])
            found[mine[holds]], level[mine[holds]] = True, k
            after = ~holds & (block % 2 == 1)
            at[mine[after]] = (block[after] + 1) << k
            back = ~holds & (block % 2 == 0)
            at[mine[back]] = (block[back] + 1) << k
        block = at >> level
        for k in range(int(level.max(initial=0)), 0, -1):
            mine = np.flatnonzero(level == k)
            low, high = self.blocks[k - 1]
            left = 2 * block[mine]
            holds = (low[left] <= wanted[mine]) & (wanted[mine] <= high[left])
            block[mine] = np.where(holds, left, left + 1)
            level[mine] = k - 1
        return block


def least_between(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """The least value of each range; no range is empty."""
    out = np.zeros(len(start), values.dtype)
    size = np.frexp((stop - start).astype(float))[1] - 1
    for k in range(int(size.max(initial=0)) + 1):
        mine = np.flatnonzero(size == k)
        out[mine] = np.minimum(values[start[mine]], values[stop[mine] - (1 << k)])
        if len(values) > 1 << k:
            values = np.minimum(values[: -(1 << k)], values[1 << k :])
    return out


def shared(a: bytes | None, b: bytes | None) -> int:
    """Turns that two paths have in common at their start; -1 if one is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // STEP
    differ = np.frombuffer(a, STEPS, n)["digest"] != np.frombuffer(b, STEPS, n)["digest"]
    return int(differ.argmax()) if differ.any() else n


def prefix_digests(path: bytes, n: int) -> list[bytes]:
    """Digests of a path's first 0, 1, ..., n turns."""
    digest = hashlib.md5()
    out = [digest.digest()]
    for k in range(n):
        digest.update(path[k * STEP : (k + 1) * STEP])
        out.append(digest.digest())
    return out


NODES = ("shard long, node long, parent long, key binary, joint boolean, conv_id long, depth long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long")


def subtrees(paths: pa.Table, edges: pa.Table) -> pa.Table:
    """The nodes of one shard, with what the shard knows of each.

    paths: (shard, key, path, n, first), each path once: how many
    conversations it has, their least id, and the digest of the path.  edges:
    (before, after), the paths next to the shard.  Nodes that another shard has
    too are joint; their keys are digests of their paths, as those of nodes at
    which conversations end.  Of joint nodes, the first shard alone counts the
    node itself.
    """
    paths = paths.take(pc.sort_indices(paths["path"]))
    path = paths["path"].to_pylist()
    before, after = edges["before"][0].as_py(), edges["after"][0].as_py()
    length = np.array([len(p) // STEP for p in path])
    steps = np.frombuffer(b"".join(path), STEPS)
    begin = np.cumsum(length) - length
    # Turns that each path has in common with the one before it.
    common = np.zeros(len(path), np.int64)
    width = np.minimum(length[:-1], length[1:])
    row = np.repeat(np.arange(len(width)), width)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(width) - width, width)
    differ = steps["digest"][begin[row] + turn] != steps["digest"][begin[row + 1] + turn]
    common[1:] = width
    np.minimum.at(common, row[differ] + 1, turn[differ])

    # Close what the next path doesn't share, then open its new turns.  The root comes first.
    new = length - common
    closing = np.r_[0, length[:-1]] - common
    closing[0] = 0
    kinds = np.tile([False, True], len(path))
    counts = np.column_stack([closing, new]).ravel()
    opens = np.r_[True, np.repeat(kinds, counts), np.zeros(length[-1] + 1, bool)]
    brackets = Parentheses(opens)
    places = np.flatnonzero(opens)
    end = brackets.close(places)
    nodes_before = np.r_[0, np.cumsum(opens)]
    node = np.arange(len(places))
    stop = nodes_before[end]  # a subtree is the nodes [node, stop)
    leaves = np.r_[0, np.cumsum(opens[:-1] & ~opens[1:])]
    n_leaves = leaves[np.minimum(end, len(leaves) - 1)] - leaves[places]

    owner = np.repeat(np.arange(len(path)), new)  # the path that brought each node but the root
    depth = np.r_[0, np.arange(len(owner)) - np.repeat(np.cumsum(new) - new, new) + common[owner] + 1]
    words = np.r_[0, steps["words"][begin[owner] + depth[1:] - 1]].astype(np.int64)
    last = np.cumsum(new)  # the node at which each path ends; an empty path ends at the root
    ends, least = np.zeros(len(node), np.int64), np.full(len(node), np.iinfo(np.int64).max)
    ends[last], least[last] = paths["n"].to_numpy(), paths["first"].to_numpy()
    members = np.r_[0, np.cumsum(ends)]
    n_convs = members[stop] - members[node]

    by_depth = np.lexsort((node, depth))
    ranks = depth[by_depth] * len(node) + by_depth
    parent = by_depth[np.maximum(np.searchsorted(ranks, (depth - 1) * len(node) + node) - 1, 0)]
    parent[0] = -1

    seen, goes_on = shared(before, path[0]), shared(path[-1], after)
    known = np.zeros(len(node), bool)  # nodes that an earlier shard has
    known[: seen + 1] = True
    savings = np.r_[0, np.cumsum(n_convs * words - np.where(known, 0, words))]
    children = np.bincount(parent[1:][~known[1:]], minlength=len(node))
    spine = [node[: seen + 1]]  # the first path's nodes come first
    key: list = [None] * len(node)
    for k, digest in enumerate(prefix_digests(path[0], seen) if seen >= 0 else []):
        key[k] = digest
    if goes_on >= 0:
        # From the last path's end up to the root.
        way = [int(last[-1])]
        while way[-1] > 0:
            way.append(int(parent[way[-1]]))
        way = np.array(way[::-1])
        if goes_on == length[-1]:  # not a leaf: the next shard has its children
            n_leaves[way] -= 1
        for k, digest in enumerate(prefix_digests(path[-1], goes_on)):
            key[way[k]] = digest
        spine.append(way[: goes_on + 1])
    joint = np.zeros(len(node), bool)
    joint[np.concatenate(spine)] = True
    for place, digest in zip(last.tolist(), paths["key"].to_pylist(), strict=True):
        key[place] = digest
    shard = paths["shard"][0].as_py()
    # Other nodes need a key that is theirs alone, so that a join spreads them.
    key = [k or b"%d.%d" % (shard, i) for i, k in enumerate(key)]
    columns = [np.full(len(node), shard), node, parent, key, joint, least_between(least, node, stop), depth, n_convs, children, n_leaves, savings[stop] - savings[node]]
    return pa.table(columns, names=[c.split()[0] for c in NODES.split(", ")])


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, ends_sha256) from blocks of id lists, sorted by key and block."""
    key, digest = None, None
    for batch in batches:
        keys, done = [], []
        for k, ids in zip(batch["key"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if k == key:
                digest.update(b",")
            else:
                if key is not None:
                    keys.append(key)
                    done.append(digest.hexdigest())
                key, digest = k, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(done, pa.string())], ["key", "ends_sha256"])
    if key is not None:
        yield pa.record_batch([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])


def conversation_paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """(conv_id, path, key): the digests of each conversation's turns in order, and a digest of them all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = [F.hex(F.xxhash64(F.lit(salt), role, text)) for salt in (1, 2)]
    step = F.unhex(F.concat(*(F.lpad(h, 16, "0") for h in hashed), F.lpad(F.hex(word_count(text)), 8, "0")))
    steps = turns.select("conv_id", "turn", step.alias("step"))
    if ids is not None:
        steps = steps.unionByName(ids.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit(None).cast("binary").alias("step")))
    path = F.coalesce(F.expr("listagg(step, X'') WITHIN GROUP (ORDER BY turn NULLS FIRST, step)"), F.lit(b""))
    paths = steps.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(path.alias("path"))
    return paths.withColumn("key", F.unhex(F.md5("path")))


def in_shards(paths: DataFrame) -> DataFrame:
    """(shard, key, path, n, first): each path once, in shards that follow each other in trie order."""
    each = saved(paths.groupBy("key").agg(F.first("path").alias("path"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("first")), "paths")
    turns = each.agg(F.sum(F.octet_length("path") / STEP + 1)).first()[0] or 0
    ranges = each.repartitionByRange(int(turns // SHARD) + 1, "path")
    return saved(ranges.select(F.spark_partition_id().cast("long").alias("shard"), "*"), "shards")


def merged(nodes: DataFrame) -> DataFrame:
    """Add up what shards know of joint nodes, and tell each node its parent's conversation."""
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    joint = nodes.where("joint")
    whole = joint.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), *(F.sum(c).alias(c) for c in sums))
    whole = saved(whole, "joint-nodes")
    # A shard's own nodes look their parents up in the shard, so that a parent of very many nodes stays spread.
    parents = nodes.where("not joint").select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")).unionByName(
        joint.select("shard", "key", F.col("node").alias("parent")).join(whole.select("key", F.col("conv_id").alias("parent_conv_id")), "key").drop("key"))
    found = nodes.select("shard", "parent", "key", "joint").join(parents, ["shard", "parent"], "left")
    own = nodes.where("not joint").select("key", "conv_id", "depth", *sums).unionByName(whole)
    return own.join(found.groupBy("key").agg(F.min("parent_conv_id").alias("parent_conv_id")), "key")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """(conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256) for every node.

    turns: (conv_id, turn, role, text), more columns are ignored.  ids: ids of
    conversations, some of which may have no turn.  A node is a distinct
    sequence of first turns; the root has none.  conv_id is the least of the
    n_convs conversations that start so.  saved_tokens are the words that need
    no second reading where the turns of a subtree are kept once.  ends_sha256
    digests the ids, joined by commas, of the conversations that end there.

    A null role or text is empty.  A null turn comes first.  Turns of one
    number, repeated rows among them, all count; they stand in an order that
    depends on their contents only.  Rows without a conv_id belong to no
    conversation.  Without conversations there is no node.  A conversation's
    turns take STEP bytes each in one row; its texts are never put together.
    """
    paths = saved(conversation_paths(turns, ids), "conversations")
    # Ids are listed in blocks, so that a node at which very many conversations end is one task's work only for its digest.
    blocks = paths.groupBy("key", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInArrow(digests, "key binary, ends_sha256 string")
    shards = in_shards(paths)
    edge = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    in_order = Window.orderBy("shard")  # one row a shard
    edges = edge.select("shard", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))
    nodes = shards.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(subtrees, NODES)
    nodes = merged(saved(nodes, "nodes")).join(ends, "key", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
