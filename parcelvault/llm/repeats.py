"""Finding every window of tokens that already occurred earlier in a corpus.

1. Each document is cut into pieces around content-chosen anchors (`winnow`);
   one row for each piece is shuffled on the anchor's hash.  A piece that
   equals an earlier one is a repeat in full.
2. Where different pieces share an anchor, parts of them may repeat.  Only
   their texts are looked up and compared, anchor by anchor, by the operator's
   own method (`compare`).
3. Anchors with very many different neighbourhoods are split into single
   windows, each a key of its own, so no task gets a group that grows with the corpus.

Copies that meet in one input batch are reduced to the earliest before the
shuffle, so a text copied by a third of all documents adds a row for each
batch and not for each copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from parcelvault.llm.tables import LAST, keyed, saved
from parcelvault.llm.winnow import Pieces, RunHashes, mixed, pieces

#: Bytes of text worked on at once, in arrays of 64-bit numbers that take many times as much.
SLICE = 1 << 19
#: Different pieces at one anchor that one task compares; beyond it they are split into windows.
GROUP = 512
BYTE_HASHES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


class Tokens(NamedTuple):
    """Tokens of several texts, one after another."""

    hashes: np.ndarray
    lengths: np.ndarray  # tokens in each text
    begins: np.ndarray  # first byte of each token, counted over all texts
    ends: np.ndarray


def byte_tokens(data: np.ndarray, sizes: np.ndarray) -> Tokens:
    at = np.arange(len(data))
    return Tokens(BYTE_HASHES[data], sizes, at, at + 1)


def word_tokens(data: np.ndarray, sizes: np.ndarray) -> Tokens:
    """Runs of bytes other than ASCII white space."""
    ends = np.cumsum(sizes)
    inner = np.r_[False, ~SPACE[data], False]
    edge = np.zeros(len(data) + 1, bool)
    edge[ends] = edge[0] = True
    begin = np.flatnonzero(inner[1:] & (~inner[:-1] | edge))
    end = np.flatnonzero(inner[:-1] & (~inner[1:] | edge))
    text = np.searchsorted(ends, begin, "right")
    return Tokens(RunHashes(BYTE_HASHES[data]).of(begin, end), np.bincount(text, minlength=len(sizes)), begin, end)


def text_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, bytes of each text), of a string column."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], np.diff(offsets[first : last + 1])
        first = last


def merged(owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching ranges of one owner as one; ends must not fall as starts rise."""
    order = np.lexsort((start, owner))
    owner, start, stop = owner[order], start[order], stop[order]
    new = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (start[1:] > stop[:-1])]) if len(owner) else np.zeros(0, int)
    return owner[new], start[new], stop[np.r_[new[1:], len(stop)] - 1] if len(new) else stop[:0]


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(values, pa.int32()))


PIECE = "key long, whole long, doc long, tie int, at int, starts array<int>, stops array<int>"


def _rows(key, whole, doc, tie, at, starts, stops, counts, known: bool) -> pa.RecordBatch:
    n = len(doc)
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.int64()), pa.nulls(n, pa.int64()) if known else pa.array(whole, pa.int64()), pa.array(doc, pa.int64()),
         pa.array(tie, pa.int32()), pa.array(at, pa.int32()), lists(starts, counts), lists(stops, counts)],
        ["key", "whole", "doc", "tie", "at", "starts", "stops"])


def earliest(doc: np.ndarray, tie: np.ndarray, found: Pieces, within: bool) -> Iterator[pa.RecordBatch]:
    """Of equal pieces, the earliest as a row to compare; the others as known repeats.

    within: a piece also repeats an earlier one of its own document.
    """
    if not len(found.part):
        return
    order = np.lexsort((tie, doc))  # repeated rows are one document
    change = doc[order][1:] != doc[order][:-1]
    if within:
        change |= tie[order][1:] != tie[order][:-1]
    ranks = np.empty(len(doc), np.int64)
    ranks[order] = np.cumsum(np.r_[0, change])
    rank = ranks[found.part]
    same = mixed(found.anchor.view(np.uint64)) ^ found.whole.view(np.uint64)
    order = np.lexsort((found.start, found.part, rank, same))
    same, rank = same[order], rank[order]
    found = Pieces(*(x[order] for x in found))
    new = np.r_[True, same[1:] != same[:-1]]
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    lead = rank == rank[first]
    if within:
        lead &= found.start == found.start[first]
    one = np.flatnonzero(lead & np.r_[True, (found.part[1:] != found.part[:-1]) | new[1:]])
    kept = np.flatnonzero(lead)
    counts = np.diff(np.r_[np.searchsorted(kept, one), len(kept)])
    part = found.part[one]
    yield _rows(found.anchor[one], found.whole[one], doc[part], tie[part], found.at[one] - found.start[one],
                found.start[kept], found.stop[kept], counts, False)
    again = np.flatnonzero(~lead)
    owner, start, stop = merged(found.part[again], found.start[again], found.stop[again])
    if len(owner):
        at = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
        part = owner[at]
        yield _rows(mixed(doc[part].view(np.uint64)).view(np.int64), part, doc[part], tie[part], np.zeros(len(at)), start, stop,
                    np.diff(np.r_[at, len(owner)]), True)


def repeated_spans(
    docs: DataFrame, tokens: Callable, window: int, gram: int, within: bool, compare: Callable, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc, tie, starts, stops): token ranges covered by windows that occurred earlier.

    Earlier means in a document with a smaller id or, with within, also at an
    earlier start in the same document.  Documents without an id come last;
    repeated rows count once.  A document may have several rows.  compare gets
    the pieces around one anchor in document order and returns, for each, its
    repeated ranges.
    """
    texts = keyed(docs, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tie = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            found = []
            for first, _, data, sizes in text_slices(batch.column(2)):
                t = tokens(data, sizes)
                p = pieces(t.hashes, t.lengths, window, gram)
                found.append(p._replace(part=p.part + first))
            if found:
                yield from earliest(doc, tie, Pieces(*(np.concatenate(x) for x in zip(*found, strict=True))), within)

    here = F.struct("doc", "tie", F.col("starts")[0]) if within else F.col("doc")
    anchor, equal = Window.partitionBy("key"), Window.partitionBy("key", "whole")
    judged = (
        texts.mapInArrow(cut, PIECE)
        .withColumn("repeat", F.col("whole").isNull() | (here > F.min(here).over(equal)))
        .withColumn("mixed", F.min("whole").over(anchor) != F.max("whole").over(anchor))
        .withColumn("hot", F.count(F.lit(1)).over(anchor) > GROUP)
        .where("repeat or mixed")
        .drop("whole", "mixed")
    )
    judged = saved(judged, "pieces")
    partly = judged.where("not repeat").groupBy("doc", "tie").agg(F.collect_set(F.struct("key", "at", "starts", "stops", "hot")).alias("found"))
    rows = "key long, doc long, tie int, at int, starts array<int>, piece binary"

    def place(row: tuple) -> tuple:
        return (row[1], row[2], row[4]) if within else row[1:2]

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, tie = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found, column = batch.column(3), batch.column(2)
            out, windows = [], {}
            for first, last, data, sizes in text_slices(column):
                t = tokens(data, sizes)
                begins = np.cumsum(t.lengths) - t.lengths
                raw = data.tobytes()
                runs = None
                for i in range(first, last):
                    base = int(begins[i - first])
                    for x in found[i].as_py():
                        start, stop = x["starts"][0], x["stops"][0]
                        if not x["hot"]:
                            piece = raw[t.begins[base + start] : t.ends[base + stop - 1]]
                            out.append((x["key"], doc[i], tie[i], x["at"], x["starts"], piece))
                            continue
                        runs = runs or RunHashes(t.hashes)
                        at = np.arange(start, stop - window + 1)
                        for k, h in enumerate(runs.of(at + base, at + base + window).view(np.int64).tolist()):
                            windows.setdefault(h, []).append((h, doc[i], tie[i], 0, [s + k for s in x["starts"]], None))
            for same in windows.values():
                least = min(map(place, same))
                out += [row if place(row) == least else (None, *row[1:]) for row in same]
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k) for x, k in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int32()), pa.binary()), strict=True)],
                    ["key", "doc", "tie", "at", "starts", "piece"])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups in whole_groups(batches):
            out = []
            for group in groups:
                for (_, doc, tie, _, starts, _), spans in zip(group, compare_group(group), strict=True):
                    if spans:
                        out.append((doc, tie, [s + a for s in starts for a, _ in spans], [s + b for s in starts for _, b in spans]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, k) for x, k in zip(zip(*out, strict=True), (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())), strict=True)],
                    ["doc", "tie", "starts", "stops"])

    def compare_group(group: list[tuple]) -> list[list[tuple[int, int]]]:
        if group[0][0] is None:
            return [[(0, window)]] * len(group)
        if group[0][5] is None:  # single equal windows
            least = min(map(place, group))
            return [[(0, window)] if place(row) > least else [] for row in group]
        return compare(group)

    cut_pieces = partly.join(texts, ["doc", "tie"]).select("doc", "tie", "text", "found").mapInArrow(cut_out, rows)
    spread = F.coalesce(F.col("key"), F.xxhash64("doc", "starts"))
    parts = (
        cut_pieces.withColumn("to", spread).repartition("to").sortWithinPartitions("key", "doc", "tie", "starts").drop("to")
        .mapInArrow(judge, "doc long, tie int, starts array<int>, stops array<int>")
    )
    return judged.where("repeat").select("doc", "tie", "starts", "stops").unionByName(parts)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[list[tuple]]]:
    """Rows sorted by their first column, as lists of the rows of one key; rows that repeat are left out."""
    group: list[tuple] = []
    for batch in batches:
        done = []
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if group and (row[0] is None or row[0] != group[0][0]):
                done.append(group)
                group = []
            if not group or row[:5] != group[-1][:5]:
                group.append(row)
        yield done
    if group:
        yield [group]


def with_spans(docs: DataFrame, spans: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with one more column, `_spans`: the starts and the stops of each document's ranges, or null."""
    ranges = spans.groupBy("doc", "tie").agg(F.flatten(F.collect_list("starts")).alias("starts"), F.flatten(F.collect_list("stops")).alias("stops"))
    ranges = ranges.select(F.col("doc").alias("_doc"), F.col("tie").alias("_tie"), F.struct("starts", "stops").alias("_spans"))
    doc = F.coalesce(docs[id_col].cast("long"), F.lit(LAST))
    tie = F.hash(F.coalesce(docs[text_col], F.lit("")))
    return docs.join(ranges, (doc == ranges["_doc"]) & (tie == ranges["_tie"]), "left").drop("_doc", "_tie")


def joined_ranges(starts: list[int], stops: list[int]) -> list[tuple[int, int]]:
    """The union of ranges in any order, as ranges that neither overlap nor touch."""
    out: list[list[int]] = []
    for a, b in sorted(zip(starts, stops, strict=True)):
        if out and a <= out[-1][1]:
            out[-1][1] = max(b, out[-1][1])
        else:
            out.append([a, b])
    return [(a, b) for a, b in out]
