"""Removal of repeated byte strings by enhanced suffix arrays.

The suffixes that start at one anchor are sorted, the lengths of their common
prefixes noted, and a stack scan of these lengths visits every interval of the
common-prefix tree: all occurrences that agree for so many bytes to the right.
A second scan, over what stands left of them, tells where the left extensions
differ.  Together they give each maximal repeat with all its occurrences, and
every occurrence but the earliest goes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.llm.repeats import byte_tokens, joined_ranges, repeated_spans, with_spans
from parcelvault.llm.tables import documents

LENGTH = 100
ANCHOR = 48


def common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def intervals(strings: list[bytes]) -> Iterator[tuple[int, list[int]]]:
    """(common length, members) of every interval of the common-prefix tree, inner ones first."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    stack: list[tuple[int, int]] = []
    for i in range(1, len(order) + 1):
        length = common(strings[order[i - 1]], strings[order[i]]) if i < len(order) else -1
        first = i - 1
        while stack and stack[-1][0] > length:
            depth, first = stack.pop()
            yield depth, order[first:i]
        if length >= 0 and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def maximal_repeats(pieces: list[tuple[bytes, int]], length: int) -> Iterator[tuple[int, int, list[int]]]:
    """(bytes before the anchor, bytes from it on, members) of each repeat of at least `length` bytes.

    pieces: text and the anchor's place in it.
    """
    rights = [text[at:] for text, at in pieces]
    lefts = [text[:at][::-1] for text, at in pieces]
    for right, members in intervals(rights):
        if right + max(len(lefts[m]) for m in members) < length:
            continue
        for left, same in intervals([lefts[m] for m in members]):
            if left + right >= length:
                yield left, right, [members[k] for k in same]


def compare(group: list[tuple]) -> list[list[tuple[int, int]]]:
    out: list[list[tuple[int, int]]] = [[] for _ in group]
    for left, right, members in maximal_repeats([(row[5], row[3]) for row in group], LENGTH):
        first = min(members)
        for m in members:
            if m != first:
                at = group[m][3]
                out[m].append((at - left, at + right))
    return out


def repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with `_spans`: byte ranges (UTF-8) covered by a 100-byte string that also starts earlier.

    Earlier is a smaller id, or an earlier start in the same document.  A null
    text is empty; documents without an id come after all others; repeated
    rows count as one document and get the same ranges; other columns stay.
    """
    return with_spans(docs, repeated_spans(docs, byte_tokens, LENGTH, ANCHOR, True, compare, id_col, text_col), id_col, text_col)


def document_bytes_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: its bytes, the repeated ones, their runs, and a digest of what is left."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    def digest(texts: pd.Series, spans: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, starts, stops in zip(texts, spans["starts"], spans["stops"], strict=True):
            raw = (text or "").encode()
            ranges = joined_ranges(starts, stops) if starts is not None else []
            at, kept = 0, hashlib.sha256()
            for a, b in ranges:
                kept.update(raw[at:a])
                at = b
            kept.update(raw[at:])
            rows.append((len(raw), sum(b - a for a, b in ranges), len(ranges), kept.hexdigest()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    found = repeated_bytes(documents(spark, sf_dir).select("doc_id", "text"))
    return found.select("doc_id", digest("text", "_spans").alias("r")).select("doc_id", "r.*")
