"""Periodic runs: stretches of a text that repeat a few words over and over.

Two places of a run that lie one period apart share a k-gram.  So the k-grams
of a document are indexed, pairs of places with one k-gram name a diagonal (the
distance between them, the lag), and each pair is extended along its diagonal
as far as the words agree.  A table of the furthest covered word of every lag
keeps later pairs of a run from being extended again.

The k-grams double in length from one range of lags to the next: a run of
period q holds at least q agreeing pairs, so k = q is sure to be found, and long
k-grams have few places.  k-grams are numbered, not hashed, so all is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelvault.llm.tables import short_batches

#: Words in the shortest run.
LEAST = 12
#: The first k-grams' words: what the shortest run has in common with itself, moved by one period, at least.
GRAM = LEAST // 2


class Run(NamedTuple):
    start: int
    length: int
    period: int


def pair_up(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number pairs of numbers, equal pairs alike."""
    return pd.factorize(left * (int(right.max(initial=0)) + 1) + right)[0]


def grams(words: np.ndarray) -> np.ndarray:
    """The number of the GRAM words that start at each place."""
    two = pair_up(words[:-1], words[1:])
    three = pair_up(two[:-1], words[2:])
    return pair_up(three[:-3], three[3:])


def seeds(gram: np.ndarray, k: int, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """(lag, place): pairs of places with one k-gram, first <= lag < last, that are sure to touch each run of such a period.

    Places of a k-gram at most k / 2 apart lie in a run of a shorter period: a
    chain.  Pairs inside a chain tell nothing new, and the leftmost pair of any
    other run has the head of a chain on one side.  So only heads are paired,
    which keeps the number of pairs near that of words, whatever repeats.
    """
    order = np.argsort(gram, kind="stable")
    of, place = gram[order], order
    same = np.r_[False, of[1:] == of[:-1]]
    gap = np.diff(place, prepend=0)
    head = ~(same & (gap <= k // 2))
    chain = np.cumsum(head)
    wide = np.int64(len(gram) + last + 1)
    keys = of * wide + place
    heads = np.flatnonzero(head)
    lags, places = [], []
    if first <= k // 2:  # the chains themselves: their first two places
        second = np.flatnonzero(~head & np.r_[False, head[:-1]])
        lags.append(gap[second])
        places.append(place[second - 1])
    for low, high in ((first, last - 1), (1 - last, -first)):
        start = np.searchsorted(keys, np.maximum(keys[heads] + low, of[heads] * wide))
        count = np.maximum(np.searchsorted(keys, np.minimum(keys[heads] + high, of[heads] * wide + wide - 1), "right") - start, 0)
        mine = np.repeat(heads, count)
        other = np.arange(len(mine)) + np.repeat(start - np.cumsum(count) + count, count)
        keep = (chain[mine] != chain[other]) & (of[mine] == of[other])
        mine, other = place[mine[keep]], place[other[keep]]
        lags.append(np.abs(other - mine))
        places.append(np.minimum(mine, other))
    return np.concatenate(lags), np.concatenate(places)


def agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements agree before the first that differs."""
    done, step, most = 0, 16, min(len(a), len(b))
    while done < most:
        end = min(done + step, most)
        differ = a[done:end] != b[done:end]
        k = int(differ.argmax())
        if differ[k]:
            return done + k
        done, step = end, 2 * step
    return most


def periodic_runs(words: np.ndarray) -> list[Run]:
    """All runs of LEAST words or more and twice their smallest period or more, by start and period.

    words: the numbers of a text's words.
    """
    n, found = len(words), {}
    if n < LEAST:
        return []
    k, first, gram, covered = GRAM, 1, grams(words), {}
    while True:
        lag, place = seeds(gram, k, first, 2 * k)
        order = np.lexsort((place, lag))
        lag, place = lag[order], place[order]
        # Neighbouring pairs of one lag lie on the same stretch.
        new = np.r_[True, (lag[1:] != lag[:-1]) | (place[1:] > place[:-1] + 1)][: len(lag)]
        for q, at in zip(lag[new].tolist(), place[new].tolist()):
            if at < covered.get(q, 0):
                continue
            start = at - agreeing(words[:at][::-1], words[: at + q][::-1])
            end = at + q + agreeing(words[at:], words[at + q :])
            covered[q] = end - q
            if end - start >= max(LEAST, 2 * q):
                found[start, end] = min(q, found.get((start, end), q))
        if 4 * k > n or len(gram) <= k or gram.max() + 1 == len(gram):  # no room or no k-gram twice
            break
        gram = pair_up(gram[:-k], gram[k:])
        k, first = 2 * k, 2 * k
    return sorted((Run(s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r.start, r.period))


def repeated_in_text(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of several texts, one after another in words, have a k-gram twice; all others have no run."""
    if len(words) < LEAST:
        return np.zeros(len(ends), bool)
    gram = grams(words)
    text = np.searchsorted(ends, np.arange(len(gram)), "right")
    twice = pd.Series(pair_up(gram, text)).duplicated().to_numpy()
    return np.bincount(text[twice], minlength=len(ends)) > 0


COLUMNS = ["n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]


def described(words: list[bytes], runs: list[Run]) -> tuple:
    """The values of COLUMNS: the longest run, a digest of all, and one of the words without repeats."""
    top = min(runs, key=lambda r: (-r.length, r.start, r.period), default=None)
    if runs:
        kept = np.ones(len(words), bool)
        for r in runs:
            kept[r.start + r.period : r.start + r.length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    listed = "".join(f"{r.start},{r.length},{r.period}\n" for r in runs)
    best = (top.start, top.length, top.period, 1000 * top.length // top.period) if top else (None,) * 4
    return len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(), hashlib.sha256(b" ".join(words)).hexdigest()


def runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # bytes.split() parts words at space, tab, line feed, vertical tab, form feed and carriage return only.
        texts = [(t or "").encode().split() for t in batch["text"].to_pylist()]
        ends = np.cumsum([len(t) for t in texts])
        words = pd.factorize(np.array([w for t in texts for w in t], object))[0]
        rows = []
        for t, end, check in zip(texts, ends.tolist(), repeated_in_text(words, ends).tolist(), strict=True):
            rows.append(described(t, periodic_runs(words[end - len(t) : end]) if check else []))
        columns = [pa.array(c, pa.string() if name.endswith("sha256") else pa.int64()) for name, c in zip(COLUMNS, zip(*rows), strict=True)] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", *COLUMNS])


def periodic_stretches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256) for every row of docs.

    A run is a stretch of LEAST words or more, and of two periods or more, that
    can't be extended; words and starts count from 0.  start, length, period
    and exponent_milli (thousandths of length over period) tell of the longest
    run, the first of several, and are null without one.  runs_sha256 digests
    the list of all runs, a `start,length,period` line each.  collapsed_sha256
    digests the words, joined by a space, that remain when each run keeps its
    first period only.

    Each row is judged by itself, so repeated rows and rows without an id get
    a row each.  Null and empty texts have no words and no runs.  No rows give
    no rows.  Columns besides doc_id and text are ignored.
    """
    short_batches(docs.sparkSession)
    kinds = {c: "string" if c.endswith("sha256") else "long" for c in COLUMNS}
    schema = docs.select("doc_id", *(F.lit(None).cast(kind).alias(c) for c, kind in kinds.items())).schema
    return docs.select("doc_id", "text").mapInArrow(runs_of_texts, schema)
