"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from rows import DOCUMENTS, odd_rows

from parcelvault.llm.periodic import periodic_runs, periodic_stretches

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i + q - start >= max(12, 2 * q):
                    found.setdefault((start, i + q), q)
                start = i + 1
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_plain_search():
    rng = random.Random(3)
    texts = [rng.choices(range(rng.choice([1, 2, 2, 3, 9])), k=rng.randint(0, 160)) for _ in range(600)]
    for _ in range(600):  # nested runs: repeat pieces of repeated pieces
        text = rng.choices(range(3), k=rng.randint(1, 7))
        for _ in range(4):
            cut = rng.randrange(len(text))
            text = (text[cut:] * rng.randint(1, 4) + text[: rng.randint(0, len(text))])[:220]
        texts.append(text)
    a, b = [0], [0, 1]
    for _ in range(8):
        a, b = b, b + a
    texts.append(b)  # a Fibonacci word has the most runs
    texts.append([(i.bit_count()) % 2 for i in range(512)])
    for text in texts:
        assert [tuple(r) for r in periodic_runs(np.array(text, np.int64))] == plain_runs(text), text


def test_odd_rows(spark):
    rows = [r for r in odd_rows() if len(r[1] or "") < 10000]
    rows += [(900 + p, "go " + " ".join(f"w{k % p}" for k in range(61)) + "\n\x0bend", *[None] * 6) for p in range(1, 40)]
    got = periodic_stretches(spark.createDataFrame(rows, DOCUMENTS).repartition(3)).collect()
    expected = []
    for r in rows:
        words = WORD.findall(r[1] or "")
        runs = plain_runs(words)
        s, n, q = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None,) * 3)
        dropped = {i for a, b, c in runs for i in range(a + c, a + b)}
        texts = "".join("%d,%d,%d\n" % x for x in runs), " ".join(w for i, w in enumerate(words) if i not in dropped)
        expected.append((r[0], len(runs), s, n, q, 1000 * n // q if q else None, *(hashlib.sha256(t.encode()).hexdigest() for t in texts)))
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_one_word_repeated_many_times(spark):
    row = periodic_stretches(spark.createDataFrame([(1, "word " * 200000)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (1, 0, 200000, 1)


def test_no_rows(spark):
    assert periodic_stretches(spark.createDataFrame([], DOCUMENTS)).collect() == []
