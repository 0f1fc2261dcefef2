"""Repeated bytes and words against plain searches of every window."""

from __future__ import annotations

import hashlib
import random

import pytest

from parcelvault.llm import relative_parse, repeats, suffix_repeats


def covered(rows: list[tuple], tokens, window: int, within: bool) -> dict:
    """Of each (id, text): the positions that windows seen earlier cover."""
    order = lambda r: (r[0] is None, r[0] or 0)
    first: dict = {}
    for doc, text in sorted(set(rows), key=order):
        t = tokens(text)
        for p in range(len(t) - window + 1):
            first.setdefault(tuple(t[p : p + window]), (order((doc,)), p))
    out = {}
    for doc, text in set(rows):
        t, hit = tokens(text), set()
        for p in range(len(t) - window + 1):
            found = first[tuple(t[p : p + window])]
            if found < (order((doc,)), p) if within else found[0] < order((doc,)):
                hit.update(range(p, p + window))
        out[doc, text] = hit
    return out


def corpus(seed: int) -> list[tuple]:
    """Made-up texts with shared passages, copies, edited copies, loops and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdefgé", k=rng.randint(1, 7)))
    text = lambda n: rng.choice([" ", "\n"]).join(word() for _ in range(n))
    shared = [text(n) for n in (14, 40, 90, 300)]
    rows = []
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < 0.5 else text(rng.randint(0, 60)) for _ in range(rng.randint(1, 4))]
        words = " ".join(parts).split(" ")
        if rng.random() < 0.5:
            words[rng.randrange(len(words))] = word()
        rows.append(" ".join(words))
    rows += [rows[3], rows[3], rows[5], "", None, "a " * 400, "a " * 401, "x" * 99, "x" * 100, "x" * 350, "  \t\n", "  word"]
    rng.shuffle(rows)
    out = [(i if i % 9 else None if i == 9 else i, t) for i, t in enumerate(rows)]
    return out + out[7:9]  # repeated rows


@pytest.mark.parametrize("group", [512, 3])
@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_equal_plain_search(spark, seed, group, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP", group)  # 3: most anchors are split into single windows
    rows = corpus(seed)
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], "doc_id long, text string, tie int, key string").repartition(5)
    for module, find, tokens, window, within in (
        (suffix_repeats, "repeated_bytes", lambda t: (t or "").encode(), 100, True),
        (relative_parse, "repeated_words", lambda t: (t or "").encode().split(), 13, False),
    ):
        want = covered(rows, tokens, window, within)
        got = getattr(module, find)(docs).collect()
        assert len(got) == len(rows)
        for row in got:
            ranges = repeats.joined_ranges(row["_spans"]["starts"], row["_spans"]["stops"]) if row["_spans"] else []
            assert {p for a, b in ranges for p in range(a, b)} == want[row["doc_id"], row["text"]], (module.__name__, row["doc_id"])


def test_digests_and_cut_texts(spark, small):
    left = {r["doc_id"]: r for r in relative_parse.document_words_without_repeats(spark, small).collect()}
    docs = relative_parse.documents(spark, small)
    cut = {r["doc_id"]: r["text"] for r in relative_parse.without_repeated_words(docs).collect()}
    for doc, row in left.items():
        words = (cut.get(doc) or "").encode().split()
        assert len(words) == row["n_words"] - row["n_removed"]
        assert hashlib.sha256(b" ".join(words)).hexdigest() == row["kept_sha256"]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert suffix_repeats.repeated_bytes(docs).count() == relative_parse.repeated_words(docs).count() == 0


def test_long_texts_are_cut_into_parts(monkeypatch):
    import numpy as np

    from parcelvault.llm import winnow

    tokens = np.random.default_rng(0).integers(0, 1 << 60, 5000).astype(np.uint64)
    whole = winnow.pieces(tokens, np.array([5000]), 13, 6)
    monkeypatch.setattr(winnow, "PART", 700)
    parts = winnow.pieces(tokens, np.array([5000]), 13, 6)
    windows = lambda p: sorted((a, s) for a, start, stop in zip(p.at, p.start, p.stop) for s in range(start, stop - 12))
    assert windows(whole) == windows(parts)
    assert len(windows(whole)) == 5000 - 12
