"""The corpus operators against brute-force versions, exact round trips and held-out labels."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import DOCUMENTS, odd_rows
from xxhash import xxh64_intdigest

from parcelvault.llm import bpe, embeddings, licences, mixing, quality_model, sharding, simhash, text_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    return odd_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS).repartition(5).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


def roots(n: int, links) -> list[int]:
    root = list(range(n))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def plain_fingerprint(text: str | None) -> int:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark, docs, rows, none):
    prints = [plain_fingerprint(r[1]) for r in rows]
    top = roots(len(rows), ((i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2))
    least = {}
    for r, t in zip(rows, top):
        least[t] = min([x for x in (least.get(t), r[0]) if x is not None], default=None)
    want = Counter((r[0], p, least[t]) for r, p, t in zip(rows, prints, top))
    got = simhash.near_duplicates(docs).collect()
    assert Counter((r["id"], r["print"] & (1 << 64) - 1, r["component"]) for r in got) == want
    assert simhash.near_duplicates(none).count() == 0
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == sorted({v for v in least.values() if v is not None})


def test_vantage_point_trees_lose_no_close_pair(spark):
    """Random fingerprints with planted neighbours, a dense ball and a chain."""
    rng = np.random.default_rng(5)
    points = rng.integers(0, 1 << 63, 6000, dtype=np.uint64)
    flip = lambda p, n: p ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, n, replace=False)))
    near = [flip(points[i], rng.integers(1, 3)) for i in range(800)]
    ball = [flip(points[900], rng.integers(1, 4)) for _ in range(1500)]
    chain = [points[1000]]
    for _ in range(60):
        chain.append(flip(chain[-1], 2))
    points = np.unique(np.r_[points, near, ball, chain].astype(np.uint64))
    a, b = np.nonzero(np.triu(np.bitwise_count(points[:, None] ^ points[None, :]) <= 2, 1))
    want = simhash.joined(len(points), a, b)
    links = simhash.near_fingerprints(spark.createDataFrame([(int(p),) for p in points.view(np.int64)], "print long"))
    place = {int(p): k for k, p in enumerate(points.view(np.int64))}
    found = [(place[r["a"]], place[r["b"]]) for r in links.collect()]
    assert (simhash.joined(len(points), np.array([x for x, _ in found]), np.array([y for _, y in found])) == want).all()
    assert len(found) < 5 * len(points)


def test_codec_equals_library(spark, docs, rows, small, none):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    texts = [r[1] or "" for r in rows] + [r["text"] for r in bpe.documents(spark, small).collect()]
    texts += ["aaaaaaaaaaa aaaa", "Σίσυφος ΟΔΟΣ é ẛ̣", "a<|startoftext|>b <|endoftext|><|endoftext|>", "İstanbul’s 12345 \x85x", "　全角　文字", "<|end|>"]
    codec = bpe.Codec(bpe.tokenizer_file())
    for text, (ids, decoded) in zip(texts, codec.encoded(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:80]
        assert decoded == library.decode(want, skip_special_tokens=False)
    assert bpe.tokenized(docs).count() == len(rows)
    assert bpe.tokenized(none).count() == 0


def test_quality_of_held_out_documents(spark, docs, rows, small, none):
    """Accuracy on labelled documents that the model never saw."""
    folder = os.path.join(os.path.dirname(small), "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null").select("doc_id", "quality")
    found = quality_model.document_quality(spark, folder).where("held_out").join(labels, "doc_id").collect()
    for label in (0, 1):
        own = [r["predicted"] == label for r in found if r["quality"] == label]
        assert len(own) > 100 and sum(own) / len(own) > 0.95, label
    one = spark.createDataFrame([(1, 1), (2, 1), (3, None)], "doc_id long, quality int")
    assert quality_model.good_documents(docs, one).count() == len(rows)  # nothing to learn: all stay
    assert quality_model.good_documents(none, one).count() == 0


def test_mix_meets_its_targets(spark, docs, rows, none):
    got = mixing.mixed_documents(docs).collect()
    again = mixing.mixed_documents(docs.repartition(3)).collect()
    assert Counter((r["doc_id"], r["taken"]) for r in got) == Counter((r["doc_id"], r["taken"]) for r in again)
    sizes = Counter({r[3]: 0 for r in rows})
    for r in rows:
        sizes[r[3]] += len(WORD.findall(r[1] or ""))
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: k % 3 + 1 for k, s in enumerate(sources)}
    target, full, left = {}, set(), float(sum(sizes.values()))
    while True:  # share, cap, share the excess again
        free = [s for s in sources if s not in full]
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        target |= share | {s: 3.0 * sizes[s] for s in over}
        left -= sum(3 * sizes[s] for s in over)
        full |= over
        if not over:
            break
    taken = Counter()
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and abs(r["target"] - target[r["source"]]) < 1e-6
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 0.5 for s in sources)
    words = Counter()
    for r in mixing.mixed_texts(docs).collect():
        words[r["source"]] += len(WORD.findall(r["text"] or ""))
    assert +words == +taken  # repeated rows and rows without an id or source too
    assert mixing.mixed_documents(none).count() == mixing.mixed_texts(none).count() == 0


def test_shards_keep_to_their_limit(spark, docs, rows, none):
    same = spark.createDataFrame([(7, "x" * 50)] * 500, "doc_id long, text string")  # no content bit parts these
    for table, n, limit in ((docs, len(rows), 3000), (same, 500, 1000), (docs, len(rows), 1 << 30)):
        got = sharding.sharded(table, limit).collect()
        assert len(got) == n
        size, count = Counter(), Counter(r["shard"] for r in got)
        for r in got:
            size[r["shard"]] += r["bytes"]
        assert all(size[r["shard"]] == r["shard_bytes"] and len(r["shard"]) == r["depth"] for r in got)
        assert all(size[s] <= limit or count[s] == 1 for s in size)
        for s in size:  # no shard is split that would fit with its sibling
            assert not any(o != s and o.startswith(s) for o in size)
            assert not s or sum(v for o, v in size.items() if o.startswith(s[:-1])) > limit
    assert sharding.sharded(none).count() == 0
    clashing = spark.createDataFrame([(1, "a b", "mine", "x", "y")], "doc_id long, text string, Bytes string, shard string, folder string")
    assert sharding.sharded(clashing).first().asDict() == {
        "doc_id": 1, "text": "a b", "doc_Bytes": "mine", "doc_shard": "x", "doc_folder": "y", "bytes": 3, "shard": "", "depth": 0, "shard_bytes": 3}


def test_shards_hold_whole_rows(spark, docs, rows):
    """Every column of every row stands in the folder of its shard, rows without an id too."""
    got = sharding.sharded(docs, 3000).select("*", F.input_file_name().alias("file")).collect()
    assert Counter(tuple(r)[: len(docs.columns)] for r in got) == Counter(tuple(r) for r in docs.collect())
    assert len({r["shard"] for r in got}) > 1
    assert all(f"/folder=shard-{r['shard']}/" in r["file"] for r in got)


@pytest.mark.parametrize("codes", [(1, 1), (3, 7), (8, 8)])
def test_walk_visits_all_cells_nearest_first(codes):
    rng = np.random.default_rng(5)
    first, second, x = rng.normal(size=(codes[0], 4)), rng.normal(size=(codes[1], 4)), embeddings.unit(rng.normal(size=(50, 8)))
    found = np.stack(list(embeddings.Index(first, second, 1).walk(x)), axis=1)
    both = (embeddings.distances(x[:, :4], first)[:, :, None] + embeddings.distances(x[:, 4:], second)[:, None, :]).reshape(50, -1)
    assert (np.sort(found, axis=1) == np.arange(codes[0] * codes[1])).all()
    assert np.array_equal(np.take_along_axis(both, found, axis=1), np.sort(both, axis=1))



@pytest.mark.parametrize("cell", [512, 4])
def test_vector_links_equal_brute_force(spark, cell, monkeypatch):
    monkeypatch.setattr(embeddings, "CELL", cell)
    monkeypatch.setattr(embeddings, "BLOCK", 64)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 16))
    x[300:600] = x[:300] + rng.normal(size=(300, 16)) * rng.choice([0.02, 0.2, 0.35], (300, 1))
    x[600:700] = x[0] + rng.normal(size=(100, 16)) * 0.1
    x[700:760] = x[1]
    labels = [int(v) for v in rng.integers(0, 2, 900)]
    table = [(i, v.tolist(), l) for i, (v, l) in enumerate(zip(x, labels))]
    table += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, table[1][1], None), (905, [], 1), (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1)]
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = (u @ u.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    got = {r["vec_id"]: r for r in embeddings.near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(table)
    links = np.array([got[i]["n_links"] for i in range(900)])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.99 * near.sum()
    top = roots(900, zip(*np.nonzero(np.triu(near))))
    assert np.mean([got[i]["component_id"] == t for i, t in enumerate(top)]) > 0.98
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(900, 906))
    assert got[907]["component_id"] == 906 and got[906]["n_links"] == 1
    assert embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_full_cells_are_dealt_in_blocks(spark, monkeypatch):
    """No task gets a whole cell, and each stored vector meets each looking one once."""
    monkeypatch.setattr(embeddings, "BLOCK", 64)
    table = spark.range(600).select(F.xxhash64("id").alias("node"), F.lit(1).alias("label"), F.when(F.col("id") < 300, F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(1), F.lit(0))).alias("looks")).withColumn("home", F.col("looks")[0])
    groups = {}
    for r in embeddings.in_blocks(table).collect():
        groups.setdefault((r["cell"], r["block"], r["view"]), []).append(r)
    assert max(map(len, groups.values())) < 4 * 64
    met = Counter((cell, a["node"], b["node"]) for (cell, _, _), own in groups.items() for a in own if a["stored"] for b in own if b["looking"])
    assert len(met) == 2 * 300 * 600 and set(met.values()) == {1}


def test_rules_count_signs(spark, docs, rows, none):
    got = Counter(tuple(r)[:7] for r in text_rules.judged(docs).collect())
    want = Counter()
    for r in rows:
        text = r[1] or ""
        words = WORD.findall(text)
        grams = Counter(zip(words, words[1:], words[2:]))
        hit = {p for k in range(len(words) - 2) if grams[tuple(words[k : k + 3])] > 1 for p in range(k, k + 3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        want[r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit),
             len(words) < 50 or 100 * len(hit) > 50 * len(words)] += 1
    assert got == want
    assert text_rules.judged(none).count() == 0


def test_language_model_is_a_distribution(spark, docs, rows):
    """Chances equal those of a plain model, and those of all characters after any context sum to one, seen or not."""
    order = text_rules.ORDER
    texts = [text_rules.START + (r[1] or "") for r in rows]
    levels = [Counter(run for t in texts for run in {t[k : k + order] for k in range(len(t) - order + 1)})]
    levels[0] = {run: n - 1 for run, n in levels[0].items()}
    for _ in range(order - 1):
        shorter = Counter()
        for run, n in levels[-1].items():
            shorter[run[1:]] += n > 0
        levels.append(shorter)
    levels = {len(next(iter(level))): level for level in levels}
    cuts, followers = {}, {}
    for length, level in levels.items():
        n = [max(1, sum(v == k for v in level.values())) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        cuts[length] = [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05 if k > 1 else 0.95) for k in (1, 2, 3))]
        for run, v in level.items():
            followers.setdefault(run[:-1], []).append(v)

    def chance(run):
        if not run:
            return 1 / len(levels[1])
        n, seen, cut = levels[len(run)].get(run, 0), followers.get(run[:-1], []), cuts[len(run)]
        if not sum(seen):
            return chance(run[1:])
        return (n - cut[min(n, 3)] + sum(cut[min(v, 3)] for v in seen) * chance(run[1:])) / sum(seen)

    found = docs.select("text").mapInArrow(text_rules.runs_of_texts, "run string, texts long")
    got = {r["run"]: r["chance"] for r in text_rules.chances(found).collect()}
    assert got.keys() == levels[order].keys()
    some = sorted(got)[:: len(got) // 500 + 1]
    assert np.allclose([got[run] for run in some], [chance(run) for run in some])
    for context in (some[0][:-1], some[-1][:-1], some[len(some) // 2][:-1], "q" * (order - 1)):
        assert abs(sum(chance(context + c) for c in levels[1]) - 1) < 1e-6


@pytest.mark.parametrize(("count", "bits"), [(2000, 4), (3000, 8), (9000, 4)])
def test_fingerprints_close_to_one_another(spark, count, bits):
    """Very many fingerprints around one centre can't be parted by distances."""
    rng = np.random.default_rng(count)
    turned = [rng.choice(64, rng.integers(0, bits + 1), replace=False) for _ in range(count)]
    prints = np.unique([0x0123456789ABCDEF ^ sum(1 << int(b) for b in t) for t in turned]).astype(np.uint64)
    links = [(int(i) + k, int(j)) for k in range(0, len(prints), 500)
             for i, j in zip(*np.nonzero(np.bitwise_count(prints[k : k + 500, None] ^ prints[None]) <= 2), strict=True) if j < i + k]
    want = roots(len(prints), links)
    table = spark.createDataFrame([(v,) for v in prints.view(np.int64).tolist()], "print long")
    place = {v: k for k, v in enumerate(prints.view(np.int64).tolist())}
    got = roots(len(prints), [(place[r.a], place[r.b]) for r in simhash.near_fingerprints(table).collect()])
    assert got == want


def test_blocks_of_the_model_add_up(docs, monkeypatch):
    whole = sorted(text_rules.judged(docs).collect(), key=str)
    monkeypatch.setattr(text_rules, "BLOCK", 10000)
    monkeypatch.setattr(text_rules, "KNOWN", 5000)
    parts = sorted(text_rules.judged(docs).collect(), key=str)
    assert [tuple(r)[:7] for r in parts] == [tuple(r)[:7] for r in whole]
    assert np.allclose([r["log_perplexity"] for r in parts], [r["log_perplexity"] for r in whole])


def test_perplexity_rejects_noise_and_keeps_prose(spark, small):
    """Random marks and random capitals, made up for the test, fall out of the band of otherwise ordinary documents."""
    import random

    plain = text_rules.documents(spark, os.path.join(os.path.dirname(small), "sf0.01")).select("doc_id", "text", "lang").where("lang = 'en'")
    rng = random.Random(0)
    noise = [(10**6 + k, " ".join("".join(rng.choices(letters, k=5)) for _ in range(200)), "en")
             for k, letters in enumerate(["qxzj0#]9{Q"] * 5 + ["ABCDEFGHIJKLMNOPQRSTUVWXYZ"] * 5 + ["\u0430\u0431\u0432\u0433\u0434\u0435\u0436\u0437\u0438\u043a"] * 5)]
    got = text_rules.judged(plain.unionByName(spark.createDataFrame(noise, plain.schema))).where("not base_failed").collect()
    assert not any(r["kept"] for r in got if r["doc_id"] >= 10**6)
    assert np.mean([r["kept"] for r in got if r["doc_id"] < 10**6]) > 0.85


def test_rules_part_labelled_documents(spark, small):
    """Most documents of 50 words or more that are labelled bad go, and few of the good ones."""
    folder = os.path.join(os.path.dirname(small), "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    got = text_rules.document_rules(spark, folder).where("n_words >= 50").join(labels, "doc_id").collect()
    kept = {q: np.mean([r["kept"] for r in got if r["quality"] == q]) for q in (0, 1)}
    assert kept[0] < 0.4 and kept[1] > 0.93, kept


def test_licences(spark, none):
    """Sentences are known in any case and spacing; rules need theirs in order."""
    cases = {
        "Text.\nReleased under the   MIT License.\nMore": ["MIT"],
        "LICENSED UNDER THE APACHE LICENSE, VERSION 2.0. Licensed under CC BY-NC 4.0.": ["Apache-2.0", "CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "# SPDX-License-Identifier: BSD-3-Clause": ["BSD"],
        "You may not use this file except in compliance with the License. Licensed under the Apache License, Version 2.0 (the \"License\");": [],
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.": ["Apache-2.0"],
        "The driver's license was released under the table.": [], "": [], None: [],
    }
    table = spark.createDataFrame(list(enumerate(cases)), "doc_id int, text string")
    got = table.select("text", licences.licences(licences.licence_sentences(F.col("text"))).alias("found")).collect()
    assert {r["text"]: r["found"] for r in got} == cases
    assert none.select(licences.licence_sentences(F.col("text"))).count() == 0


def test_wrapped_licence_texts(spark):
    """Headers and licence files as they stand in source trees, wrapped and behind comment marks."""
    cases = {
        """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.""": ["GPL-3.0"],
        """MIT License

Copyright (c) 2020 The Authors

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights""": ["MIT"],
        """/*
 * Copyright (c) 2020, The Authors
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 */""": ["BSD", "all-rights-reserved"],
        """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this""": ["MPL-2.0"],
        "This project is licensed under the MIT License.": ["MIT"],
        "This project is not licensed under the MIT License.": [],
        "We compared the MIT License with others.": [],
        "Released under the GPL-3.0 license.": ["GPL-3.0"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "// SPDX-License-Identifier: LGPL-2.1-only": ["LGPL-2.1"],
        """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991""": ["GPL-2.0"],
        """                   GNU LESSER GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007""": ["LGPL-3.0"],
        """ * Permission to use, copy, modify, and/or distribute this software for any
 * purpose with or without fee is hereby granted, provided that the above
 * copyright notice and this permission notice appear in all copies.""": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    }
    table = spark.createDataFrame([(text,) for text in cases], "text string")
    got = table.select("text", licences.licences(licences.licence_sentences(F.col("text"))).alias("found")).collect()
    assert {r["text"]: r["found"] for r in got} == cases


def test_every_known_sentence_is_found(spark):
    table = spark.createDataFrame([(k, s.capitalize() + ".") for k, s in licences.SENTENCES.items()], "name string, text string")
    assert all([r["name"]] == r["found"] for r in table.select("name", licences.licence_sentences(F.col("text")).alias("found")).collect())


def test_digest_query_matches_texts(spark, small):
    rows = bpe.document_tokens(spark, small).collect()
    texts = {r["doc_id"]: r for r in bpe.tokenized(bpe.documents(spark, small)).collect()}
    assert all(hashlib.sha256(texts[r["doc_id"]]["decoded"].encode()).hexdigest() == r["decoded_sha256"] for r in rows)
