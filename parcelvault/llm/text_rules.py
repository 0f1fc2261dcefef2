"""Quality rules: counts of bad signs, and the perplexity of a modified Kneser-Ney model.

The model is made of all runs of ORDER characters of all documents, each
counted by the texts that have it; Spark works out their chances as a table.
The texts are then read once for each block of BLOCK runs, which every task
holds as sorted arrays, so neither a task nor the driver holds a larger model,
and texts are never shuffled.  A document is kept if its perplexity lies within
the band of its language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelvault.llm.tables import documents, saved, short_batches

ORDER = 5
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of words
#: A band reaches this many quartile distances beyond the quartiles of a language's log perplexity.
REACH = 2.0
#: Most runs in a block of the model, of 16 bytes each; on average, as runs are dealt by hash.
BLOCK = 1 << 22
#: Runs that a task counts before it passes them on, and characters worked on at once.
KNOWN = 1 << 20
SLICE = 1 << 20
SYMBOLS, SPACES = b"#*$%&|<>", b" \t\n\r\x0b\x0c"
#: What stands before a text: it starts as a line does.
START = "\n" * (ORDER - 1)
MIX = np.array([pow(0x9E3779B97F4A7C15, k, 1 << 64) for k in range(ORDER)], np.uint64)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)


def runs(texts: list[str]) -> Iterator[tuple[int, np.ndarray, str, np.ndarray, np.ndarray]]:
    """(first text, texts' lengths, joined texts, where the run that ends at each character starts, its key), a slice at a time."""
    first = 0
    while first < len(texts):
        last, size = first, 0
        while last < len(texts) and (last == first or size + len(texts[last]) <= SLICE):
            size += len(texts[last])
            last += 1
        lengths = np.array([len(t) for t in texts[first:last]])
        joined = "".join(START + t for t in texts[first:last])
        codes = code_points(joined)
        starts = np.arange(size) + np.repeat(np.arange(len(lengths)) * len(START), lengths)
        keys = np.zeros(size, np.uint64)
        for k in range(ORDER):
            keys += codes[starts + k] * MIX[k]
        yield first, lengths, joined, starts, keys
        first = last


def runs_of_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(run, texts): how many of the texts have each run, added up for many texts at a time."""
    known: pd.DataFrame | None = None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(known["run"], pa.string()), pa.array(known["texts"])], ["run", "texts"])

    for batch in batches:
        for _, lengths, joined, starts, keys in runs([t or "" for t in batch["text"].to_pylist()]):
            code, unique = pd.factorize(keys)
            each = pd.unique(code * len(lengths) + np.repeat(np.arange(len(lengths)), lengths))
            texts = pd.Series(np.bincount(each // len(lengths), minlength=len(unique)), unique)
            place = np.zeros(len(unique), np.int64)
            place[code] = starts
            if known is not None:
                old = known.index.get_indexer(unique)
                known.iloc[old[old >= 0], 1] += texts.to_numpy()[old >= 0]
                texts, place = texts[old < 0], place[old < 0]
            found = pd.DataFrame({"run": [joined[p : p + ORDER] for p in place.tolist()], "texts": texts})
            known = found if known is None else pd.concat([known, found])
            if len(known) > KNOWN:
                yield done()
                known = None
    if known is not None:
        yield done()


def chances(found: DataFrame) -> DataFrame:
    """(run, chance) of all runs found: interpolated modified Kneser-Ney chances of their last characters.

    A run counts by the texts that have it besides one, so that what a single
    text has tells nothing about that text.  Shorter runs count by the
    characters seen before them.
    """
    levels = [saved(found.groupBy("run").agg((F.sum("texts") - 1).alias("n")), "runs")]
    for _ in range(ORDER - 1):
        levels.append(saved(levels[-1].groupBy(F.expr("substring(run, 2)").alias("run")).agg(F.count_if(F.col("n") > 0).alias("n")), "runs"))
    shorter = None
    for length, level in enumerate(reversed(levels), 1):
        *n, size = level.agg(*(F.count_if(F.col("n") == k) for k in (1, 2, 3, 4)), F.count(F.lit(1))).first()
        n = [max(1, v) for v in n]
        y = n[0] / (n[0] + 2 * n[1])
        cuts = np.clip([1 - 2 * y * n[1] / n[0], 2 - 3 * y * n[2] / n[1], 3 - 4 * y * n[3] / n[2]], 0.05, [0.95, 1.95, 2.95]).tolist()
        cut = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        context = Window.partitionBy(F.substring("run", 1, length - 1))
        level = level.select("run", (F.col("n") - cut).alias("own"), F.sum("n").over(context).alias("total"), F.sum(cut).over(context).alias("left"))
        if shorter is None:
            level = level.withColumn("less", F.lit(1 / max(1, size)))
        else:
            level = level.join(shorter.select(F.col("run").alias("end"), F.col("chance").alias("less")), F.expr("substring(run, 2)") == F.col("end"))
        chance = F.when(F.col("total") > 0, (F.col("own") + F.col("left") * F.col("less")) / F.col("total")).otherwise(F.col("less"))
        shorter = saved(level.select("run", chance.alias("chance")), "chances")
    return shorter


class Model(NamedTuple):
    """A block of the language model: the keys of runs, sorted, and the logs of their chances."""

    keys: np.ndarray
    logs: np.ndarray


def model_block(known: DataFrame) -> Model:
    """known: (run, chance), at most BLOCK rows."""

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (code_points("".join(batch["run"].to_pylist())).reshape(-1, ORDER) * MIX).sum(axis=1, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.log(batch["chance"].to_numpy()), pa.float64())], ["key", "log"])

    rows = known.mapInArrow(keyed, "key long, log double").toArrow()
    keys = rows["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return Model(keys[order], rows["log"].to_numpy()[order])


def log_chances(texts: list[str], model: Model) -> np.ndarray:
    """For each text the sum of the log chances of its characters, as far as the block knows their runs."""
    out = np.zeros(len(texts))
    for first, lengths, _, _, found in runs(texts):
        if len(found) and len(model.keys):
            code, unique = pd.factorize(found)
            place = np.minimum(np.searchsorted(model.keys, unique), len(model.keys) - 1)
            logs = np.where(model.keys[place] == unique, model.logs[place], 0.0)
            sums = np.r_[0, np.cumsum(logs[code])]
            ends = np.cumsum(lengths)
            out[first : first + len(lengths)] = sums[ends] - sums[ends - lengths]
    return out


def signs(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines, and words in repeated runs of three."""
    raw = text.encode()
    words = raw.split()
    grams = list(zip(words, words[1:], words[2:], strict=False))
    repeated = 0
    if len(set(grams)) < len(grams):
        counts, end = Counter(grams), 0
        for k, gram in enumerate(grams):
            if counts[gram] > 1:
                repeated += k + 3 - max(k, end)
                end = k + 3
    lines = [line for line in raw.split(b"\n") if line.strip(SPACES)]
    return (len(words), len(text) - (len(raw) - len(raw.translate(None, SPACES))), len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def judged(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, log_perplexity, kept) for every row of docs.

    A null text has no words.  Each row is judged by itself, repeated rows too;
    no rows give no rows.  Texts with few words or many repeated ones fail
    at once; the bands are drawn from all others, for rows without a language too.
    """
    spark = docs.sparkSession
    short_batches(spark)
    docs = docs.select("doc_id", F.col("lang").alias("_lang"), F.xxhash64("text").alias("_tie"), "text")
    model = chances(docs.select("text").mapInArrow(runs_of_texts, "run string, texts long"))
    blocks = model.count() // BLOCK + 1
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def measured(block: int) -> DataFrame:
        """What one block of the model tells of the texts; the first block's rows have their signs too."""
        own = spark.sparkContext.broadcast(model_block(model.where(F.pmod(F.xxhash64("run"), F.lit(blocks)) == block)))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [t or "" for t in batch["text"].to_pylist()]
                counts = np.array([(len(t), *signs(t)) if block == 0 else (len(t),) * 6 for t in texts], np.int64).reshape(-1, 6).T
                columns = [batch["doc_id"], batch["_lang"], batch["_tie"], *map(pa.array, counts), pa.array(log_chances(texts, own.value))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "_lang", "_tie", "_chars", *names, "_log"])

        kinds = [F.lit(0).cast("long").alias(c) for c in ("_chars", *names)]
        rows = saved(docs.mapInArrow(measure, docs.select("doc_id", "_lang", "_tie", *kinds, F.lit(0.0).alias("_log")).schema), "signs")
        own.unpersist()
        return rows

    found = measured(0)
    for block in range(1, blocks):
        # Rows with one id and text have one sum, but for rounding.
        more = measured(block).groupBy(F.col("doc_id").alias("_id"), F.col("_tie").alias("_of")).agg(F.min("_log").alias("_more"))
        found = found.join(more, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("_tie").eqNullSafe(F.col("_of")))
        found = saved(found.withColumn("_log", F.col("_log") + F.col("_more")).drop("_id", "_of", "_more"), "signs")
    found = found.withColumn("log_perplexity", -F.col("_log") / F.greatest("_chars", F.lit(1)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    found = found.withColumn("base_failed", failed)
    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.75], 10000)
    bands = found.where("not base_failed").groupBy(F.col("_lang").alias("of")).agg(quartiles.alias("q"))
    reach = REACH * (F.col("q")[1] - F.col("q")[0])
    bands = bands.select("of", (F.col("q")[0] - reach).alias("lower"), (F.col("q")[1] + reach).alias("upper"))
    found = found.join(bands, F.col("_lang").eqNullSafe(F.col("of")), "left")
    kept = ~F.col("base_failed") & F.col("log_perplexity").between(F.col("lower"), F.col("upper"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "log_perplexity",
                        F.coalesce(kept, F.lit(False)).alias("kept"))


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Signs of low quality of every document, and whether the rules keep it."""
    return judged(documents(spark, sf_dir))
