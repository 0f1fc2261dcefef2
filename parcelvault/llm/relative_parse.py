"""Removal of repeated passages by relative Lempel-Ziv parsing.

A document is read from left to right against reference blocks taken from
documents with smaller ids.  Where a reference holds the coming words, the
longest run it shares becomes a factor; factors as long as a window are
repeated passages.  Windows that lie across the end of a factor are looked up
too, so the next factor may begin inside the last one.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelvault.llm.repeats import joined_ranges, repeated_spans, with_spans, word_tokens
from parcelvault.llm.tables import documents

WINDOW = 13
ANCHOR = 6
WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Reference:
    """Blocks of words, indexed by every window in them."""

    def __init__(self, window: int):
        self.window = window
        self.blocks: list[list[bytes]] = []
        self.at: dict[tuple[bytes, ...], tuple[int, int]] = {}

    def add(self, words: list[bytes]) -> None:
        for p in range(len(words) - self.window + 1):
            self.at.setdefault(tuple(words[p : p + self.window]), (len(self.blocks), p))
        self.blocks.append(words)

    def factors(self, words: list[bytes]) -> list[tuple[int, int]]:
        """Ranges of words of at least a window's length that a block holds."""
        found, p = [], 0
        while p + self.window <= len(words):
            hit = self.at.get(tuple(words[p : p + self.window]))
            if hit is None:
                p += 1
                continue
            block, q = self.blocks[hit[0]], hit[1]
            n = self.window
            while p + n < len(words) and q + n < len(block) and words[p + n] == block[q + n]:
                n += 1
            found.append((p, p + n))
            p += n - self.window + 1  # the first window across the factor's end
        return found


def compare(group: list[tuple]) -> list[list[tuple[int, int]]]:
    reference, out, waiting = Reference(WINDOW), [], []
    for k, row in enumerate(group):
        if k and row[1] != group[k - 1][1]:  # a document isn't its own reference
            for words in waiting:
                reference.add(words)
            waiting = []
        waiting.append(row[5].split())
        out.append(reference.factors(waiting[-1]))
    return out


def repeated_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """docs with `_spans`: ranges of words covered by 13 consecutive words that a document with a smaller id also has.

    Words are runs of anything but ASCII white space, unchanged.  A null text
    has none; documents without an id come after all others; repeated rows
    count as one document and get the same ranges; other columns stay.
    """
    return with_spans(docs, repeated_spans(docs, word_tokens, WINDOW, ANCHOR, False, compare, id_col, text_col), id_col, text_col)


def without_repeated_words(docs: DataFrame) -> DataFrame:
    """docs with repeated passages cut from `text`; documents of which nothing is left go."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.DataFrame) -> pd.Series:
        out = []
        for text, starts, stops in zip(texts, spans["starts"], spans["stops"], strict=True):
            if starts is not None:
                words = [m.start() for m in WORD.finditer(text)] + [len(text)]
                kept, at = [], 0
                for a, b in joined_ranges(starts, stops):
                    kept.append(text[at : words[a]])
                    at = words[b]
                text = "".join([*kept, text[at:]])
            out.append(text)
        return pd.Series(out, dtype=object)

    found = repeated_words(docs).withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut("text", "_spans")))
    return found.where(F.col("_spans").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def document_words_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document: its words, the repeated ones, and a digest of those left, joined by single spaces."""

    @F.pandas_udf("n_words long, n_removed long, kept_sha256 string")
    def digest(texts: pd.Series, spans: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for text, starts, stops in zip(texts, spans["starts"], spans["stops"], strict=True):
            words = (text or "").encode().split()
            kept, at = [], 0
            for a, b in joined_ranges(starts, stops) if starts is not None else []:
                kept += words[at:a]
                at = b
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_sha256"])

    found = repeated_words(documents(spark, sf_dir).select("doc_id", "text"))
    return found.select("doc_id", digest("text", "_spans").alias("r")).select("doc_id", "r.*")
