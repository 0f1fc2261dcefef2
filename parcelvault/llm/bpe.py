"""BPE encoding and decoding with an index of where each pair of symbols stands.

The distinct words of a batch lie in one linked list of symbols.  An index
holds the places of all mergeable pairs, in blocks of ranks.  Active ranks are
applied in ascending order, in all words at once; only the pairs beside a
merge change, and only their entries are updated.  Ids and decoded text of a
word are kept while the partition lasts, so each word is merged once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from parcelvault.llm.repeats import lists
from parcelvault.llm.tables import documents, short_batches

VOCABULARY = "word_bpe_49k.json"
#: How the tokenizer file splits printable ASCII in lower case.
PLAIN = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^\sa-z0-9]+")
#: Characters that stand for bytes lie below this code point.
LETTERS = 512
#: Ranks looked up together in the index, and the rank of a pair that doesn't merge.
BLOCK = 128
NEVER = 1 << 40
#: Distinct words kept at a time.
KEPT = 1 << 17


class Codec:
    """Encodes and decodes by the vocabulary, merges and text rules of a tokenizer file."""

    def __init__(self, definition: str):
        rules, model = Tokenizer.from_str(definition), json.loads(definition)
        self.normalizer, self.pre_tokenizer = rules.normalizer, rules.pre_tokenizer
        self.ids: dict[str, int] = model["model"]["vocab"]
        self.end = model["model"]["end_of_word_suffix"] or ""
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        pairs = np.array([self.ids[a] << 32 | self.ids[b] for a, b in merges], np.int64)
        self.rank_of = np.argsort(pairs)
        self.pairs = pairs[self.rank_of]
        self.made = np.array([self.ids[a + b] for a, b in merges], np.int64)
        self.inner, self.last = np.full(LETTERS, -1), np.full(LETTERS, -1)  # ids of letters within and at the end of a word
        for token, i in self.ids.items():
            if len(token) == 1 and ord(token) < LETTERS:
                self.inner[ord(token)] = i
            elif len(token) == 1 + len(self.end) and token.endswith(self.end) and ord(token[0]) < LETTERS:
                self.last[ord(token[0])] = i
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        # Ids, packed, and decoded text: of words, and of runs of text without white space.
        self.word_ids, self.word_text = {}, {}
        self.known_ids, self.known_text = {}, {}
        self.forget()

    def forget(self) -> None:
        """Drop what is known of words; special tokens, marked by a null character, stay words of their own."""
        self.word_ids = {"\0" + t: i.to_bytes(4, "little") for t, i in self.special.items()}
        self.word_text = {"\0" + t: t for t in self.special}
        self.known_ids, self.known_text = {}, {}

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, NEVER for those that don't merge."""
        pairs = a << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.rank_of[at], NEVER)

    def merged(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, given in the characters of the vocabulary: all ids, and the bounds of each word's."""
        if not words:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        lengths = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self.inner[letters]
        ends = np.cumsum(lengths)
        symbols[ends - 1] = self.last[letters[ends - 1]]
        n, word = len(symbols), np.repeat(np.arange(len(words)), lengths)
        # Place n stands for none, before a word's first symbol and after its last.
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = before[ends - lengths] = n
        rank = np.full(n + 1, NEVER)  # of the pair that starts at each place
        inside = np.flatnonzero(after[:n] < n)
        rank[inside] = self.ranks(symbols[inside], symbols[inside + 1])
        index: list[list[np.ndarray]] = [[] for _ in range(len(self.made) // BLOCK + 1)]

        def note(places: np.ndarray) -> None:
            places = places[rank[places] < NEVER]
            block = rank[places] // BLOCK
            order = np.argsort(block, kind="stable")
            cuts = np.flatnonzero(np.diff(block[order], prepend=-1))
            for k, own in zip(block[order][cuts].tolist(), np.split(places[order], cuts[1:]), strict=False):
                index[k].append(own)

        note(inside)
        for k in range(len(index)):
            places = np.concatenate(index[k]) if index[k] else ()
            while len(places):
                places = places[rank[places] // BLOCK <= k]  # others changed by a merge beside them
                order = places[np.lexsort((places, rank[places], word[places]))]
                p = order[np.flatnonzero(np.diff(word[order], prepend=-1))]  # the lowest rank of each word, leftmost first
                q = after[p]
                symbols[p], symbols[q] = self.made[rank[p]], -1
                after[p] = r = after[q]
                before[r] = p
                rank[q] = rank[p] = NEVER
                left = before[p]
                beside = np.concatenate([left[left < n], p[r < n]])
                rank[beside] = self.ranks(symbols[beside], symbols[after[beside]])
                now = rank[beside] // BLOCK <= k
                note(beside[~now])
                places = np.concatenate([places, beside[now]])
        left = np.flatnonzero(symbols >= 0)
        return symbols[left], np.r_[0, np.cumsum(np.bincount(word[left], minlength=len(words)))]

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ids, joined by spaces, as a file without a decoder asks for."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def split_up(self, chunk: str) -> list[str]:
        """Words of a run of text without white space, in the characters of the vocabulary."""
        if chunk.isascii() and chunk.isprintable() and "<|" not in chunk:  # the same rules, for most texts
            return PLAIN.findall(chunk.lower())
        found = []
        for text in self.split.split(chunk) if self.split else (chunk,):
            if text in self.special:
                found.append("\0" + text)
            elif text:
                found += [word for word, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(text))]
        return found

    def learn(self, chunks: set[bytes]) -> None:
        """Encode and decode runs of text without white space that aren't known yet."""
        parts = [self.split_up(chunk.decode()) for chunk in chunks]
        new = list(set().union(*parts) - self.word_ids.keys())
        ids, bounds = self.merged(new)
        packed, bounds, ids = ids.astype("<u4").tobytes(), bounds.tolist(), ids.tolist()
        word_ids, word_text = self.word_ids, self.word_text
        for word, a, b in zip(new, bounds, bounds[1:], strict=False):
            word_ids[word], word_text[word] = packed[4 * a : 4 * b], self.decode(ids[a:b])
        for chunk, words in zip(chunks, parts, strict=True):
            self.known_ids[chunk] = b"".join(map(word_ids.__getitem__, words))
            self.known_text[chunk] = " ".join(map(word_text.__getitem__, words))

    def encoded(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """Ids, as little-endian 32-bit integers, and the decoded text of each text."""
        split = [t.encode().split() for t in texts]
        words = set().union(*split)
        new = words - self.known_ids.keys()
        if len(self.known_ids) + len(new) > KEPT:
            self.forget()
            new = words
        self.learn(new)
        for words in split:
            yield b"".join(map(self.known_ids.__getitem__, words)), " ".join(filter(None, map(self.known_text.__getitem__, words)))


def tokenizer_file(folder: str | None = None) -> str:
    """Content of the tokenizer file in a folder, by default that which TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


#: Texts encoded together.
TOGETHER = 1000


def coded(docs: DataFrame, columns: list[str], schema: str, made, folder: str | None = None) -> DataFrame:
    """columns of docs and, under schema, the arrays that made(ids, decoded) gives for some texts at a time.

    A null text is empty.  Only a few texts are held as objects at once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_file(folder))  # one vocabulary file

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            own = own or Codec(shared.value)
            for k in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(k, TOGETHER)
                ids, decoded = zip(*own.encoded([t or "" for t in part.column(0).to_pylist()]), strict=True)
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made(ids, decoded)], names)

    kept = docs.select("text", *columns)
    whole = ", ".join([*(f"{c} {kind}" for c, kind in kept.dtypes[1:]), schema])
    names = [*columns, *(c.split()[0] for c in schema.split(", "))]
    return kept.mapInArrow(code, whole)


def tokenized(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """(doc_id, lang, source, n_tokens, token_ids, decoded) for every row of docs."""
    def made(ids: tuple[bytes, ...], decoded: tuple[str, ...]) -> list[pa.Array]:
        counts = np.array([len(x) // 4 for x in ids])
        return [pa.array(counts, pa.int64()), lists(np.frombuffer(b"".join(ids), "<i4"), counts), pa.array(decoded)]

    return coded(docs, ["doc_id", "lang", "source"], "n_tokens long, token_ids array<int>, decoded string", made, folder)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document: their number, and digests of the ids and of the decoded text."""
    short_batches(spark)

    def made(ids: tuple[bytes, ...], decoded: tuple[str, ...]) -> list[pa.Array]:
        return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded])]

    return coded(documents(spark, sf_dir), ["doc_id"], "n_tokens long, ids_sha256 string, decoded_sha256 string", made)
