"""Small made-up tables with odd rows for the corpus tests."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size int, print string, label int"


def odd_rows(n: int = 120, seed: int = 0) -> list[tuple]:
    """Invented texts: copies, near copies, empty, null and very long ones, repeated rows, nulls in every column."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeéßж", k=rng.randint(1, 8)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 150))) for _ in range(n)]
    for k in range(0, n, 5):
        words = texts[rng.randrange(n)].split(" ")
        words[rng.randrange(len(words))] = word()
        texts[k] = " ".join(words)
    texts += [texts[1], texts[1], texts[2], "", "", None, " \t\n", "A", "a b", "A B", "x\x0by\x1cz w", "word " * 30000, "\U0001f600 \x00 <|endoftext|> don't"]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "é", "", None]), None, 1, "x", 2) for i, t in enumerate(texts)]
    rows.append((None, "no id here", None, None, None, None, None, None))
    return rows + rows[3:6]
