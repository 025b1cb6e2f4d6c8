"""Small document tables and plain versions of what the operators compute."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

# All texts are made up for these tests.
WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sa", "lo", "ni") for b in ("ran", "del", "vis", "tor", "mek", "pun")]


def prose(seed: int, n_words: int) -> str:
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS) for _ in range(n_words))


def documents(spark, texts, lang="en", sources=("web",)):
    rows = [(i, t, lang, sources[i % len(sources)], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)


#: Null, empty, blank, very long, repeated, and characters that are rarely seen.
ODD_TEXTS = [None, "", "   \n\t ", "a", "a", "!!!", "\x00\x1c\x85", "é K \U0001f600 ẞ", "x" * 50_000, prose(1, 30_000)]


def components(links, nodes):
    """The smallest node that each node reaches."""
    top = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(top[a], top[b])
            if top[a] != low or top[b] != low:
                top[a] = top[b] = low
                changed = True
    return top
