"""Small documents and plain restatements that the corpus tests compare with."""

from __future__ import annotations

import re

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra=None):
    """A documents table with ids 1, 2, ... for a list of texts, or ids from a dict."""
    items = texts.items() if isinstance(texts, dict) else enumerate(texts, 1)
    rows = [(i, t, "en", f"src{(i or 0) % 3}", len(t or "")) for i, t in items]
    return spark.createDataFrame(rows, DOCUMENTS)


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, n: int, vocabulary: int = 400) -> list[str]:
    """``n`` made-up words that are always the same for a seed."""
    import random
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def reachable(nodes, links):
    """The smallest node that each node can reach."""
    best = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(best[a], best[b])
            if best[a] != low or best[b] != low:
                best[a] = best[b] = low
                changed = True
    return best
