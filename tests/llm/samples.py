"""Small tables of documents that the tests make up, odd rows included."""

import random

WORDS = "the of and river stone über été naïve light 42 tax. Bread, Winter road; ALPHA beta".split()


def prose(rng: random.Random, words: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice("   \n ") for _ in range(words))


def documents(seed: int = 0) -> list[tuple]:
    """(doc_id, text, source, bucket): copies, near copies, odd white space, nulls and repeated rows."""
    rng = random.Random(seed)
    texts = [prose(rng, rng.choice([3, 12, 60, 300])) for _ in range(40)]
    texts += texts[:6] + [t + " end" for t in texts[6:12]] + [texts[3] + texts[20] + texts[21]]
    texts += [None, "", " \n\t", "\n\n", "x", "é" * 50, "a b", "A  B", prose(rng, 6000), "ab" * 1500]
    rows = [(i, t, f"host{i % 5}" if i % 7 else None, i) for i, t in enumerate(texts)]
    return rows + [rows[2], rows[2], rows[45]]


SCHEMA = "doc_id long, text string, source string, bucket long"
