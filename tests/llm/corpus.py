"""Small made-up texts for the corpus tests."""

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def sentence(rng, n, vocabulary=4000):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def table(spark, texts, source="a", lang="en"):
    rows = [(i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def edited(rng, text, changes):
    parts = text.split(" ")
    for i in rng.sample(range(len(parts)), changes):
        parts[i] = f"x{rng.randrange(10**9)}"
    return " ".join(parts)


def rng(seed=1):
    return random.Random(seed)
