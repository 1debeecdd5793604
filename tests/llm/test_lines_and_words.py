"""Repeated lines, word runs and spelling variants against brute force on made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskwire.llm.repeated_lines import LineRuns, drop_repeated_lines
from riskwire.llm.spelling_variants import most_changed, spelling_variants, split_word
from riskwire.llm.word_cycles import collapse_runs, lyndon_lengths, run_report, word_runs

from .corpus import rng, table


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


# --- repeated lines ---------------------------------------------------------

@pytest.fixture(scope="module")
def pages():
    r = rng(3)
    menu = ["Home | About", "  home | about\t", "© 2020 Ünï", "\x0bSubscribe NOW\r"]
    out = []
    for i in range(60):
        lines = [f"own line {i} {k}" for k in range(r.randrange(4))] + r.sample(menu, r.randrange(4))
        r.shuffle(lines)
        out.append("\n".join(lines + ["", "Twice", "twice"] * (i % 13 == 0)))
    return out + [None, "", "\n\n", " \t", "x" * 100_000 + "\nHOME | ABOUT"]


def without_repeated(texts, least):
    keys = [[lower(line.strip(" \t\n\x0b\x0c\r")) for line in (t or "").split("\n")] for t in texts]
    docs = Counter(k for own in keys for k in set(own) if k)
    kept = [[line for line, k in zip((t or "").split("\n"), own, strict=True) if docs[k] < least] for t, own in zip(texts, keys, strict=True)]
    return [("\n".join(k), len(own), len(own) - len(k)) for k, own in zip(kept, keys, strict=True)]


@pytest.mark.parametrize("least,batches", [(2, 1), (10, 4), (5, 7)])
def test_lines_equal_brute_force_for_any_split_into_batches(spark, pages, least, batches):
    docs = table(spark, pages).withColumn("row", F.lit(1)).withColumn("line", F.lit(2)).repartition(3)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, least, batches=batches).collect()}
    assert got == dict(enumerate(without_repeated(pages, least)))


def test_lines_of_rows_without_or_with_repeated_ids(spark, pages):
    docs = table(spark, pages).withColumn("doc_id", F.when(F.col("doc_id") % 3 == 0, 1).when(F.col("doc_id") % 3 == 1, F.col("doc_id")))
    got = Counter((r.text, r.n_lines, r.n_dropped) for r in drop_repeated_lines(docs, 10).collect())
    assert got == Counter(without_repeated(pages, 10))
    assert drop_repeated_lines(docs.limit(0)).count() == 0


def test_line_runs_merge_by_levels_and_keep_counts(spark):
    runs = LineRuns(spark, least_docs=3, fan_in=2)
    r, seen = random.Random(5), Counter()
    for _ in range(5):
        batch = [f"l{r.randrange(12)}".encode() for _ in range(8)]
        seen.update(batch)
        runs.add(spark.createDataFrame([(b,) for b in batch], "line binary"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {bytes(x.line) for x in runs.repeated().collect()} == {k for k, n in seen.items() if n >= 3}
    names = [n for level in runs.levels for n in level]
    runs.remove()
    assert not any(spark.catalog.tableExists(n) for n in names)


# --- word runs --------------------------------------------------------------

def all_runs(words, least):
    out = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            size = i + q - start
            if i > start and size >= max(least, 3 * q) and not any(a <= start and start + size <= a + n and q % p == 0 for a, n, p in out):
                out.append((start, size, q))
            i += i == start
    return sorted(out)


def test_lyndon_lengths_equal_their_definition():
    r = rng(4)
    for _ in range(500):
        w = [r.randrange(r.randint(1, 4)) for _ in range(r.randint(1, 40))]
        want = [next((j for j in range(i + 1, len(w)) if w[j:] < w[i:]), len(w)) - i for i in range(len(w))]
        assert lyndon_lengths(np.array(w)).tolist() == want


def test_word_runs_equal_brute_force():
    r = rng(5)
    for _ in range(500):
        w = []
        for _ in range(r.randint(1, 8)):
            w += [r.randrange(3) for _ in range(r.randint(1, 6))] * r.randint(1, 6)
            w = w[:len(w) - r.randint(0, 2)] or [0]
        for least in (3, 24):
            assert [tuple(x) for x in word_runs(np.array(w), least).tolist()] == all_runs(w, least)


def test_collapsed_texts_keep_one_period(spark):
    texts = ["a  b\n" * 12 + "end", "x " * 23, "x " * 24, None, "", " \t", "A a " * 12, "p q r " * 8 + "p q", "word " * 50_000]
    got = {r.doc_id: r for r in collapse_runs(table(spark, texts).withColumn("runs", F.lit(0))).collect()}
    assert [[tuple(x) for x in got[i].runs] for i in range(len(texts))] == [
        [(0, 24, 2)], [], [(0, 24, 1)], [], [], [], [(0, 24, 2)], [(0, 24, 3)], [(0, 50_000, 1)]]
    assert [got[i].text for i in (0, 2, 3, 6, 7, 8)] == ["a b end", "x", "", "A a", "p q r p q", "word"]


def test_report_names_the_run_with_most_periods(spark):
    # Both runs have 12 periods; the first of them counts.
    texts = ["a b " * 12 + "stop " + "c d " * 12, "a b c " * 9 + "stop " + "x " * 26, "no run"]
    got = {r.doc_id: r for r in run_report(table(spark, texts)).collect()}
    assert [tuple(got[i])[1:6] for i in range(3)] == [(2, 0, 24, 2, 12000), (2, 28, 26, 1, 26000), (0, None, None, None, None)]
    assert run_report(table(spark, texts).limit(0)).count() == 0


# --- spelling variants ------------------------------------------------------

def all_variants(texts, letters, least, ratio):
    n = Counter(w for t in texts for w in map(lower, re.findall("[A-Za-zÀ-ÿ]+", t or "")) if len(w) >= letters)
    n = {w: k for w, k in n.items() if k >= least}

    def near(a, b):
        if len(a) < len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))

    close = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in close.items() if vs}
    form = {w: b for w, b in best.items() if n[b] >= ratio * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(close[w]), n.get(form.get(w))) for w in n}


@pytest.mark.parametrize("letters,least,ratio", [(6, 5, 5), (3, 1, 2)])
def test_variants_equal_brute_force(spark, monkeypatch, letters, least, ratio):
    # Low limits bring grams of all lengths about.
    monkeypatch.setattr("riskwire.llm.spelling_variants.COMMON_GRAM", 3)
    r, words = rng(6), ["banana", "Banana", "aaaaaa", "aaaaaaa", "interesting", "interest", "ÉCOLES", "école", "naïvely", "nation", "ab"]
    texts = []
    for _ in range(400):
        w = r.choice(words)
        for _ in range(r.choice([0, 0, 0, 1, 2])):
            i = r.randrange(len(w) + 1)
            w = r.choice([w[:i] + w[i + 1:], w[:i] + r.choice("aeé") + w[i:], w[:i] + r.choice("an") + w[i + 1:]])
        texts.append(f"{w}, {w} 12 {r.choice(words)}-" * r.choice([1, 1, 1, 6]))
    texts += [None, "", "1 2 3"]
    docs = table(spark, texts).withColumn("word", F.lit("x")).withColumn("n", F.lit(0))
    got = {x.word: tuple(x)[1:] for x in spelling_variants(docs, "text", letters, least, ratio).collect()}
    assert got == all_variants(texts, letters, least, ratio)
    assert any(form for form, *_ in got.values())


def test_an_edit_always_leaves_a_gram_unchanged():
    word = "nation"
    common = {f"^{word}$"[i:j]: 9 for i in range(8) for j in range(i + 2, 9)}
    grams = split_word(word, common, len(word))
    assert max(map(len, grams)) == 6 and most_changed(grams) < len(grams)


def test_variants_of_an_empty_table(spark):
    assert spelling_variants(table(spark, ["x"]).limit(0)).count() == 0
