"""Shingle groups, components and repeated passages against brute force."""

import numpy as np
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskwire.llm import repeated_passages as passages
from riskwire.llm.repeated_passages import best_chains, common_words, repeated_passages
from riskwire.llm.shingle_join import keep_one_of_each_group, similar_groups
from riskwire.operators.components import connected_components

from .corpus import edited, rng, sentence, table, words


def shingles(text, n):
    w = words(text)
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else {tuple(w)} - {()}


def groups(texts, n, percent):
    sets = [shingles(t, n) for t in texts]
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(sets[i]), label[i]) for i in range(len(texts))}


@pytest.fixture(scope="module")
def texts():
    r = rng()
    original = sentence(r, 120)
    out = [edited(r, original, r.choice([0, 1, 2, 3, 5, 9])) for _ in range(60)]
    out += [sentence(r, n) for n in (1, 2, 3, 40, 400)] + [None, "", "  \n", "One two", "one TWO", original.upper()]
    # A chain: each text is close to the next one only.
    step = sentence(r, 200).split(" ")
    for i in range(6):
        step = step[:30 * i] + [f"c{i}"] + step[30 * i + 1:]
        out.append(" ".join(step))
    return out


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, texts, n, percent):
    got = similar_groups(table(spark, texts), n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(texts, n, percent)


def test_groups_of_long_texts_equal_brute_force(spark):
    r = rng(30)
    originals = [sentence(r, 700) for _ in range(2)]
    texts = [edited(r, originals[i % 2], n) for i, n in enumerate([0, 2, 5, 9, 13, 14, 15, 16, 17, 18, 20, 30, 60] * 3)]
    got = similar_groups(table(spark, texts), 5, 80).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in got} == groups(texts, 5, 80)


def test_one_document_of_each_group_stays_with_its_columns(spark, texts):
    docs = table(spark, texts).withColumn("component_id", F.lit("own")).withColumn("a", F.lit(1))
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {label for _, label in groups(texts, 5, 80).values()}


def test_empty_tables_and_repeated_rows(spark):
    docs = table(spark, ["one two three four"] * 2)
    assert similar_groups(docs.limit(0)).count() == 0 and repeated_passages(docs.limit(0)).count() == 0
    assert similar_groups(docs.union(docs)).select("component_id").distinct().count() == 1


def test_copies_without_an_id_of_their_own_are_dropped(spark):
    r = rng(16)
    copied, other = sentence(r, 30), sentence(r, 30)
    rows = [(1, copied)] * 5 + [(None, copied)] * 3 + [(None, other)] * 4 + [(None, sentence(r, 30)), (1, sentence(r, 30))]
    kept = keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(x) for x in kept} == {rows[0], rows[8], *rows[12:]} and len(kept) == 4
    # Texts without words are in no group, but equal rows are one; a map doesn't tell rows apart.
    blank = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (1, None, "b"), (None, "", "a")], "doc_id long, text string, source string")
    assert keep_one_of_each_group(blank.withColumn("tags", F.create_map(F.lit("k"), "source"))).count() == 3


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 140), 100)}


def test_repeated_passages_are_found_and_others_left_alone(spark):
    r = rng(4)
    passage = sentence(r, 70)
    texts = [f"{sentence(r, 30 + i)} {edited(r, passage, i % 3)} {sentence(r, 20)}" for i in range(12)]
    short = sentence(r, 30)
    texts += [f"{sentence(r, 60)} {short}" for _ in range(4)] + [sentence(r, 300) for _ in range(5)] + [None, "", "word"]
    copied = sentence(r, 55)
    texts += [copied, copied, copied.upper()]
    got = {x.doc_id: x for x in repeated_passages(table(spark, texts)).collect()}
    assert set(got) == {*range(12), 24, 25, 26}
    for i in range(12):
        assert abs(got[i].start_word - (30 + i)) <= 8 and abs(got[i].end_word - (100 + i)) <= 8
        assert got[i].partner_id != i
    assert (got[25].start_word, got[25].end_word) == (0, 55)


def test_a_passage_of_common_phrases_is_found(spark):
    r = rng(6)
    passage = sentence(r, 60).split()
    phrases = [[f"{sentence(r, 30)} {' '.join(passage[i:i + 14])} {sentence(r, 30)}" for i in range(0, 55, 5) for _ in range(10)] for _ in range(2)]
    texts = phrases[0] + [f"{sentence(r, 20)} {' '.join(passage)} {sentence(r, 20)}" for _ in range(2)] + phrases[1]
    found = {(x.doc_id, x.partner_id) for x in repeated_passages(table(spark, texts)).collect()}
    assert {(110, 111), (111, 110)} <= found


@pytest.mark.parametrize("holders", [1, 40])
def test_edited_passages_of_phrases_that_others_hold_are_found(spark, holders):
    r = rng(8)
    phrases, pairs = [], []
    for _ in range(8):
        passage = sentence(r, 120).split()
        # Each phrase occurs first in documents that share no more than it. The two whole passages have edits in turn.
        phrases += [f"{sentence(r, 20)} {' '.join(passage[i:i + 12])} {sentence(r, 20)}" for i in range(0, 109, 4) for _ in range(holders)]
        for changed in (range(18, 120, 36), range(36, 120, 36)):
            text = [f"x{r.randrange(10**9)}" if i in changed else w for i, w in enumerate(passage)]
            pairs.append(f"{sentence(r, 20)} {' '.join(text)} {sentence(r, 20)}")
    found = repeated_passages(table(spark, phrases + pairs)).collect()
    n = len(phrases)
    assert {(i, i ^ 1) for i in range(16)} <= {(x.doc_id - n, x.partner_id - n) for x in found}
    for i in range(n, n + 16):
        assert max(x.end_word - x.start_word for x in found if x.doc_id == i) >= 110


def test_every_source_of_a_passage_is_a_partner(spark):
    r = rng(7)
    parts = [sentence(r, 35) for _ in range(3)]
    texts = [f"{sentence(r, 40)} {p} {sentence(r, 40)}" for p in parts] + [" ".join(parts)]
    found = repeated_passages(table(spark, texts)).collect()
    assert sorted((x.doc_id, x.partner_id) for x in found) == [(3, 0), (3, 1), (3, 2)]


def test_documents_that_share_a_passage_are_in_one_group(spark):
    r = rng(20)
    texts = []
    for _ in range(12):
        # Other documents hold overlapping parts of a passage, before and after those that hold it whole.
        whole = sentence(r, 60).split()
        parts = [whole[:45], whole[15:]] + [whole] * r.randrange(2, 5) + [whole[:45], whole[15:]]
        texts += [f"{sentence(r, r.randrange(5, 40))} {' '.join(p)} {sentence(r, r.randrange(5, 40))}" for p in parts]
    texts += [f"{texts[3]} {texts[40]}", texts[50], sentence(r, 200)]
    windows = {}
    for i, text in enumerate(texts):
        w = words(text)
        for at in range(len(w) - 49):
            windows.setdefault(" ".join(w[at:at + 50]), set()).add(i)
    found = repeated_passages(table(spark, texts)).collect()
    groups = {}
    for x in found:
        groups.setdefault(x.doc_id, set()).add(x.group_id)
    shared = [docs for docs in windows.values() if len(docs) > 1]
    assert shared and all(set.intersection(*(groups.get(i, set()) for i in docs)) for docs in shared)
    assert len(texts) - 1 not in groups


def test_working_files_are_smaller_than_the_texts(spark):
    r = rng(9)
    originals = [sentence(r, 3000, 10**6) for _ in range(100)]
    texts = originals + [edited(r, t, 60) for t in originals]
    folder = Path(spark.conf.get("spark.checkpoint.dir").removeprefix("file:")) / "riskwire"
    before = set(folder.glob("passages-*"))
    found = repeated_passages(table(spark, texts)).collect()
    assert {(i, (i + 100) % 200) for i in range(200)} <= {(x.doc_id, x.partner_id) for x in found}
    written = sum(f.stat().st_size for run in set(folder.glob("passages-*")) - before for f in run.rglob("*") if f.is_file())
    assert 0 < written < 0.5 * sum(map(len, texts))


def test_divided_groups_of_chains_give_the_same_passages(spark, monkeypatch):
    r = rng(10)
    passage = sentence(r, 90)
    texts = [f"{sentence(r, i)} {edited(r, passage, i % 7)} {sentence(r, 30)}" for i in range(50)]
    # Words left out and added on one side only.
    texts += [" ".join(w for i, w in enumerate(passage.split()) if i % 20 != k) for k in range(10)] + [passage.replace(" ", " and ", k) for k in range(10)]
    docs = table(spark, texts)
    whole = sorted(repeated_passages(docs).collect())
    monkeypatch.setattr(passages, "MOST_WORDS", 500)
    monkeypatch.setattr(passages, "MOST_BROADCAST_SPANS", 0)
    assert {x.doc_id for x in whole} == set(range(70))
    assert sorted(repeated_passages(docs.union(docs)).collect()) == whole


def test_chains_equal_a_search_over_all_pairs():
    r = np.random.default_rng(3)
    for _ in range(50):
        n = int(r.integers(2, 12))
        x, y, size = np.sort(r.integers(0, 60, n)), r.integers(0, 60, n), r.integers(1, 9, n)
        best = []
        for i in range(n):
            before = [best[j] - 0.25 * (x[i] + y[i] - x[j] - y[j] - 2 * size[j]) for j in range(i)
                      if x[j] + size[j] <= x[i] and y[j] + size[j] <= y[i]]
            best.append(size[i] + max([0, *before]))
        chain = best_chains(x, y, size)[0]
        gaps = sum(x[b] + y[b] - x[a] - y[a] - 2 * size[a] for a, b in zip(chain, chain[1:]))
        assert size[chain].sum() - 0.25 * gaps == pytest.approx(max(best))


def test_common_words_is_the_longest_common_subsequence():
    r = np.random.default_rng(5)
    for _ in range(30):
        a, b = r.integers(0, 5, r.integers(1, 30)), r.integers(0, 5, r.integers(1, 30))
        rows = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                rows[i + 1, j + 1] = rows[i, j] + 1 if a[i] == b[j] else max(rows[i, j + 1], rows[i + 1, j])
        assert common_words(a, b) == rows[-1, -1]
