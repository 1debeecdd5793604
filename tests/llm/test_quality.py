"""Quality rules, grades and language against brute force and held-out labels."""

import re
from collections import Counter

from pyspark.sql import functions as F

from riskwire.llm.language import fit_languages, predict_languages
from riskwire.llm.quality_grades import fit_grades, grade_documents, keep_top_grade
from riskwire.llm.quality_rules import judge_quality, text_measures

from .corpus import rng, sentence, table, words


def counted(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    repeated = {j for i in range(len(w) - 4) if windows[tuple(w[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_brute_force(spark):
    r = rng(2)
    texts = [None, "", " \n\t", "a", "é ü 😀 #*|", "same line\nsame line\n\nsame line ", "a b c d e " * 7, "a a a a a a a",
             sentence(r, 300, 3), sentence(r, 3000, 12), "x" * 50_000, "a b c d e f g a b c d e\na b c d e"]
    got = text_measures(table(spark, texts)).collect()
    assert {x.doc_id: (x.n_words, x.word_chars, x.n_symbols, x.n_dup_lines, x.n_repeat_words) for x in got} == dict(
        enumerate(map(counted, texts)))


def test_cutoffs_follow_the_source(spark):
    r = rng(3)
    plain = table(spark, [sentence(r, 60) for _ in range(300)], "plain")
    # Code-like texts: symbols are usual in this source and unusual in the other.
    marked = table(spark, [" # ".join(sentence(r, 60).split()) for _ in range(300)], "marked").withColumn("doc_id", F.col("doc_id") + 1000)
    odd = table(spark, [" # ".join(sentence(r, 60).split()), "too short", None], "plain").withColumn("doc_id", F.col("doc_id") + 5000)
    got = {x.doc_id: x.kept for x in judge_quality(plain.union(marked).union(odd)).collect()}
    assert sorted(k for k, kept in got.items() if not kept) == [5000, 5001, 5002]
    assert judge_quality(plain.limit(0)).count() == 0


def graded_texts(r, n):
    """Made-up ratings: bad words lower a text to 1, shouting to 0."""
    for i in range(n):
        grade = i % 3
        text = sentence(r, 80, 60)
        yield (text.upper().replace(" ", "!! ") if grade == 0 else text + " dreadful awful" if grade == 1 else text), grade


def test_grades_hold_on_unseen_documents(spark):
    texts, grades = zip(*graded_texts(rng(5), 900), strict=True)
    docs = table(spark, texts)
    ratings = spark.createDataFrame(list(enumerate(grades)), "doc_id long, grade int")
    model = fit_grades(docs, ratings.where("doc_id < 600"))
    assert (model.thresholds[1:] > model.thresholds[:-1]).all()
    got = [x for x in grade_documents(docs, model).collect() if x.doc_id >= 600]
    assert sum(x.kept == (grades[x.doc_id] == 2) for x in got) >= 0.97 * len(got)
    assert sum(round(x.expected_grade) == grades[x.doc_id] for x in got) >= 0.95 * len(got)
    kept = keep_top_grade(docs.withColumn("kept", F.lit("own")), model)
    assert kept.columns == [*docs.columns, "kept"]
    assert {x.doc_id for x in kept.collect()} == {x.doc_id for x in grade_documents(docs, model).collect() if x.kept}


def test_without_ratings_everything_stays(spark):
    docs = table(spark, ["some text", None, ""])
    model = fit_grades(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert keep_top_grade(docs, model).count() == 3
    assert grade_documents(docs.limit(0), model).count() == 0


def test_languages_of_unseen_texts(spark):
    r = rng(6)
    endings = {"aa": ["ung", "keit", "sch"], "bb": ["tion", "eau", "ment"], "cc": ["ado", "cion", "illo"]}
    rows = [(i, " ".join(r.choice("bdfgklm") + r.choice(endings[lang]) for _ in range(40)), lang)
            for i, lang in enumerate(list(endings) * 120)]
    rows += [(1000, None, "aa"), (1001, "12 34 !!", "aa"), (1002, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 240"))
    got = {x.doc_id: x for x in predict_languages(docs, model, ["doc_id"]).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[240:360]) >= 118
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (1000, 1001, 1002))
    assert all(0 <= x.score <= 1 for x in got.values())
    nothing = predict_languages(docs, fit_languages(docs.limit(0)), ["doc_id"])
    assert {x.lang_pred for x in nothing.collect()} == {"und"}


def test_rare_languages_and_texts_behind_a_common_header_are_learnt(spark):
    r = rng(18)
    endings = {"aa": ["ung", "keit", "sch"], "bb": ["tion", "eau", "ment"]}
    header = "all of these pages begin with the same words " * 50
    bodies = [(lang, " ".join(r.choice("bdfgklm") + r.choice(endings[lang]) for _ in range(600))) for lang in list(endings) * 60]
    rows = [(i, header + body, lang) for i, (lang, body) in enumerate(bodies)] + [(1000 + i, f"{chr(1072 + i) * 5} " * 9, f"r{i}") for i in range(20)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=100)
    assert set(model.languages) == {"aa", "bb", *(f"r{i}" for i in range(20))}
    seen = predict_languages(spark.createDataFrame(list(enumerate(b for _, b in bodies)), "doc_id long, text string"), model, ["doc_id"]).collect()
    assert sum(x.lang_pred == bodies[x.doc_id][0] for x in seen) >= 118
