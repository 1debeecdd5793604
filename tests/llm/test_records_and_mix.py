"""Archives, source mixing, personal data, licences and benchmark leaks."""

import gzip
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskwire.llm.benchmark_leaks import drop_leaking, find_leaks, local_alignment, passages
from riskwire.llm.licences import find_licences, fit_licences
from riskwire.llm.personal_data import find_spans, fit_spans, mask_personal_data
from riskwire.llm.source_mix import mix_sources, plan_mix, split_quotas, weighted_targets
from riskwire.llm.warc import build_archives, read_archives, read_records

from .corpus import SCHEMA, edited, rng, sentence, table


def test_archives_read_back_what_was_written(spark):
    long = "é" * 80
    pages = [(3, "http://x/3", long), (1, "http://x/1\r\nX: y", long), (2, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", None),
             (7, "u", "a\r\n\r\nWARC/1.1\r\n" * 20_000)]
    archives = build_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {int(r.record_id.rpartition(":")[2]): r for r in read_archives(archives).collect()}
    for page, _, html in pages:
        payload, record = (html or "").encode(), got[page]
        assert (record.payload_bytes, record.payload_digest, record.intact) == (len(payload), hashlib.sha256(payload).hexdigest(), True)
        assert record.payload == (None if page in (2, 3) else payload)
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {2: "urn:x-page:1", 3: "urn:x-page:1"}


def test_broken_archives_are_reported(spark):
    whole = build_archives(spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")).first().content
    assert gzip.decompress(whole).startswith(b"WARC/1.1\r\n")
    assert len(list(read_records(bytes(whole) * 3))) == 3
    for broken in (whole[:-5], b"plain text", gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc\r\n\r\n")):
        with pytest.raises(ValueError):
            list(read_records(bytes(broken)))


def test_targets_share_by_weight_up_to_twice_the_source():
    assert weighted_targets([100, 100, 100]) == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert weighted_targets([]) == [] and weighted_targets([0, 10]) == [0, 15]


def test_quotas_are_dealt_exactly():
    quotas = np.array([1000, 3, 0, 250])
    dealt = split_quotas(quotas, 7, np.random.default_rng(1))
    assert dealt.shape == (7, 4) and (dealt.sum(0) == quotas).all()
    assert dealt.sum(1).max() - dealt.sum(1).min() <= 2


def test_mix_reaches_its_targets(spark):
    r = rng(8)
    rows = [(i, sentence(r, r.randrange(1, 60)), "en", r.choice(["a", "b", "b", "b", None]), i) for i in range(400)] + [(999, None, "en", "a", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    plan = plan_mix(docs, shards=8).collect()
    assert len(plan) == 401 and max(len(x.shards) for x in plan) <= 2
    for target in {x.target for x in plan}:
        assert sum(x.size * len(x.shards) for x in plan if x.target == target) == pytest.approx(target, rel=0.02)
    mixed = mix_sources(docs, shards=8)
    assert sorted((x.doc_id, x.mix_shard) for x in mixed.collect()) == sorted((x.doc_id, s) for x in plan for s in x.shards)
    assert plan_mix(docs.limit(0)).count() == 0


def test_rows_with_missing_and_repeated_ids_are_mixed_once_per_copy(spark):
    r = rng(15)
    rows = [(None if i % 3 else i % 7, sentence(r, 20), "en", "a", i) for i in range(300)]
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA), lambda sizes: [2.0 * s for s in sizes], shards=4).collect()
    assert sorted(x.n_chars for x in mixed) == sorted([*range(300)] * 2)


# Invented personal data for the patterns.
PRIVATE = ["mail a@b.c_d@e.f now", "1.2.3.4.5.6.7.8 and 999.1.1.1", "4111 1111 1111 1111, 4111-1111-1111-1112", "+1 (555) 010-9999 or +12 3",
           None, "", "é 😀 me@x.org", "1 2 3 4 5 " * 3000, "a" * 100_000, "a.b@c..d e@f-.g.h 0001.2.3.4"]


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict(text):
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v, d: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v, d: max(map(int, v.split("."))) <= 255),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v, d: 16 <= len(d) <= 19 and luhn(d)),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v, d: 8 <= len(d) <= 15)}
    return [(kind, m.start(), m.end()) for kind, (pattern, good) in rules.items() for m in re.finditer(pattern, text or "")
            if good(m[0], re.sub("[^0-9]", "", m[0]))]


def test_strict_spans_equal_python_patterns(spark):
    got = find_spans(table(spark, PRIVATE), None).collect()
    assert {x.doc_id: [tuple(s) for s in x.base_spans] for x in got} == dict(enumerate(map(strict, PRIVATE)))


def test_fitted_spans_add_likely_numbers_and_masking_keeps_the_rest(spark):
    r = rng(9)
    texts = [f"{sentence(r, 12)} is 411111111111{r.randrange(1000, 9999)} and {sentence(r, 5)} of {r.randrange(10**6, 10**7)}-{r.randrange(99)}" for _ in range(300)]
    docs = table(spark, texts).withColumn("spans", F.lit("own"))
    model = fit_spans(docs)
    masked = mask_personal_data(docs, model)
    assert masked.columns == docs.columns and masked.schema["n_chars"] == docs.schema["n_chars"]
    for x in masked.collect():
        assert "[CARD]" in x.text and "4111111" not in x.text and x.n_chars == len(x.text) and x.spans == "own"
        assert x.text.split()[:12] == texts[x.doc_id].split()[:12]
    assert fit_spans(docs.limit(0)) is None
    assert [x.text for x in mask_personal_data(table(spark, [None, "", "no data"]), None).orderBy("doc_id").collect()] == [None, "", "no data"]


def test_rare_kinds_get_a_threshold(spark):
    r = rng(17)
    # Invented numbers: one document in 300 has a card.
    texts = [f"{sentence(r, 9)} +1 555 {r.randrange(100, 999)} {r.randrange(1000, 9999)} or {r.randrange(10**7, 10**8)}" for _ in range(600)]
    texts[100] = texts[500] = "my card 4111 1111 1111 1111 is new"
    assert {"card", "phone"} <= set(fit_spans(table(spark, texts), sample=8).least)


def test_licence_notices_are_told_apart(spark):
    r = rng(10)
    notices = [("MIT", "Released under the MIT License."), ("GPL", "This text is licensed under the GNU General Public License, version 3"),
               ("CC-BY-NC", "licensed under CC BY-NC 4.0"), ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"), ("LGPL", "SPDX-License-Identifier: LGPL-2.1"),
               ("MPL-2.0", "Mozilla Public License, Version 2.0"), ("EUPL", "European Union Public License"), ("CC-BY-SA", "Licensed under CC BY-SA 4.0"),
               ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
               ("LGPL", "This library is licensed under the GNU Lesser General Public License"), ("AGPL", "licensed under the GNU Affero General Public License, version 3"),
               ("ISC", "Released under the ISC License"), ("Apache-2.0", "Licensed under the Apache License, Version 2.0")]
    # Made-up licences: worded like the others, with a name of their own.
    strange = ["Licensed under the Quux Licence, Version 2.0.", "SPDX-License-Identifier: Quux-2.0", "Released under the Quux License."]
    texts = [f"{sentence(r, 30)}\n{sentence(r, 12)}" for _ in range(200)] + [f"{sentence(r, 20)}\n{n}\n{sentence(r, 9)}" for _, n in notices]
    docs = table(spark, [*texts, None, "", *strange])
    found = find_licences(docs, fit_licences(docs)).orderBy("doc_id").collect()
    assert [(x.doc_id, x.paragraph, x.family) for x in found] == [(200 + i, 1, family) for i, (family, _) in enumerate(notices)]
    assert find_licences(docs.limit(0), fit_licences(docs.limit(0))).count() == 0


def test_leaks_survive_edits_and_common_passages(spark):
    r = rng(11)
    items = [sentence(r, 30) for _ in range(5)] + [None, "", "two words"]
    texts = [f"{sentence(r, 40)} {items[0]} {sentence(r, 9)}" for _ in range(30)]
    texts += [f"{sentence(r, 5)} {edited(r, items[1], 4).upper()}!", items[2].replace(" ", ", ")] + [sentence(r, 200) for _ in range(20)] + [None, "", "two words"]
    docs, bench = table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {x.doc_id: x for x in find_leaks(docs, bench).collect()}
    assert {k: x.item_id for k, x in got.items()} == {**dict.fromkeys(range(30), 0), 30: 1, 31: 2}
    assert (got[0].start_word, got[0].end_word, got[0].score) == (40, 70, 1.0) and got[30].score < 1
    assert drop_leaking(docs, bench).count() == len(texts) - 32
    assert find_leaks(docs, bench.limit(0)).count() == 0 and find_leaks(docs.limit(0), bench).count() == 0


def test_leaking_rows_go_whatever_their_ids(spark):
    r = rng(19)
    item = sentence(r, 30)
    texts = [(None, item), (None, sentence(r, 30)), (7, item), (7, sentence(r, 40)), (7, None), (8, f"x {item} y")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("score", F.lit("own"))
    kept = drop_leaking(docs, spark.createDataFrame([(0, item)], "item_id long, text string"))
    assert kept.columns == docs.columns and sorted(map(str, ((x.doc_id, x.text) for x in kept.collect()))) == sorted(map(str, (texts[i] for i in (1, 3, 4))))


def test_an_edited_copy_is_found_beside_exact_ones(spark):
    r = rng(13)
    item = sentence(r, 40)
    parts = item.split()
    for i in range(3, 40, 5):
        parts[i] = f"x{i}"
    near = " ".join(parts)
    texts = [item, f"{sentence(r, 50)} {near} {sentence(r, 50)}", f"{item} {sentence(r, 30)} {near}"]
    found = find_leaks(table(spark, texts), spark.createDataFrame([(0, item)], "item_id long, text string")).collect()
    assert sorted((x.doc_id, x.start_word) for x in found) == [(0, 0), (1, 50), (2, 0), (2, 70)]


def test_a_copied_part_of_a_long_item_is_found(spark):
    r = rng(14)
    item = sentence(r, 300)
    part = " ".join(item.split()[70:210])
    texts = [f"{sentence(r, 40)} {part} {sentence(r, 40)}", item, sentence(r, 400)]
    found = find_leaks(table(spark, texts), spark.createDataFrame([(0, item)], "item_id long, text string")).collect()
    assert sorted((x.doc_id, x.start_word, x.end_word, x.score) for x in found) == [(0, 40, 180, 1.0), (1, 0, 300, 1.0)]


def test_every_copy_in_a_long_text_is_found_once():
    item = np.arange(20)
    copies = passages(item, np.concatenate([np.append(item, [99] * (k % 7)) for k in range(200)]), 20)
    assert len(copies) == 200 and {(e - s, score) for s, e, score in copies} == {(20, 40)}


def test_alignment_equals_the_full_table():
    r = np.random.default_rng(12)
    for _ in range(40):
        a, b = r.integers(0, 4, r.integers(1, 12)), r.integers(0, 4, r.integers(1, 15))
        h = np.zeros((len(a) + 1, len(b) + 1), int)
        for i in range(len(a)):
            for j in range(len(b)):
                h[i + 1, j + 1] = max(0, h[i, j] + (2 if a[i] == b[j] else -1), h[i, j + 1] - 1, h[i + 1, j] - 1)
        assert local_alignment(a, b)[0] == h.max()
