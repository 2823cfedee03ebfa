"""The text operators against plain recomputation, on small rows with odd ones among them.

All texts, ids and credentials are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnelcast.llm import language_model, simhash
from funnelcast.llm.components import connected_components
from funnelcast.llm.decontamination import ItemIndex, find_benchmark_items, infix_distance
from funnelcast.llm.exact_dedup import chunks_of, equal_text_groups
from funnelcast.llm.licenses import licence_texts, scan_licenses
from funnelcast.llm.mixing import cyclic_weights, mix_sources
from funnelcast.llm.quality import score_quality, train_quality
from funnelcast.llm.secret_scan import find_secrets, scan_secrets
from funnelcast.llm.toxicity import CharacterModel, decode, score_toxicity, train_toxicity
from funnelcast.llm.web_archive import mark_revisits, read_archives, write_archives

SCHEMA = "doc_id long, text string, source string, score string"
LONG = "lorem ipsum dolor " * 20_000


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "clash") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty, blank, repeated and very long texts, a repeated row and a repeated id."""
    return documents(
        spark,
        [(1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, "same text here", "a"), (5, "same  text\nhere ", "b"),
         (5, "same  text\nhere ", "b"), (5, "another text", "b"), (None, "no id", None), (7, LONG, "c")],
    )


def test_equal_texts_keep_the_longest(odd):
    rows = {(r.doc_id, r.text_sha256): r for r in equal_text_groups(odd).collect()}
    same = hashlib.sha256(b"sametexthere").hexdigest()
    assert rows[4, same].keep_id == 5 and not rows[4, same].kept and rows[4, same].group_size == 3
    empty = hashlib.sha256(b"").hexdigest()
    assert [rows[i, empty].keep_id for i in (1, 2, 3)] == [3, 3, 3]
    assert equal_text_groups(odd).count() == 9
    assert equal_text_groups(odd.limit(0)).count() == 0


def test_colliding_chunk_hashes_do_not_join_texts(odd):
    weak = equal_text_groups(odd, chunk_hash=lambda chunk: F.length(chunk).cast("long") % 3)
    strong = equal_text_groups(odd)
    sure = equal_text_groups(odd, chunk_hash=lambda chunk: F.length(chunk).cast("long") % 3, most_collisions=0)
    key = lambda r: (r.doc_id is None, r.doc_id or 0, r.text_sha256)
    assert sorted(weak.collect(), key=key) == sorted(strong.collect(), key=key) == sorted(sure.collect(), key=key)


@pytest.mark.parametrize("first, last", [("a", "z"), ("а", "я"), ("α", "ω"), ("一", "龥"), ("ぁ", "ん"), ("가", "힣"), ("ا", "ي"), ("अ", "ह"), ("ก", "ฮ")])
def test_texts_of_any_script_have_several_chunks(spark, first, last):
    rng = random.Random(6)
    text = "".join(chr(rng.randint(ord(first), ord(last))) for _ in range(20_000))
    chunks = spark.range(1).select(chunks_of(F.lit(text)).alias("c")).first().c
    assert "".join(chunks).encode("latin-1").decode() == text
    assert 20 <= len(chunks) <= 1000


def test_equal_texts_are_those_of_brute_force(spark):
    rng = random.Random(7)
    parts = ["水は流れる。" * 40, "плавно течёт " * 30, "plain words " * 50, " ", "\n", "\u00a0"]
    docs = [(i, "".join(rng.choices(parts, k=rng.randint(0, 4))), "a") for i in range(200)]
    groups = {}
    for i, text, _ in docs:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), i))
    want = {i: (min(g)[1], len(g), i == min(g)[1]) for g in groups.values() for _, i in g}
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in equal_text_groups(documents(spark, docs)).collect()}
    assert got == want


@pytest.mark.parametrize("crowded", [1000, 1])
def test_near_links_connect_what_brute_force_connects(spark, crowded):
    rng = random.Random(3)
    values = set()
    for _ in range(12):
        centre = rng.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for _ in range(12)}
    values = np.array(sorted(values), np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    reach = near
    while not np.array_equal(reach, wider := (reach.astype(int) @ near.astype(int)) > 0):
        reach = wider
    want = {int(v): int(values[row].view(np.int64).min()) for v, row in zip(values.view(np.int64), reach, strict=True)}
    prints = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    got = {r.node: r.component for r in connected_components(simhash.near_links(prints, crowded=crowded)).collect()}
    assert {v: got.get(v, v) for v in want} == want


def test_near_duplicates_cover_odd_rows(odd):
    rows = simhash.near_duplicate_groups(odd).collect()
    assert len(rows) == 9
    assert {r.component_id for r in rows if r.doc_id in (1, 2, 3)} == {1}
    assert simhash.near_duplicate_groups(odd.limit(0)).count() == 0


def test_mix_meets_targets_and_reruns_agree(spark, odd):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(1, 60), rng.choice("abcdaaa")) for i in range(600)]
    docs = documents(spark, rows)
    got = mix_sources(docs, cyclic_weights(docs)).collect()
    taken, target = Counter(), {}
    sources = {i: s for i, _, s in rows}
    for r in got:
        assert r.taken <= 3 * r.size
        taken[sources[r.doc_id]] += r.taken
        target[sources[r.doc_id]] = r.target
    assert math.isclose(sum(target.values()), sum(r.size for r in got))
    assert all(abs(taken[s] - target[s]) <= 30 for s in target)
    assert sorted(got) == sorted(mix_sources(docs, cyclic_weights(docs)).collect())
    half = mix_sources(docs, cyclic_weights(docs), total_budget=5000).agg(F.sum("taken")).first()[0]
    assert 4700 <= half <= 5000
    assert mix_sources(odd, cyclic_weights(odd)).count() == 9
    assert mix_sources(odd.limit(0), cyclic_weights(odd.limit(0))).count() == 0


def test_mix_leaves_no_gap_that_a_document_fits(spark):
    rng = random.Random(9)
    rows = [(i if i % 9 else None, "w " * rng.choice([3, 40, 41, 200, 900]), rng.choice(["a", "b", "c", "d", None])) for i in range(160)]
    rows += [(500, "w " * 7, "e"), (500, "w " * 7, "e"), (501, "", "e"), (502, None, "f")]
    docs = documents(spark, rows)
    weights = cyclic_weights(docs)
    got = mix_sources(docs, weights).collect()
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    # Brute force: sources at their limit leave the rest to the others.
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: left * weight[s] / sum(weight[o] for o in order if o not in full) for s in order if s not in full}
        over = {s for s in share if share[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    target = share | {s: 3 * sizes[s] for s in full}
    assert len(set(sizes.values())) == len(sizes) and len(got) == len(rows)
    for source, size in sizes.items():
        group = [r for r in got if r.source_size == size]
        gap = target[source] - sum(r.taken for r in group)
        unused = [r.size for r in group if r.size and r.taken < 3 * r.size]
        assert {round(r.target, 3) for r in group} == {round(target[source], 3)}
        assert -0.01 <= gap and (gap < 1 or gap < min(unused))


def test_trie_gives_probabilities_and_word_model_matches(spark, odd):
    docs = documents(spark, [(i, f"the cat sat on the mat {i % 7} times", "a") for i in range(40)]).unionByName(odd)
    training = docs.where("doc_id % 2 = 0")
    rows = language_model.score_texts(docs, training, ["doc_id"]).collect()
    texts = [language_model.words_of(r.text) + [b"\n"] for r in training.collect()]
    counts = Counter(w for t in texts for w in t)
    total, distinct = sum(counts.values()), len(counts)
    words = language_model.words_of("the cat sat on the mat 1 times") + [b"\n"]
    base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
    row = next(r for r in rows if r.doc_id == 15)
    assert row.n_tokens == 9 and row.train_tokens == total and row.n_known == sum(counts[w] > 0 for w in words)
    assert math.isclose(row.base_score, base) and row.base_score < row.score < 0
    assert len(rows) == 49
    codes = language_model.context_codes([b"abracadabra\n", b"\n"])[0]
    trie = language_model.build_trie(language_model.string_counts(*np.unique(codes, return_counts=True)))
    for context in (b"\n\n\n\n\n\n", b"\n\n\nabr", b"zzzzzz", b"\n\n\n\n\n", b"\n\nabr", b"zzzzz"):
        following = np.uint64(int.from_bytes(context, "big") << 8) | np.arange(256, dtype=np.uint64)
        assert math.isclose((10 ** trie.score(following)).sum(), 1.0, rel_tol=1e-9)


def test_trie_keeps_rare_strings_and_equals_one_built_in_one_place(spark):
    rng = random.Random(8)
    common = "the cat sat on the mat " * 250_000
    rows = [(i, "".join(rng.choices("abcdefgh  ", k=300)), "a") for i in range(40)] + [(40, common, "a"), (41, "xyzzyq", "a")]
    docs = documents(spark, rows)
    training = docs.where("doc_id % 2 = 0 or doc_id = 41")
    bodies = [b" ".join(language_model.words_of(r.text)) + b"\n" for r in training.collect()]
    codes = language_model.context_codes(bodies)[0]
    trie = language_model.build_trie(language_model.string_counts(*np.unique(codes, return_counts=True)))
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, training, ["doc_id"]).collect()}
    assert len(got) == 42
    for doc_id, text, _ in rows:
        body = b" ".join(language_model.words_of(text)) + b"\n"
        assert math.isclose(got[doc_id], trie.score(language_model.context_codes([body])[0]).sum(), rel_tol=1e-5)
    # Seen once among 5.7 million bytes, and still known after its first letters.
    assert got[41] > -9


def test_scores_are_made_with_few_stored_bytes(spark):
    rng = random.Random(4)
    syllables = ["".join(rng.choices("abcdefghijklmnoprstuvwy", k=3)) for _ in range(40)]
    words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(60_000)]
    docs = documents(spark, [(i, " ".join(rng.choices(words, k=2500)), "a") for i in range(400)]).repartition(2)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    stored = lambda: sum(path.stat().st_size for path in folder.rglob("*") if path.is_file())
    before = stored()
    rows = language_model.score_texts(docs, docs.where("doc_id % 5 > 0"), ["doc_id"]).collect()
    size = sum(len(r.text) for r in docs.collect())
    assert len(rows) == 400 and all(r.n_tokens == 2501 for r in rows)
    assert stored() - before < 0.65 * size, (stored() - before) / size


def test_quality_learns_from_good_and_unlabelled_text(spark, odd):
    rng = random.Random(1)
    plain = lambda: " ".join(rng.choice("alpha beta gamma delta omega sigma kappa".split()) + rng.choice(["", ",", "."]) for _ in range(80))
    rows = [(100 + i, plain() if i % 4 else "BUY!! NOW!! " * 30, "a") for i in range(400)]
    docs = documents(spark, rows).unionByName(odd)
    labels = spark.createDataFrame([(100 + i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, train_quality(docs, labels), ["doc_id"]).collect()}
    right = [(scores[100 + i] >= 0.3) == (i % 4 > 0) for i in range(200, 400)]
    assert sum(right) >= 195
    assert train_quality(docs.limit(0), labels) is None


def test_toxicity_reads_through_disguise(spark, odd):
    rng = random.Random(2)
    plain = "table window garden river silver winter number letter market summer".split()
    rude = ["blockhead", "nincompoop"]
    rows = [(100 + i, " ".join(rng.choices(plain, k=30) + rude * (i % 4 == 0)), "a") for i in range(400)]
    docs = documents(spark, rows).unionByName(odd)
    labels = spark.createDataFrame([(100 + i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    tests = documents(spark, [(1, "you bl0ckh3ad and n1nc0mp00p", "a"), (2, "summer river", "a"), (3, None, "a"), (4, LONG, "a")])
    scores = {r.doc_id: r.score for r in score_toxicity(tests, model, ["doc_id"]).collect()}
    assert scores[1] >= 0.7 and max(scores[2], scores[3], scores[4]) < 0.3
    again = train_toxicity(docs.repartition(7), labels)
    assert again.letters.counts == model.letters.counts and again.strings == model.strings and np.allclose(again.weights, model.weights)
    words = {w.strip(".,!") for _, t, _ in rows for w in t.split()} | set("same text here another no id lorem ipsum dolor".split())
    assert model.letters.counts == Counter(f"^^{w}$"[i : i + 3] for w in words for i in range(len(w) + 1))
    assert {r.score for r in score_toxicity(odd, train_toxicity(docs.limit(0), labels), ["doc_id"]).collect()} == {0.5}
    letters = CharacterModel({"^^i": 5, "^id": 5, "idi": 5, "dio": 5, "iot": 5, "ot$": 5})
    assert decode("1d10t", letters) == decode("i d i o t", letters) == decode("idiooot", letters) == "idiot"


def test_secrets_follow_names(odd):
    text = 'db_pwd = "q8Zr51mmXtPw"\nk = "aa91Kd83jfLq"\nsecret_key: k\npassword=short\ntoken = abcdef123 AKIA' + "A1" * 8
    found = {(kind, text[a:b]) for a, kind, b in find_secrets(text)}
    assert ("literal", "q8Zr51mmXtPw") in found and ("literal", "aa91Kd83jfLq") in found
    assert ("assign", "token = abcdef123") in found and ("access", "AKIA" + "A1" * 8) in found
    assert ("assign", "password=short") not in found
    assert scan_secrets(odd).count() == 9


@pytest.mark.parametrize(
    "declaration",
    ['password: str = "%s"', 'const apiKey: string = "%s";', "val dbPassword: String? = '%s'", 'static SECRET_KEY: &\'static str = "%s";',
     'auth_token: Optional[str] = "%s"', 'let token: string | null = "%s"'],
)
def test_secrets_of_typed_declarations(declaration):
    secret = "q8Zr51mmXtPw"  # made up for the test
    text = declaration % secret
    assert ("literal", secret) in {(kind, text[a:b]) for a, kind, b in find_secrets(text)}


def test_archives_round_trip(spark, tmp_path):
    big = "<p>é</p>" * 400
    rows = [(1, "http://a/\r\nx%", big), (2, "u", big), (3, None, "tiny"), (4, "u", "tiny"), (5, "u", None), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/packages"
    got = {r.page_id: r for r in read_archives(write_archives(mark_revisits(pages), folder), folder).collect()}
    assert len(got) == 6
    for page_id, url, html in rows:
        data = (html or "").encode()
        assert got[page_id].url == url and got[page_id].payload_bytes == len(data)
        assert got[page_id].payload_digest == hashlib.sha1(data).hexdigest()
    assert [got[i].record_type for i in (1, 2, 3, 4, 5)] == ["revisit", "response", "response", "response", "response"]
    assert got[1].refers_to == got[None].refers_to == 2 and bytes(got[2].payload) == big.encode()


def test_benchmark_items_are_found_when_edited(spark, odd):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(10, 50)))) for i in range(30)] + [(99, None), (98, "too short")]
    docs, want = [], set()
    for i, text in items[:30]:
        edited = text.split()
        for _ in range(len(edited) // 8):
            edited[rng.randrange(len(edited))] = "changed"
        docs.append((i, " ".join(rng.choices(words, k=80) + edited + rng.choices(words, k=80)), "a"))
        want.add((i, i))
    docs += [(1000 + i, " ".join(rng.choices(words, k=300)), "a") for i in range(30)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(documents(spark, docs).unionByName(odd), benchmark).collect()}
    assert got == want
    assert find_benchmark_items(odd, benchmark.limit(0)).count() == 0
    assert infix_distance(list("kitten"), list("a sitting one"))[0] == 2


@pytest.mark.parametrize("n", [3, 10, 60, 150, 300])
def test_copies_at_the_threshold_are_found_at_every_length(n):
    rng = random.Random(n)
    words = [f"w{i}" for i in range(2000)]
    items = [(i, " ".join(rng.choices(words, k=n))) for i in range(60)]
    texts = []
    for _, item in items:
        copy = item.split()
        for _ in range(n // 5):
            at = rng.randrange(len(copy))
            copy[at : at + rng.randint(0, 1)] = rng.choices(words, k=rng.randint(0, 1))
        texts.append(" ".join(rng.choices(words, k=70) + copy + rng.choices(words, k=70)))
    index = ItemIndex(items, 0.8, 0.99)
    pairs = {(text, item) for text, item, *_ in index.matches(texts)}
    want = {
        (t, i) for t, text in enumerate(texts) for i, (_, item) in enumerate(items)
        if infix_distance(item.split(), text.split())[0] <= n // 5
    }
    assert pairs <= want and len(pairs) >= 0.98 * len(want) and len(want) >= 60


def test_short_items_and_unspaced_scripts_are_searched(spark, odd):
    # Made-up sentences.
    question = "どの川が町の北を流れて海に入りますか"
    benchmark = spark.createDataFrame([(1, question), (2, "blue heron"), (2, "blue heron"), (3, "?!"), (4, None), (5, "")], "item_id long, text string")
    rows = [(10, "前書き。" + question + "。後書き", "a"), (11, "前書き。" + question.replace("北", "南") + "。", "a"), (12, "A Blue heron, a blue heron", "a"),
            (13, "blue herons or a blue grey heron", "a"), (14, "川は町を流れます", "a"), (15, "blue", "a"), (16, "heron", "a")]
    got = find_benchmark_items(documents(spark, rows).unionByName(odd), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in got) == [(10, 1, 3), (11, 1, 3), (12, 2, 1)]


def test_licences_come_from_notices_and_directories(spark):
    files = [("a/LICENSE", "x\nReleased under the MIT License."), ("a/b/c.py", "code"), ("a/b/d.py", "Licensed under CC BY 4.0"),
             ("e.py", "the license of this work under that"), (None, None), ("a2/f.py", "")]
    got = {r.path: (r.licence, r.stated_in) for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "a/LICENSE"), "a/b/c.py": ("MIT", "a"), "a/b/d.py": ("CC-BY-4.0", "a/b/d.py"),
                   "e.py": (None, None), "": (None, None), "a2/f.py": (None, None)}


def test_licences_of_real_headers_and_licence_files(spark):
    # The holders are made up for the test.
    gpl = """# frobnicate - turns knobs\n#\n# Copyright (C) 2020 Acme\n#
# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n\nprint()"""
    full = dict(licence_texts())
    files = {f"{name}/LICENSE": ("Copyright (c) 2020 Acme Inc.\nAll rights reserved.\n\n" + text, name) for name, text in full.items()}
    files |= {"BSD-3-Clause/src/a.c": ("int x;", "BSD-3-Clause"), "gpl.py": (gpl, "GPL-3.0"), "tag.c": ("// SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
              "one.py": ("Copyright 2020 Acme. Licensed under the Apache License, Version 2.0", "Apache-2.0"),
              "own.py": ("Copyright (c) 2020 Acme Inc. All rights reserved.", "proprietary"), "title": ("MIT License", "MIT"), "long title": ("The MIT License (MIT)", "MIT"), "none.py": ("print(license)", None)}
    rows = [(path, text) for path, (text, _) in files.items()] + [(f"x/{i}", f"other words {i}") for i in range(300)]
    got = {r.path: r.licence for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert {path: got[path] for path in files} == {path: licence for path, (_, licence) in files.items()}
