"""Collocations, hard negatives and licences against plain versions."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from barforge.llm import collocations, hard_negatives, license_scan
from brute import TERM, small


def plain_collocations(rows, least, percent=80, top=2000):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", small(text)):
            words = tuple(re.findall(r"[^ \t]+", piece))
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(words[i : i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, count in counts.items():
        frequent, inside = {p: a for p, a in count.items() if len(p) > 1 and a >= least}, set()
        for phrase, a in frequent.items():
            parts = [phrase[i : i + size] for size in range(2, len(phrase)) for i in range(len(phrase) - size + 1)]
            inside.update(p for p in parts if 100 * a >= percent * count[p])
        scored = []
        for phrase in frequent.keys() - inside:
            a, cuts = frequent[phrase], [(count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((2_000_000 * a // (left + right), k, left, right) for k, (left, right) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def phrases():
    """Invented texts of few words, so that phrases repeat and tie; with odd spaces, line ends, NULLs and repeated rows."""
    rng = random.Random(3)
    words = ["New", "york", "city", "Été", "a", "of", "x y", "the", "b-c", "(d)"]
    ends = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\x0b", ": "]
    text = lambda n: "".join(rng.choice(words[: rng.randint(2, 10)]) + rng.choice(ends) for _ in range(n))
    rows = [(rng.choice(["en", "de", None]), text(rng.randint(0, 60))) for _ in range(200)]
    return [*rows, *rows[:20], ("en", None), (None, None), ("fr", ""), ("en", " \t. "), ("de", "New york city " * 3000)]


def test_collocations(spark, phrases):
    docs = spark.createDataFrame([(*row, "own", "own") for row in phrases], "lang string, text string, phrase string, words string")
    got = collocations.collocations(docs.repartition(5), least=12, top=40)
    assert sorted(map(tuple, got.collect())) == plain_collocations(phrases, 12, top=40)
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs, least=10**6).count() == 0


@pytest.mark.parametrize("held", [1, 1 << 20])
def test_phrases_are_handed_on_in_few_rows(held, monkeypatch):
    """However many phrases are frequent, a task hands on a row for each slice, and slices add up in parts."""
    monkeypatch.setattr(collocations, "HELD", held)
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrst" for b in "ABCDEFGHIJ"]
    rng, everything = random.Random(4), np.full(1 << 25, 255, np.uint8)
    texts, rows = [" \t".join(rng.choices(words, k=3000)) for _ in range(4)], []
    for text in texts:
        counts, raw = collocations.Counts(), np.frombuffer(text.encode(), np.uint8)
        for _ in range(2):
            counts.add(everything, raw, collocations.Words(raw, np.zeros(1, np.int64), np.zeros(1, np.uint64)))
        slices = list(counts.slices())
        assert len(slices) <= 1 + (1 << collocations.SLICE_BITS) < counts.size / 10
        rows += [("en", *part) for part in slices]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*sorted(rows), strict=True)], ["lang", "slice", "phrases", "counts"])
    got = {r["phrase"]: r["a"] for found in collocations._merge(4)([batch]) for r in found.to_pylist()}
    want = Counter({"": 2 * 4 * 3000})
    for text in texts:
        split = small(text).split()
        for size in range(1, 5):
            want.update({p: 2 * n for p, n in Counter(" ".join(split[i : i + size]) for i in range(len(split) - size + 1)).items()})
    assert got == {p: n for p, n in want.items() if n >= 4}


@pytest.mark.parametrize("size", [1, 7, 40, 1 << 20])
def test_parts_of_texts_cut_no_phrase(phrases, size, monkeypatch):
    """Pairs that follow one another are the same however small the parts are."""
    monkeypatch.setattr(collocations, "CHUNK", size)
    rows = phrases[:80]
    batch = pa.RecordBatch.from_pydict({"text": [t or "" for _, t in rows]})
    pairs, spelled = Counter(), lambda raw, w, i: raw[w.starts[i] : w.ends[i]].tobytes().decode()
    for raw, texts, numbers in collocations.chunks(batch):
        words = collocations.Words(raw, texts, np.zeros(len(texts), np.uint64))
        pairs.update((int(numbers[words.text[i]]), spelled(raw, words, i), spelled(raw, words, i + 1)) for i in np.flatnonzero(words.followed))
    want = Counter()
    for number, (_, text) in enumerate(rows):
        for piece in re.split(r"[.,;:!?\n-\r]", text or ""):
            words = re.findall(r"[^ \t]+", piece)
            want.update((number, *pair) for pair in zip(words, words[1:], strict=False))
    assert pairs == want


def plain_negatives(rows, anchors, positives=5, negatives=10):
    out = []
    for name, label, vector in anchors:
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=False)), i, kind) for i, kind, v in rows if i != name)
        for reached, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, i) for s, i, kind in scored if kind != label and 30 * -reached <= 100 * -s <= 90 * -reached][:negatives]
            out += [(name, positive, rank, i, -reached, -s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e3, 3e6])
def test_hard_negatives(spark, scale, monkeypatch):
    """Many equal vectors and scores, scores beyond single and double precision, shorter vectors, and rows that do not take part."""
    monkeypatch.setattr(hard_negatives, "BLOCK_BYTES", 4000)  # several blocks of anchors
    rng = random.Random(5)
    vectors = [[scale * rng.randint(-3, 9) / 8 for _ in range(5)] for _ in range(30)]
    rows = [(i, rng.randint(0, 2), vectors[i % 40 if i % 40 < 30 else 0]) for i in range(400)]
    rows += [(400, 1, [scale]), (401, 0, []), (500, 1, [0.0] * 5)]
    odd = [(600, None, vectors[0]), (601, 1, None), (602, 1, [1.0, None]), (603, 1, [float("nan")]), (604, 1, [float("inf")])]
    frame = spark.createDataFrame([(*row, "own") for row in rows + odd], "vec_id long, label int, embedding array<float>, score string")
    whole = [(i, label, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, label, v in rows]
    got = hard_negatives.hard_negatives(frame.repartition(4), frame.filter("vec_id % 25 = 0"))
    assert sorted(map(tuple, got.collect())) == plain_negatives(whole, [row for row in whole if row[0] % 25 == 0])
    assert hard_negatives.hard_negatives(frame, frame.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(frame.limit(0), frame).count() == 0


def test_an_anchor_or_result_may_be_repeated(spark):
    rows = [(0, 1, [1.0]), (0, 1, [1.0]), (1, 1, [1.0]), (1, 1, [1.0]), (2, 0, [0.5]), (2, 0, [0.5])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>")
    got = hard_negatives.hard_negatives(frame, frame.filter("vec_id = 0")).collect()
    assert sorted((r.positive_id, r["rank"], r.negative_id) for r in got) == [(1, 1, 2), (1, 1, 2), (1, 2, 2), (1, 2, 2)]


def test_places_of_phrases(spark, docs, texts):
    more = {1000: "CC-BY cc by. Cc by", 1001: "ALL  rights\nreserved, GNU General-Public LICENSE 3", 1002: "cc  by " * 30_000}
    extra = spark.createDataFrame([(i, t) for i, t in more.items()], "doc_id long, text string")
    found = license_scan.scan_licenses(docs.select("doc_id", "text", "score").unionByName(extra, allowMissingColumns=True))
    for row in found.collect():
        words = TERM.findall(small({**texts, **more}[row.doc_id]))
        places = []
        for phrase, label in license_scan.PHRASES.items():
            parts = phrase.split()
            places += [(i, label) for i in range(len(words)) if words[i : i + len(parts)] == parts]
        assert row.n_words == len(words)
        assert [(p.word, p.label) for p in row.places] == sorted(places)
    assert license_scan.scan_licenses(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("notice", "labels"),
    [
        ("Licensed under CC BY-NC 4.0.", ["cc-by-nc-4.0"]),
        ("Licensed under the Apache License, Version 2.0 (the License)", ["apache-2.0"]),
        ("// SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0"]),
        ("released under GPLv3 or the MIT licence", ["gpl-3.0", "mit"]),
        ("GNU Lesser General Public License v2.1", ["lgpl-2.1"]),
        ("This is free and unencumbered software released into the public domain.", ["unlicense"]),
        ("https://creativecommons.org/licenses/by-sa/4.0/", ["cc-by-sa-4.0"]),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted", ["bsd-2-clause"]),
        ("© 2024 Example Ltd. All rights reserved.", ["copyright", "reserved"]),
        ("Wir reisen mit der Bahn; the general public by and large", []),
    ],
)
def test_notices(notice, labels):
    _, found = license_scan.Scanner({}).scan(notice.encode())
    assert [d["label"] for d in found] == labels


def test_overlaps():
    # Rule 5 holds the first two; 1 comes before 3, which overlaps it; equal places go to the earlier rule.
    assert license_scan.resolve([(0, 4, 1), (2, 6, 2), (0, 9, 5), (10, 14, 1), (12, 18, 3), (20, 22, 8), (20, 22, 7)]) == [(0, 9, 5), (10, 14, 1), (20, 22, 7)]
