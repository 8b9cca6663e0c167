"""Operators with one right answer, against plain versions on small rows."""

import random
import time
from collections import Counter

import brute
import pytest
from tokenizers import Tokenizer

from barforge.llm import bpe, decontamination, line_rules, repeats, secrets_scan, simhash, suffix_sort


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_line_rules(spark, folder, texts):
    got = by_id(line_rules.document_rules(spark, folder), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == {i: brute.rules(t) for i, t in texts.items()}


def test_frequent_lines_count_against_a_document_but_copies_do_not(spark):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    banner, article = text(60), text(80) + "\n" + text(90)
    rows = [(i, f"{text(70)}\n{banner.upper()}", "a") for i in range(12)]
    rows += [(i, f"{banner}\n{text(9)}", "a") for i in range(20, 23)] + [(30, f"{banner}\n{text(9)}", "b")]
    rows += [(i, article, "a") for i in range(40, 60)]
    got = by_id(line_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")), "kept")
    assert {i for i, (kept,) in got.items() if not kept} == {20, 21, 22}


def test_lines_that_pages_share_are_boilerplate_beside_other_shared_lines_and_copies(spark):
    rng = random.Random(8)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    menu, banner = [text(6) for _ in range(20)], text(60)
    rows = [(i, "\n".join(menu + [text(6) for _ in range(3)]), "a") for i in range(60)]
    rows += [(i, f"{banner}\n{text(20)}", "b") for i in range(100, 120)]
    copied = f"{banner}\n{text(20)}"
    rows += [(i, copied, "b") for i in range(200, 300)]
    got = by_id(line_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")), "kept")
    assert not any(kept for (kept,) in got.values())


def test_lines_are_frequent_by_their_share_of_the_host(spark):
    """Twelve texts share a line: boilerplate on a host of 40 texts, and an ordinary saying on one of 2,000."""
    rng = random.Random(10)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    saying = text(60)
    rows = [(n + i, f"{saying}\n{text(50)}" if i < 12 else text(50), f"host {n}") for n in (40, 2000) for i in range(n)]
    got = by_id(line_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")), "kept")
    assert {i for i, (kept,) in got.items() if not kept} == set(range(40, 52))


def test_repeated_rows_lose_no_more_words_than_one(spark):
    rng = random.Random(9)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    banner = text(30)
    rows = [(i, f"{banner}\n{text(70)}", "a") for i in range(12)]
    found = line_rules.apply_rules(spark.createDataFrame(rows + rows[:3] * 2, "doc_id long, text string, source string")).collect()
    assert len(found) == 18 and all(r["kept"] and r["left_words"] == 70 for r in found)


def test_what_is_left_without_frequent_lines_has_to_pass_the_rules_too(spark):
    rng = random.Random(11)
    text = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    banner, own = text(40), {i: text(60) for i in range(12)}
    own |= {20: text(45), 21: " ".join([text(5)] * 6 + [text(25)]), 22: f"{text(30)}\n\n{text(30)}"}
    rows = [(i, f"{banner}\n{t}", "a") for i, t in own.items()]
    found = line_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["left_text"] for r in found} == own
    assert not any(r["base_failed"] for r in found)
    assert {r["doc_id"] for r in found if not r["kept"]} == {20, 21}


def test_contamination(spark, folder, texts, items):
    found = decontamination.document_contamination(spark, folder)
    got = by_id(found, "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    assert got == {i: brute.contamination(t, items) for i, t in texts.items()}


def test_proximity_match_is_no_hit(spark):
    item = "alpha beta gamma delta epsilon zeta"
    docs = spark.createDataFrame([(1, "so alpha beta gamma then delta epsilon zeta"), (2, "alpha " + "x " * 30 + "zeta")], "doc_id long, text string")
    found = decontamination.contamination(docs, spark.createDataFrame([(4, item)], "item_id long, text string"))
    rows = {r["doc_id"]: (r["n_hit"], r["items"]) for r in found.collect()}
    assert rows == {1: (0, []), 2: (0, [])}


def test_long_repetitive_text_is_compared_in_time(spark):
    """Every second word of 100,000 starts an occurrence."""
    text, items = "foo bar " * 50_000 + "end", [(1, "foo bar " * 10), (2, "bar foo")]
    docs = spark.createDataFrame([(1, text), (2, "foo bar foo baz")], "doc_id long, text string")
    began = time.monotonic()
    found = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    rows = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    assert rows == {1: (100_001, 100_000, ["1", "2"]), 2: (4, 2, ["2"])}
    assert time.monotonic() - began < 60


def test_contaminated_documents_go_with_columns_unchanged(docs, spark, folder, texts, items):
    kept = decontamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, t in texts.items() if not brute.contamination(t, items)[-1]}


def test_near_duplicates(spark, folder, texts):
    prints = {i: brute.fingerprint(t) for i, t in texts.items()}
    least = brute.components(prints)
    got = by_id(simhash.document_components(spark, folder), "fingerprint", "component_id")
    assert got == {i: (f"{prints[i]:016x}", least[i]) for i in texts}


def test_one_row_of_each_near_duplicate_group_stays(spark):
    text, other = " ".join(map(str, range(90))), " ".join(map(str, range(500, 590)))
    rows = [(3, text), (3, text), (5, text), (5, other), (5, other), (8, other), (None, text), (9, None), (10, "")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, text), (5, other), (None, text), (9, None)], key=str)


def test_crowded_meeting_places_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 4)
    rng = random.Random(5)
    prints, value = {}, rng.getrandbits(64)
    for i in range(120):
        value = rng.getrandbits(64) if i % 40 == 0 else value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))
        prints[i] = value
    rows = [(p - 2**64 if p >= 2**63 else p,) for p in set(prints.values())]
    links = simhash.close_links(spark.createDataFrame(rows, "fingerprint long"))
    members = simhash.connected_components(links).collect()
    groups = {r["node"] % 2**64: r["component"] for r in members}
    least = brute.components(prints)
    assert all((groups.get(prints[a], a) == groups.get(prints[b], b)) == (least[a] == least[b]) or prints[a] == prints[b] for a in prints for b in prints if a != b)


def test_tokens_and_decoded_text(spark, folder, texts):
    own = Tokenizer.from_str(bpe.read_tokenizer())
    expected = {}
    for i, text in texts.items():
        ids = own.encode(text or "", add_special_tokens=False).ids
        expected[i] = (len(ids), brute.digest(" ".join(map(str, ids))), brute.digest(own.decode(ids, skip_special_tokens=False)))
    assert by_id(bpe.document_tokens(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected


def test_rare_words_have_the_same_ids(docs):
    few, many = (bpe.encode_documents(docs, bpe.read_tokenizer(), n) for n in (3, 10_000))
    assert by_id(few, "ids", "decoded", "score") == by_id(many, "ids", "decoded", "score")


@pytest.mark.parametrize("held", [0, 1000])
def test_rare_words_are_encoded_once_while_there_is_room(texts, held, monkeypatch):
    """Words encoded together have the ids that they have alone, and later texts find them known."""
    asked, encode = [], bpe.encode_words
    monkeypatch.setattr(bpe, "RARE_WORDS_HELD", held)
    monkeypatch.setattr(bpe, "encode_words", lambda words, json: asked.append(len(words)) or encode(words, json))
    own, known = Tokenizer.from_str(bpe.read_tokenizer()), bpe.KnownWords({}, bpe.read_tokenizer())
    for _ in range(2):
        ids, decoded = known.assemble(texts.values())
        expected = [own.encode(t or "", add_special_tokens=False).ids for t in texts.values()]
        assert ids.to_pylist() == expected
        assert decoded.to_pylist() == [own.decode(i, skip_special_tokens=False) for i in expected]
    assert asked == [asked[0], 0 if held else asked[0]]


@pytest.mark.parametrize("crowd", [64, 1])
def test_repeats(spark, folder, texts, crowd, monkeypatch):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    got = by_id(repeats.document_repeats(spark, folder), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == brute.repeats(texts)


def test_repeats_among_hundreds_of_near_copies(spark, scratch_folder):
    """Copies of one text with a few other letters, after openings and before endings of their own or shared by some."""
    rng = random.Random(11)
    line = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    shared, starts, ends, texts = line(420), [line(40) for _ in range(5)], [line(70) for _ in range(5)], {}
    for i in range(320):
        letters = list(shared)
        for at in rng.sample(range(len(letters)), rng.choice([0, 1, 3])):
            letters[at] = rng.choice("xyz")
        texts[i] = rng.choice([*starts, line(40)]) + "".join(letters) + rng.choice([*ends, line(70)])
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch_folder}/documents.parquet")
    got = by_id(repeats.document_repeats(spark, scratch_folder), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == brute.repeats(texts)


def test_deep_shallow_sort():
    rng = random.Random(1)
    for _ in range(500):
        strings = [b"a" * rng.choice([0, 5, 45]) + bytes(rng.choices(b"ab", k=rng.randint(0, 12))) for _ in range(rng.randint(0, 14))]
        assert [strings[i] for i in suffix_sort.deep_shallow_sort(strings, rng.choice([3, 48]))] == sorted(strings)


def test_secrets(spark, folder, texts):
    got = by_id(secrets_scan.document_secrets(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    for i, text in texts.items():
        known = brute.secrets(text)
        counts = tuple(sum(s.startswith(kind) for s in known) for kind in ("assign", "access", "hex"))
        assert got[i][:4] == (*counts, brute.digest(",".join(known)))
        assert [s for s in got[i][4].split(",") if s and not s.startswith("random")] == known


def test_random_tokens_are_found_and_words_are_not(spark):
    rng = random.Random(2)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    # Made-up keys for the test.
    rows = [(i, "see " + "".join(rng.choices(letters, k=40)) + " here") for i in range(20)]
    rows += [(i, f"the internationalisation{i} of Some-Long-Hyphenated-Name and aaaaaaaaaaaaaaaaaaaaaaaa1") for i in range(100, 150)]
    found = secrets_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: [(s["start"], s["end"]) for s in r["spans"]] for r in found.collect()}
    assert all(not spans for i, spans in got.items() if i >= 100)
    assert sum(got[i] == [(4, 44)] for i in range(20)) >= 18


def test_random_tokens_of_every_alphabet_are_found_among_many_ordinary_ones(spark):
    rng = random.Random(6)
    words = (
        "report final version customer order payment service handler request response index build config module update account "
        "international transport environment describe available language history number question through between country"
    ).split()
    upper, lower, digits = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
    alphabets = {"base32": upper + "234567", "base36": lower + digits, "HEX": digits + "ABCDEF", "base62": upper + lower + digits, "letters": lower}
    # Made-up keys for the test.
    planted = [(f"{name} {n}", "".join(rng.choices(letters, k=n))) for name, letters in alphabets.items() for n in (20, 32) for _ in range(20)]
    ordinary = []
    while len(ordinary) < 20_000:
        parts = [rng.choice([str.lower, str.title, str.upper])(w) for w in rng.choices(words, k=rng.randint(3, 5))]
        token = rng.choice(["", "-", "_", "/"]).join([*parts, rng.choice(["", "2021", str(rng.randrange(10**6))])])
        ordinary += [("ordinary", token)] if len(token) >= 20 else []
    rows = [(i, f"see {token} here", kind) for i, (kind, token) in enumerate(planted + ordinary)]
    found = secrets_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, kind string"))
    hits = Counter(rows[r["doc_id"]][2] for r in found.collect() if r["spans"])
    assert hits.pop("ordinary", 0) <= 4
    assert all(hits[f"{name} 32"] >= 18 and hits[f"{name} 20"] >= 14 for name in alphabets), hits


def test_many_secrets_in_one_long_text(spark):
    """Over 1 MB of made-up keys: places and redaction are those of a plain loop, in a time that grows with the text."""
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40])))
    text = "".join(f"é {key()} secret={key()} " for _ in range(12_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    began = time.monotonic()
    found = secrets_scan.scan_secrets(docs).first()
    assert [f"{s['kind']}:{s['start']}:{s['end']}" for s in found["spans"]] == brute.secrets(text)
    redacted = secrets_scan.redact_secrets(docs).first()["text"]
    assert redacted == "é [secret] [secret] " * 12_000
    assert time.monotonic() - began < 90


def test_redaction_keeps_all_else(docs, texts):
    got = by_id(secrets_scan.redact_secrets(docs), "text", "score")
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        assert (got[i][0] == text) == ("[secret]" not in (got[i][0] or "")) and got[i][1] == "own"
    assert not any(brute.secrets(t) for t, _ in got.values())
