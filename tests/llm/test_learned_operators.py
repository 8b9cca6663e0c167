"""Operators that learn from labels: held-out accuracy on invented texts, and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from barforge.llm import bpe, decontamination, html_text, language_id, line_rules, quality_classifier, repeats, secrets_scan, simhash, toxicity

SYLLABLES = {"aa": "ka lo mi ru te so", "bb": "sch pf ung ein ach zu"}


def invented(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def labelled(spark):
    """600 invented texts: some with the made-up insult "grumbold", some all capitals."""
    rng, rows = random.Random(4), []
    for i in range(600):
        lang, toxic, bad = rng.choice(["aa", "bb"]), i % 5 == 0, i % 7 == 0
        words = invented(rng, lang, rng.randint(20, 90)).split()
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["grumbold", "Grumb0lds", "grümbоld"])
        text = " ".join(words)
        rows.append((i, text.upper() + "!!" if bad else text, lang, int(not bad), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality long, toxic long").cache()


def accuracy(predicted, truth):
    rows = predicted.join(truth, "doc_id").filter("held_out").collect()
    return sum(r["right"] for r in rows) / len(rows)


@pytest.fixture(scope="module")
def stored(spark, labelled):
    from barforge.session import scratch_path

    path = scratch_path(spark, "text-tests")
    labelled.withColumn("source", F.lit("s")).select("doc_id", "text", "lang", "source").write.parquet(f"{path}/documents.parquet")
    labelled.select("doc_id", "quality", "toxic").write.parquet(f"{path}/labels.parquet")
    return path


def test_toxicity(spark, stored, labelled):
    found = toxicity.document_toxicity(spark, stored)
    joined = found.join(labelled.select("doc_id", "toxic"), "doc_id").withColumn("right", F.expr("predicted = toxic"))
    rows = joined.filter("held_out").collect()
    assert sum(r["right"] for r in rows) / len(rows) > 0.97


def test_harmless_phrases_cancel_a_stem():
    lexicon = toxicity.Lexicon((("trash", 3.0),), ("trash can",), (-3.0, 2.0, 2.0))
    assert toxicity.matches("you TR4SH", lexicon) and not toxicity.matches("a trash can", lexicon)


def test_short_toxic_words_are_learned_as_whole_words(spark):
    rng = random.Random(5)
    # "zug" is a made-up insult; "zugaro" is harmless.
    rows = [(invented(rng, "aa", 20) + (" zug " if i % 2 else " zugaro ") + invented(rng, "aa", 20), float(i % 2)) for i in range(200)]
    lexicon = toxicity.fit_lexicon(spark.createDataFrame(rows, "text string, label double"))
    assert toxicity.toxicity("ka lo zug, mi", lexicon) > 0.5 > toxicity.toxicity("ka lo zugaro mi", lexicon)


def test_look_alikes_and_marks_of_all_planes_are_folded():
    lexicon = toxicity.Lexicon((("trash", 3.0),))
    assert all(toxicity.matches(t, lexicon) for t in ("ＴＲＡＳＨ", "𝐓𝐫𝐚𝐬𝐡", "“trash”", "so—trash", "tra\u0301sh"))


def test_quality(spark, stored, labelled):
    found = quality_classifier.document_quality(spark, stored)
    joined = found.join(labelled.select("doc_id", "quality"), "doc_id").filter("held_out").collect()
    assert sum(r["predicted"] == r["quality"] for r in joined) / len(joined) > 0.97


def test_language(spark, stored, labelled):
    found = language_id.document_languages(spark, stored)
    joined = found.join(labelled.select("doc_id", "lang"), "doc_id").filter("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in joined) / len(joined) > 0.97


def test_language_is_learned_past_a_shared_header_and_in_large_scripts(spark):
    rng = random.Random(6)
    header = invented(rng, "aa", 500)
    signs = {"cc": range(0x4E00, 0x4F00), "dd": range(0x5E00, 0x5F00)}
    sign_text = lambda lang: "".join(chr(rng.choice(signs[lang])) for _ in range(200))
    rows = [(i, f"{header} {invented(rng, lang, 600)}", lang) for i, lang in enumerate(["aa", "bb"] * 10)]
    rows += [(i, sign_text(lang), lang) for i, lang in enumerate(["cc", "dd"] * 10, 100)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert language_id.predict([invented(rng, "aa", 30), invented(rng, "bb", 30), sign_text("cc"), sign_text("dd")], model)[0] == ["aa", "bb", "cc", "dd"]


def test_cross_parsing_takes_longest_matches():
    import numpy as np

    codes = np.array([1, 2, 1, 1, 2])
    model = language_id.LanguageModel(("x",), np.array([0]), (language_id.suffix_automaton(codes, 4),))
    object.__setattr__(model, "codes", np.arange(4))
    passages = np.array([[1, 2, 1, 1, 2, 2], [1, 1, 2, 1, 0, 0], [3, 3, 0, 0, 0, 0]])
    # 12112|2, 112|1, and a phrase for each letter that the text never has.
    assert model.phrases(passages, np.array([6, 4, 2]), 0)[:2].tolist() == [2, 2]


def test_odd_texts_have_defined_scores(docs, texts):
    empty = toxicity.Lexicon()
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, empty).collect()}
    assert scores.keys() == texts.keys() and all(0 <= s < 0.01 for s in scores.values())
    model = language_id.fit_languages(docs)
    found = language_id.identify_language(docs, model).select("doc_id", "language.lang_pred").collect()
    assert {r["lang_pred"] for r in found} == {"und"}


def test_empty_tables(spark, nothing):
    queries = [
        bpe.document_tokens, decontamination.document_contamination, html_text.page_texts, language_id.document_languages, line_rules.document_rules,
        quality_classifier.document_quality, repeats.document_repeats, secrets_scan.document_secrets, simhash.document_components, toxicity.document_toxicity,
    ]
    assert [q(spark, nothing).count() for q in queries] == [0] * len(queries)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<nav><ul><li><a href="/a">Menu one</a><li><a>two</a></ul></nav><div class="ad">Buy now and save money today</div>
<article><h1>The &amp; title</h1><p>Some <b>bo</b>ld   text<br>goes&nbsp;on here.<p>Second block &lt;x&gt; with words.
<div class="comments"><p>Nice article, thanks</p></div></article><form>Your name</form><footer>&copy; us</footer></body></html>"""


def test_page_text(spark):
    rows = [(1, "u", PAGE), (2, "u", None), (3, "u", ""), (4, None, "<p>unclosed <b>text"), (5, "u", "<"), (6, "u", PAGE)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(pages, html_text.fit_pages(pages)).collect()}
    article = "The & title Some bold text goes on here. Second block <x> with words."
    assert got == {1: article, 2: "", 3: "", 4: "unclosed text", 5: "<", 6: article}


def test_boxes_and_names_do_not_cut_an_article():
    first, second = "one two three four five", "six seven eight nine"
    advert = f'<div class="ad">{"<p>buy now</p>" * 50}</div>'
    page = f'<body class="has-sidebar sidebar"><article class="post comments-open comments"><p>{first}</p>{advert}<p>{second}</p></article></body>'
    assert html_text.main_text(page, html_text.PageModel()) == f"{first} {second}"


ARTICLE = "one two three four five six seven eight nine ten eleven twelve"
LAYOUTS = {
    "named parts": """<body><header class="site-header"><a>Home</a> Our site</header><div class="layout has-sidebar"><div class="post-body">
        <p>{0}</p><div class="ad-slot"><p>Buy now</p></div><p>{0}</p></div><div class="sidebar-right">Most read</div></div></body>""",
    "links without names": "<body><div><ul><li><a>News</a><li><a>Sport</a><li><a>Weather today</a></ul></div><div><p>{0}</p><p>{0}</p></div></body>",
    "header of the article": """<body><header>The daily page</header><article class="post comments-open"><header><p>{0}</p></header><p>{0}</p>
        <div class="comment-list"><p>Well said</p></div></article></body>""",
    "table": """<body><div id="top-menu">Home News</div><table><tr><td>{0}</td></tr><tr><td>{0}</td></tr></table>
        <div class="footer-links">Imprint</div></body>""",
    "list and caption": """<body><div class="cookie-banner">We use cookies</div><main><ul><li>{0}</li></ul><figure><figcaption>{0}</figcaption></figure></main>
        <section class="related-posts"><h2>Read more</h2><a>Another text</a></section></body>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("learned", [False, True])
def test_article_of_other_layouts(spark, layout, learned):
    """Pages made up for the test; the model knows none of them, or only pages of one other template."""
    pages = spark.createDataFrame([(i, PAGE) for i in range(3)], "page_id long, html string")
    model = html_text.fit_pages(pages) if learned else html_text.PageModel()
    assert html_text.main_text(LAYOUTS[layout].format(ARTICLE), model) == f"{ARTICLE} {ARTICLE}"


def test_best_stretch_is_that_of_brute_force():
    rng = random.Random(12)
    model = html_text.PageModel({"p": 1.0, "li": -1.0, "td": 0.3}, {"p": 0.7, "/p": 0.4, "li": 0.2, "td": 1.5})
    for _ in range(300):
        page = "".join(f"<{t}>{' '.join(f'w{i}' for i in range(rng.randint(0, 4)))}</{t}>" for t in rng.choices(["p", "li", "td"], k=rng.randint(0, 9)))
        pieces = html_text.pieces_of(page)
        worth = [p.words * model.words[p.place] if p.words else -model.tags.get(p.place, 0.05) for p in pieces]
        stretches = [(sum(worth[a:b]), a, b) for a in range(len(worth)) for b in range(a + 1, len(worth) + 1)]
        best = max((s for s, _, _ in stretches), default=0.0)
        texts = {" ".join(" ".join(p.text for p in pieces[a:b]).split()) for s, a, b in stretches if s > best - 1e-9}
        assert html_text.main_text(page, model) in (texts if best > 1e-9 else {""})
