import os
import random
import sys

import pytest

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, HERE)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, document string, spans string, ids string"


def _texts():
    """Invented texts: shared passages, copies, made-up credentials, and odd forms."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghéß", k=rng.randint(1, 9))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, phrase = text(70), text(20)
    texts = [text(rng.randint(1, 120)) for _ in range(30)]
    texts += [text(20) + "\n" + passage + "\n" + text(rng.randint(0, 9)) for _ in range(6)]
    texts += [texts[0], texts[0], texts[1] + " more", texts[30].replace(" ", "  ", 1)]
    texts += [f"{text(60)} {phrase} {text(5)}", phrase, phrase.upper(), f"{text(9)} One, TWO three! {text(3)}"]
    # Made-up credentials for the test, none of them real.
    texts += [
        'x password = "hunter2hunter2" token: short secret:abcdefgh1 é API_KEY=\'k-1234567.89\'',
        f"é AKIA{'Q7' * 8} AKIA12 {'0af3' * 9} token={'9b' * 20} key Zx81kQpL0v7TnWs4Ry2MbE6uHd",
    ]
    texts += [None, None, "", " \t\n ", "ß", "a" * 1000, "the same line\n" * 60, text(20_000), "é b\x1cc <|endoftext|> IT'S 12"]
    return texts, phrase


@pytest.fixture(scope="session")
def items():
    """Benchmark items (item_id, text), among them a short one, a repeated one and one without words."""
    _, phrase = _texts()
    return [(5, phrase), (30, "one two three"), (30, "one two three"), (7, "..."), (8, None), (9, "words that no text has at all")]


@pytest.fixture(scope="session")
def texts():
    return dict(enumerate(_texts()[0]))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns that are NULL or have the names of the operators' own columns."""
    rows = [(i, t, None, "host" if i % 3 else None, None, "own", "own", "own", "own") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def folder(spark, docs, items):
    """The same rows as stored tables."""
    from barforge.session import scratch_path

    path = scratch_path(spark, "text-tests")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.fixture(scope="session")
def nothing(spark):
    """A folder whose documents and benchmark have no rows."""
    from barforge.session import scratch_path

    path = scratch_path(spark, "text-tests")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality long, toxic long").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture
def scratch_folder(spark):
    from barforge.session import scratch_path

    return scratch_path(spark, "text-tests")
