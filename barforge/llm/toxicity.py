"""Toxicity by a weighted lexicon.

Text is folded first: case, accents, look-alike letters of other scripts and
digits that stand for letters all become one plain letter.  Word stems are then
found in one pass of an Aho-Corasick automaton, phrases known to be harmless
cancel the stems inside them, and the sum of the weights is set against the
length of the text.

The lexicon is learned from labelled documents: a stem's weight is the logarithm
of how much more often toxic documents hold it than clean ones.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.common import free_name, id_bucket, labelled_sample, store, training_part
from barforge.sources.tables import read_table

# Letters of other scripts that look like Latin ones, and digits used for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t",
    "у": "y", "х": "x", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "l": "i",
}
STEM_LENGTHS = range(4, 9)
# Shorter words begin too many others to be stems.  They count as a whole, with the space after them.
WORD_LENGTHS = range(2, 4)


class _Folds(dict):
    """What each code point becomes, worked out when it first occurs."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFKD", unicodedata.normalize("NFKD", chr(code)).lower())
        self[code] = "".join(self._letter(c) for c in plain)
        return self[code]

    @staticmethod
    def _letter(char: str) -> str:
        if unicodedata.combining(char):
            return ""
        char = LOOK_ALIKES.get(char, char)
        return char if char.isalnum() or unicodedata.category(char)[0] == "M" else " "


FOLD = _Folds()


def fold(text: str) -> str:
    """``text`` in plain small letters without accents; what is neither letter, mark nor digit becomes a space."""
    return text.translate(FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Weighted stems, harmless phrases, and the three terms of the final score."""

    stems: tuple[tuple[str, float], ...] = ()
    exceptions: tuple[str, ...] = ()
    terms: tuple[float, float, float] = (-20.0, 0.0, 0.0)


@lru_cache(maxsize=4)
def _automaton(lexicon: Lexicon) -> ahocorasick.Automaton | None:
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.stems:
        found.add_word(f" {stem}", (len(stem) + 1, weight))
    for phrase in lexicon.exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 2, None))
    if not len(found):
        return None
    found.make_automaton()
    return found


def matches(text: str, lexicon: Lexicon) -> list[tuple[int, float]]:
    """Start and weight of every stem in ``text`` that no exception covers; the heaviest at each place."""
    automaton = _automaton(lexicon)
    if automaton is None:
        return []
    best: dict[int, float] = {}
    harmless: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(f" {fold(text)} "):
        start = end - length + 1
        if weight is None:
            harmless.append((start, end - 1))
        elif weight > best.get(start, 0.0):
            best[start] = weight
    return [(s, w) for s, w in sorted(best.items()) if not any(a <= s < b for a, b in harmless)]


def _evidence(text: str, lexicon: Lexicon) -> tuple[float, float]:
    """The logarithms of the summed weight and of the weight per hundred words."""
    total = sum(w for _, w in matches(text, lexicon))
    return (math.log1p(total), math.log1p(100 * total / (text.count(" ") + 1))) if total else (0.0, 0.0)


def toxicity(text: str | None, lexicon: Lexicon) -> float:
    """From 0 to 1.  NULL and empty texts have no match and get the score of such texts."""
    total, density = _evidence(text or "", lexicon)
    a, b, c = lexicon.terms
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, a + b * total + c * density))))


def _count_by_label(sample: DataFrame, of_text) -> DataFrame:
    """In how many toxic and clean documents each term of ``of_text(text)`` occurs, and in how varied places.

    ``of_text`` gives terms with the words after them.  ``places`` has one of 64
    bits set for each such word in toxic documents: a term that is frequent only
    through copies of a text, or of a passage, keeps few bits.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, places = {0.0: Counter(), 1.0: Counter()}, Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
                found = of_text(text)
                seen[label].update(found.keys())
                if label:
                    for term, after in found.items():
                        places[term] |= 1 << crc32(after.encode()) % 63
            terms = list(seen[0.0] | seen[1.0])
            columns = [terms, *([seen[label][t] for t in terms] for label in (1.0, 0.0)), [places[t] for t in terms]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    names, kinds = ["term", "toxic", "clean", "places"], [pa.string(), pa.int64(), pa.int64(), pa.int64()]
    counted = sample.mapInArrow(count, "term string, toxic long, clean long, places long")
    return counted.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_count(F.bit_or("places")).alias("places")
    )


def _stems_of(text: str) -> dict[str, str]:
    words = fold(text).split()
    after = dict(zip(words, [*words[1:], ""], strict=True))
    stems = {word[:n]: then for word, then in after.items() for n in STEM_LENGTHS if len(word) >= n}
    return stems | {f"{word} ": then for word, then in after.items() if len(word) in WORD_LENGTHS}


def _choose_stems(counts: dict[str, tuple[int, float]]) -> list[tuple[str, float]]:
    """Leave out a stem when one letter more says the same, and any that a shorter chosen stem stands for."""
    longer: dict[str, int] = {}
    for stem, (toxic, _) in counts.items():
        longer[stem[:-1]] = max(longer.get(stem[:-1], 0), toxic)
    chosen: dict[str, float] = {}
    for stem in sorted(counts, key=lambda s: (len(s), s)):
        toxic, weight = counts[stem]
        shorter = max((chosen.get(stem[:n], 0.0) for n in range(len(stem))), default=0.0)
        if longer.get(stem, 0) < 0.95 * toxic and shorter < weight - 0.5:
            chosen[stem] = weight
    return sorted(chosen.items())


def fit_lexicon(sample: DataFrame, min_docs: int = 5, min_weight: float = 2.5, max_stems: int = 5000) -> Lexicon:
    """Learn a lexicon from ``sample`` (text, label 1 for toxic); see ``labelled_sample`` for its bound.

    A stem counts from ``min_docs`` toxic documents on, if the words that follow
    it are at least half as varied as in unrelated documents, and if its weight
    less one standard error is at least ``min_weight``.

    Only the ``max_stems`` heaviest stems and two numbers for each document of
    the sample reach the driver.  Without labels of both classes the lexicon is
    empty and every score is near 0.
    """
    sample = store(sample, "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    n_clean, n_toxic = sizes.get(0.0, 0), sizes.get(1.0, 0)
    if not n_clean or not n_toxic:
        return Lexicon()
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    varied = 63 * (1 - F.exp(-F.col("toxic") / 63))
    rows = (
        _count_by_label(sample, _stems_of)
        .filter((F.col("toxic") >= min_docs) & (F.col("places") >= 0.5 * varied))
        .withColumn("weight", weight)
        .filter(F.col("weight") - F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5)) >= min_weight)
        .orderBy(F.desc("weight"), F.desc("toxic"), "term")
        .limit(max_stems)
        .collect()
    )
    stems = Lexicon(stems=tuple(_choose_stems({r["term"]: (r["toxic"], r["weight"]) for r in rows})))

    def phrases(text: str) -> dict[str, str]:
        folded, found = f" {fold(text)} ", {}
        for start, _ in matches(text, stems):
            words = folded[start : start + 80].split()[:2]
            found |= {words[0]: "", " ".join(words): ""}
        return found

    harmless = (
        _count_by_label(sample, phrases)
        .filter((F.col("clean") >= min_docs) & (F.col("toxic") / n_toxic < F.col("clean") / n_clean))
        .orderBy(F.desc("clean"), "term")
        .limit(max_stems)
        .collect()
    )
    lexicon = Lexicon(stems.stems, tuple(sorted(r["term"] for r in harmless)))

    @F.pandas_udf("total double, density double")
    def evidence(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_evidence(t, lexicon) for t in texts], columns=["total", "density"])

    points = sample.select(evidence("text").alias("e"), "label").select("e.total", "e.density", "label").collect()
    return Lexicon(lexicon.stems, lexicon.exceptions, _fit_terms(np.array(points, dtype=float)))


def _fit_terms(points: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on the two logarithms, each class with half the weight, by Newton's method."""
    x = np.column_stack([np.ones(len(points)), points[:, :2]])
    y = points[:, 2]
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum()) * len(y)
    terms = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ terms))
        slope = x.T @ (weight * (y - p)) - terms
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(3)
        terms += np.linalg.solve(bend, slope)
    return tuple(float(t) for t in terms)


def score_toxicity(docs: DataFrame, lexicon: Lexicon, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity of ``text`` in ``column``, which replaces a column of that name.

    One row for each row of ``docs``, repeated ones included; NULL and empty
    texts score as texts without a match.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([toxicity(t, lexicon) for t in texts], dtype=float)

    return docs.withColumn(column, score("text"))


def _lexicon_for(documents: DataFrame, labels: DataFrame, per_class: int) -> Lexicon:
    train = training_part(labels, 4, 2)
    return fit_lexicon(labelled_sample(documents, train, "toxic", per_class))


def document_toxicity(spark: SparkSession, tables_dir: str, per_class: int = 6000, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, with a lexicon from labelled documents outside the held-out quarter.

    At most ``per_class`` documents of each class are learned from.
    """
    documents = read_table(spark, tables_dir, "documents")
    lexicon = _lexicon_for(documents, read_table(spark, tables_dir, "labels"), per_class)
    scored = score_toxicity(documents.select("doc_id", "text"), lexicon)
    return scored.select(
        "doc_id",
        (id_bucket(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str, per_class: int = 6000, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, with their columns as they were."""
    lexicon = _lexicon_for(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), per_class)
    column = free_name(docs, "toxicity")
    return score_toxicity(docs, lexicon, column).filter(F.col(column) < threshold).drop(column)
