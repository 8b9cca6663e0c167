"""Language by cross-parsing.

Each language has a suffix automaton of labelled text.  A new text is cut into
phrases, every one the longest piece that occurs in that text, and the language
that needs the fewest phrases for each letter wins.

The automata are stored as tables of numbers, so that thousands of passages are
parsed side by side, one character of each at a time.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.common import free_name, id_bucket
from barforge.sources.tables import read_table

PASSAGE = 256
LETTER = re.compile(r"[^\W\d_]")


def letters_of(text: str | None) -> np.ndarray:
    """Code points of the small letters of ``text``, with one space for whatever stands between words."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    known = SMALL[np.minimum(points, len(SMALL) - 1)]
    points = np.where(known, points, 32)
    return points[(points != 32) | np.concatenate([[True], points[:-1] != 32])] if len(points) else points


# Which code points are letters.
SMALL = np.array([unicodedata.category(chr(c))[0] in "LM" for c in range(0x110000)])


def spread_letters(text: str, share: int, passages: int = 8) -> np.ndarray:
    """The letters of ``text``; if there are more than ``share``, that many in passages from its start to its end."""
    points = letters_of(text)
    if len(points) <= share:
        return points
    size = max(1, share // passages)
    starts = np.linspace(0, len(points) - size, passages).astype(np.int64)
    return np.concatenate([np.append(points[at : at + size], 32) for at in starts])


@dataclass(frozen=True)
class Automaton:
    """The moves of all states in one row.

    The move of a state by a letter is at ``base[state] + letter`` if ``owner`` has the state there.
    ``start`` has the moves of state 0.
    """

    base: np.ndarray
    owner: np.ndarray
    to: np.ndarray
    start: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` numbers the letters; ``steps[i]`` is the automaton of ``languages[i]``.

    The last of ``codes`` is for letters past them, which no language has.
    """

    languages: tuple[str, ...]
    codes: np.ndarray
    steps: tuple[Automaton, ...]

    def encode(self, text: str | None) -> np.ndarray:
        points = letters_of(text)
        return self.codes[np.minimum(points, len(self.codes) - 1)]

    def phrases(self, passages: np.ndarray, lengths: np.ndarray, language: int) -> np.ndarray:
        """Phrases that each row of ``passages`` needs; rows are sorted by length, longest first."""
        steps = self.steps[language]
        state, count = np.zeros(len(passages), dtype=np.int64), np.ones(len(passages), dtype=np.int64)
        active = np.searchsorted(-lengths, -np.arange(passages.shape[1]), side="left")
        for at, n in enumerate(active):
            if not n:
                break
            letter = passages[:n, at]
            place = steps.base[state[:n]] + letter
            known = steps.owner[place] == state[:n]
            count[:n] += ~known
            state[:n] = np.where(known, steps.to[place], steps.start[letter])
        return count


def suffix_automaton(codes: np.ndarray, width: int) -> Automaton:
    """Every piece of ``codes`` leads from state 0 to a state; a letter that can't follow starts again from there.

    Letters are below ``width``.
    """
    follow, link, length, last = [{}], [-1], [0], 0
    for c in codes.tolist():
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and c not in follow[at]:
            follow[at][c] = new
            at = link[at]
        if at >= 0:
            to = follow[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                split = len(follow)
                follow.append(dict(follow[to]))
                link.append(link[to])
                length.append(length[at] + 1)
                link[to] = link[new] = split
                while at >= 0 and follow[at].get(c) == to:
                    follow[at][c] = split
                    at = link[at]
        last = new
    return _packed(follow, width)


def _packed(follow: list[dict[int, int]], width: int) -> Automaton:
    """Lay the moves of all states into one row so that no two share a place."""
    total = sum(map(len, follow))
    taken, base, at = bytearray(2 * total + width), np.zeros(len(follow), dtype=np.int64), 0
    for state in sorted((s for s, moves in enumerate(follow) if len(moves) > 1), key=lambda s: -len(follow[s])):
        for _ in range(100):
            if not any(taken[at + c] for c in follow[state]):
                break
            at = (at + 7919) % (2 * total)
        else:
            at = len(taken)
            taken.extend(bytes(width))
        base[state] = at
        for c in follow[state]:
            taken[at + c] = 1
    single = [s for s, moves in enumerate(follow) if len(moves) == 1]
    free = np.flatnonzero(np.frombuffer(taken, dtype=np.uint8)[width:] == 0)[: len(single)] + width
    base[single] = free - np.array([next(iter(follow[s])) for s in single], dtype=np.int64)
    states = np.repeat(np.arange(len(follow)), [len(moves) for moves in follow])
    letters = np.fromiter((c for moves in follow for c in moves), np.int64, total)
    owner, to = np.full(len(taken) + width, -1, dtype=np.int32), np.zeros(len(taken) + width, dtype=np.int32)
    owner[base[states] + letters] = states
    to[base[states] + letters] = np.fromiter((n for moves in follow for n in moves.values()), np.int64, total)
    return Automaton(base.astype(np.int32), owner, to, np.array([follow[0].get(c, 0) for c in range(width)], dtype=np.int32))


def fit_languages(docs: DataFrame, per_language: int = 100, letters: int = 200_000) -> LanguageModel:
    """Build the automata from ``docs`` (doc_id, text, lang); rows without lang or text teach nothing.

    For each language, ``per_language`` documents, those with the smallest hashes of
    their ids, give their whole texts, or passages from all over them where they are longer than an
    equal share of its ``letters``.  These bounds hold for any input size.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("lang", "doc_id").withColumn("place", F.row_number().over(order)).filter(F.col("place") <= per_language)
    chosen = chosen.select(F.col("lang").alias("chosen_lang"), F.col("doc_id").alias("chosen_id"))
    same = (F.col("doc_id") == F.col("chosen_id")) & (F.col("lang") == F.col("chosen_lang"))
    rows = known.join(F.broadcast(chosen), same, "left_semi").select("lang", "doc_id", "text")
    texts: dict[str, list[np.ndarray]] = defaultdict(list)
    share = letters // per_language

    @F.pandas_udf("binary")
    def taught(series: pd.Series) -> pd.Series:
        return pd.Series([spread_letters(t, share).astype(np.uint32).tobytes() for t in series], dtype=object)

    taught_rows = rows.select("lang", "doc_id", taught("text").alias("points")).collect()
    for r in sorted(taught_rows, key=lambda r: (r["lang"], r["doc_id"], r["points"])):
        texts[r["lang"]].append(np.frombuffer(r["points"], dtype=np.uint32))
    joined = {k: np.concatenate([np.append(t, 32) for t in v]).astype(np.int64) for k, v in texts.items()}
    joined = {k: v for k, v in joined.items() if (v != 32).any()}
    points = np.unique(np.concatenate([[32], *joined.values()])).astype(np.int64)
    codes = np.ones(points[-1] + 2, dtype=np.int64)
    codes[points] = [0, *range(2, len(points) + 1)]
    steps = tuple(suffix_automaton(codes[t], len(points) + 1) for t in joined.values())
    return LanguageModel(tuple(joined), codes, steps)


def predict(texts: list[str | None], model: LanguageModel) -> tuple[list[str], list[float]]:
    """Language and score of each text: ``und`` and 0 for those without a letter.

    The score is the winner's share when each language counts with the inverse
    square of its phrases.  Equal counts go to the language first in the alphabet.
    """
    encoded = [model.encode(t) for t in texts]
    pieces = [(i, e[at : at + PASSAGE]) for i, e in enumerate(encoded) for at in range(0, len(e), PASSAGE)]
    pieces.sort(key=lambda p: -len(p[1]))
    lengths = np.array([len(p) for _, p in pieces])
    rows = np.zeros((len(pieces), PASSAGE), dtype=np.int64)
    for row, (_, piece) in zip(rows, pieces, strict=True):
        row[: len(piece)] = piece
    owner = np.array([i for i, _ in pieces], dtype=np.int64)
    needed = np.array([np.bincount(owner, model.phrases(rows, lengths, k), len(texts)) for k in range(len(model.languages))])
    names, scores = [], []
    for i, text in enumerate(texts):
        if not model.languages or not LETTER.search(text or ""):
            names.append("und")
            scores.append(0.0)
        else:
            weight = np.maximum(needed[:, i], 1.0) ** -2
            names.append(model.languages[int(np.argmax(weight))])
            scores.append(float(weight.max() / weight.sum()))
    return names, scores


def identify_language(docs: DataFrame, model: LanguageModel, column: str = "language", texts_at_once: int = 500) -> DataFrame:
    """``docs`` with a struct of ``lang_pred`` and ``score`` in ``column``, which replaces a column of that name."""

    @F.pandas_udf("lang_pred string, score double")
    def languages(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in series:
            parts = [predict(batch[at : at + texts_at_once].tolist(), model) for at in range(0, len(batch), texts_at_once)]
            yield pd.DataFrame({"lang_pred": [x for p in parts for x in p[0]], "score": [x for p in parts for x in p[1]]})

    return docs.withColumn(column, languages("text"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled languages outside the held-out fifth."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_languages(documents.filter(id_bucket(F.col("doc_id"), 5) != 0))
    column = free_name(documents, "language")
    return identify_language(documents.select("doc_id", "text"), model, column).select(
        "doc_id", (id_bucket(F.col("doc_id"), 5) == 0).alias("held_out"), f"{column}.lang_pred", f"{column}.score"
    )
