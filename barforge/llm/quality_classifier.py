"""Document quality by attention over passages.

Every passage of a document is encoded by how often each pair of neighbouring
byte kinds occurs in it.  Labels exist for documents only, so the model learns
from them which passages matter: a gated attention layer weighs the passages,
and the weighted mean of their encodings decides the score.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.common import id_bucket, labelled_sample, training_part
from barforge.sources.tables import read_table

PASSAGE_BYTES = 512
HIDDEN = 12
TEXTS_AT_ONCE = 64
# One kind of byte per group; small and capital letters, digits and the rest have kinds of their own.
BYTE_GROUPS = [b"aeiou", b"\n", b" \t\r", b".", b",;:", b"!?", b"#*$%&", b"|<>", b"\"'()[]{}", b"-_/=+@~^\\`"]


def _byte_kinds() -> np.ndarray:
    kinds = np.full(256, len(BYTE_GROUPS) + 3, dtype=np.int64)
    kinds[ord("a") : ord("z") + 1] = len(BYTE_GROUPS)
    kinds[ord("A") : ord("Z") + 1] = len(BYTE_GROUPS) + 1
    kinds[ord("0") : ord("9") + 1] = len(BYTE_GROUPS) + 2
    for kind, group in enumerate(BYTE_GROUPS):
        kinds[list(group)] = kind
    return kinds


KINDS = _byte_kinds()
N_KINDS = len(BYTE_GROUPS) + 4
# Pairs of kinds, the share of text that repeats within the passage, and how full the passage is.
WIDTH = N_KINDS * N_KINDS + 2


def encode_passages(text: str | None) -> np.ndarray:
    """One row of ``WIDTH`` numbers for each passage of ``PASSAGE_BYTES`` bytes; NULL and empty texts have one empty passage."""
    raw = (text or "").encode("utf-8", "replace")
    kinds = KINDS[np.frombuffer(raw or b" ", dtype=np.uint8)]
    passage = np.arange(len(kinds) - 1) // PASSAGE_BYTES
    n = int(passage[-1]) + 1 if len(passage) else 1
    cells = passage * N_KINDS**2 + kinds[:-1] * N_KINDS + kinds[1:]
    encoded = np.zeros((n, WIDTH), dtype=np.float32)
    counts = np.bincount(cells, minlength=n * N_KINDS**2).reshape(n, -1)
    encoded[:, :-2] = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))
    for i in range(n):
        piece = raw[i * PASSAGE_BYTES : (i + 1) * PASSAGE_BYTES]
        encoded[i, -2] = len(zlib.compress(piece, 1)) / (len(piece) + 20)
        encoded[i, -1] = len(piece) / PASSAGE_BYTES
    return encoded


@dataclass(frozen=True)
class AttentionModel:
    """``gate`` and ``view`` weigh passages, ``focus`` turns them into one attention value, ``out`` scores the mean."""

    view: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    out: np.ndarray
    bias: float

    def score(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of documents whose passages begin at ``starts``."""
        return _forward(self, passages, starts)[-1]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def _forward(m: AttentionModel, x: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    sizes = np.diff([*starts, len(x)])
    t, g = np.tanh(x @ m.view), _sigmoid(x @ m.gate)
    raw = (t * g) @ m.focus
    weight = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
    weight /= np.repeat(np.add.reduceat(weight, starts), sizes)
    mean = np.add.reduceat(weight[:, None] * x, starts, axis=0)
    return t, g, weight, mean, _sigmoid(mean @ m.out + m.bias)


def fit_attention(bags: list[np.ndarray], labels: np.ndarray, steps: int = 200, rate: float = 0.04) -> AttentionModel:
    """Gradient descent (Adam) on the log loss; the same bags always give the same model.

    Without bags of both classes every document scores the share of good ones (0.5 without any).
    """
    rng = np.random.default_rng(0)
    share = float(np.mean(labels)) if len(labels) else 0.5
    shapes = [(WIDTH, HIDDEN), (WIDTH, HIDDEN), (HIDDEN,), (WIDTH,), ()]
    values = [rng.normal(0, 0.1, s).astype(np.float32) if len(s) else np.zeros((), np.float32) for s in shapes]
    if share in (0.0, 1.0) or not len(labels):
        limits = np.clip(share, 0.001, 0.999)
        return AttentionModel(*(v * 0 for v in values[:4]), float(np.log(limits / (1 - limits))))
    x = np.concatenate(bags)
    sizes = np.array([len(b) for b in bags])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    first, second = [v * 0 for v in values], [v * 0 for v in values]
    for step in range(1, steps + 1):
        m = AttentionModel(*values[:4], float(values[4]))
        t, g, weight, mean, p = _forward(m, x, starts)
        error = ((p - labels) / len(labels)).astype(np.float32)
        d_raw = weight * ((x - np.repeat(mean, sizes, axis=0)) @ m.out) * np.repeat(error, sizes)
        d_t, d_g = np.outer(d_raw, m.focus) * g * (1 - t * t), np.outer(d_raw, m.focus) * t * g * (1 - g)
        slopes = [x.T @ d_t, x.T @ d_g, (t * g).T @ d_raw, mean.T @ error, error.sum()]
        for i, slope in enumerate(slopes):
            slope = slope + 1e-5 * values[i]
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope * slope
            values[i] = values[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return AttentionModel(*values[:4], float(values[4]))


def score_texts(texts: Iterable[str | None], model: AttentionModel) -> np.ndarray:
    bags = [encode_passages(t) for t in texts]
    return model.score(np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))


def fit_quality(sample: DataFrame) -> AttentionModel:
    """Learn from all passages of ``sample`` (text, label 1 for good); see ``labelled_sample`` for its bound.

    Passages are encoded on the executors.
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: encode_passages(text).astype(np.float16).tobytes())

    rows = sample.select(encode("text").alias("bag"), "label", F.xxhash64("text").alias("at")).collect()
    rows.sort(key=lambda r: (r["at"], r["label"]))
    bags = [np.frombuffer(r["bag"], dtype=np.float16).reshape(-1, WIDTH).astype(np.float32) for r in rows]
    return fit_attention(bags, np.array([r["label"] for r in rows]))


def score_quality(docs: DataFrame, model: AttentionModel, column: str = "score") -> DataFrame:
    """``docs`` with the quality of ``text``, 0 to 1, in ``column``, which replaces a column of that name.

    One row for each row of ``docs``; NULL and empty texts count as one empty passage.
    """

    @F.pandas_udf("double")
    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            scores = [score_texts(texts[at : at + TEXTS_AT_ONCE], model) for at in range(0, len(texts), TEXTS_AT_ONCE)]
            yield pd.Series(np.concatenate(scores) if scores else [], dtype=float)

    return docs.withColumn(column, score("text"))


def document_quality(spark: SparkSession, tables_dir: str, per_class: int = 1500, threshold: float = 0.7) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out quarter.

    At most ``per_class`` documents of each class are learned from.
    """
    documents = read_table(spark, tables_dir, "documents")
    train = training_part(read_table(spark, tables_dir, "labels"), 4, 2)
    model = fit_quality(labelled_sample(documents, train, "quality", per_class))
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id",
        (id_bucket(F.col("doc_id"), 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
