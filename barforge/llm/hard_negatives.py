"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Blocks of anchors are sent out and scored against all rows.  Each task keeps only the rows that
can still count, so few scores are shuffled.  These come back sorted by anchor and falling score: an iterator
over them opens a window at each positive and hands out the negatives as they pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.common import store
from barforge.sources.tables import read_table

BLOCK_BYTES = 32 << 20  # of anchors that are sent out at once
TILE = 1 << 22  # scores that a task holds at once
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_components(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """One row of ``floor(256 * x)`` for each vector, cut or filled with zeros to ``width`` (the longest by default)."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    longest = int(sizes.max(initial=0))
    width = longest if width is None else width
    table = np.zeros((len(sizes), max(longest, width)))
    table[np.arange(table.shape[1]) < sizes[:, None]] = np.floor(256 * values)
    return table[:, :width]


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers without rounding; those beyond 64 bits become the nearest 64-bit number."""
    norm = lambda table: np.sqrt((table * table).sum(axis=1).max(initial=0))
    largest = norm(left) * norm(right) * 1.01
    if largest < 1 << 24:  # the sums stay whole in single precision
        return (left.astype(np.float32) @ right.T.astype(np.float32)).astype(np.int64)
    if largest < 1 << 53:
        return (left @ right.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(left) @ whole(right.T), LEAST, MOST).astype(np.int64)


class Best:
    """The first ``keep`` rows, by falling score and then id, in each of the anchors' ranges of scores."""

    def __init__(self, low: np.ndarray, high: np.ndarray, keep: int):
        self.low, self.high, self.keep = low, high, keep
        self.least = low.copy()  # what a row must score to count in a range
        self.rows = [np.zeros(0, np.int64)] * 3  # anchor and range, score, id
        self.waiting: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        self.waiting.append((anchors, scores, ids))
        self.size += len(ids)
        if self.size > len(self.rows[0]) + (1 << 16):
            self.settle()

    def settle(self) -> None:
        if not self.waiting:
            return
        anchors, scores, ids = (np.concatenate(c) for c in zip(*self.waiting, strict=True))
        at, which = np.nonzero((scores[:, None] >= self.least[anchors]) & (scores[:, None] <= self.high[anchors]))
        ranges = anchors[at] * self.low.shape[1] + which
        ranges, scores, ids = (np.concatenate(c) for c in zip(self.rows, (ranges, scores[at], ids[at]), strict=True))
        order = np.lexsort((ids, ~scores, ranges))
        ranges = ranges[order]
        place = np.arange(len(ranges)) - np.searchsorted(ranges, ranges)
        first = place < self.keep
        self.rows = [ranges[first], scores[order][first], ids[order][first]]
        last = place == self.keep - 1
        self.least.reshape(-1)[ranges[last]] = scores[order][last]
        self.waiting, self.size = [], 0

    def found(self) -> list[np.ndarray]:
        """Anchor, score and id of every row that is in one of the ranges, once."""
        self.settle()
        rows = np.stack([self.rows[0] // self.low.shape[1], *self.rows[1:]])
        return list(np.unique(rows, axis=1))


def _scored(rows: DataFrame, anchors, low: np.ndarray, high: np.ndarray, keep: int, same_label: bool) -> DataFrame:
    """(anchor, score, id): each task's :class:`Best` rows of the anchors' label, or of all others."""
    sent = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (names, labels, table), low, high = sent.value
        best = Best(low, high, keep)
        for batch in batches:
            ids, row_labels = (batch[c].to_numpy(zero_copy_only=False) for c in ("vec_id", "label"))
            vectors = whole_components(batch["embedding"], table.shape[1])
            step = max(1, TILE // max(1, len(ids)))
            for start in range(0, len(names), step):
                part = slice(start, start + step)
                scores = exact_scores(table[part], vectors)
                fits = (scores >= best.least[part].min(axis=1)[:, None]) & (scores <= best.high[part].max(axis=1)[:, None])
                fits &= (labels[part][:, None] == row_labels) == same_label
                fits &= names[part][:, None] != ids
                at, which = np.nonzero(fits)
                best.add(at + start, scores[at, which], ids[which])
        at, scores, ids = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(names[at]), pa.array(scores), pa.array(ids)], ["anchor", "score", "id"])

    return rows.mapInArrow(score, "anchor long, score long, id long")


def _hand_out(negatives: int, percent: tuple[int, int]):
    """The iterator over sorted scores: it knows only the windows of the current anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []
        for batch in batches:
            out = []
            for anchor, score, negative, row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor != current:
                    current, windows = anchor, []
                if not negative:
                    windows.append([row, score, 0])
                    continue
                for window in windows:
                    positive, reached, given = window
                    if given < negatives and percent[0] * reached <= 100 * score <= percent[1] * reached:
                        window[2] += 1
                        out.append((anchor, positive, given + 1, row, reached, score))
            columns = zip(*out, strict=True) if out else [()] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return run


def usable(vectors: DataFrame) -> DataFrame:
    """The rows with an id, a label and a vector whose components are all finite numbers."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "label", "embedding").dropna().filter(finite)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)
) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best ``negatives`` of other labels.

    Both frames have ``vec_id, label, embedding``; see :func:`usable` for the rows that take part.  Scores are
    inner products of ``floor(256 * x)``, ties go to the smaller id, and a negative must
    score between ``percent`` of its positive's score.  Rows with the anchor's own id are not among its results.  Rows
    that repeat an id count each for themselves as results; as anchors, one of them does.
    Shorter vectors count as if they ended in zeros.  No rows or no anchors give no rows.
    """
    vectors, spark = store(usable(vectors), "vectors"), vectors.sparkSession
    one = F.min_by(F.struct("label", "embedding"), F.struct("label", F.hash("embedding"))).alias("one")
    anchors = store(usable(anchors).groupBy("vec_id").agg(one).select("vec_id", "one.*"), "anchors")
    size = anchors.agg(F.sum(8 * F.size("embedding") + 16 + 32 * positives)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    sorted_scores = None
    for block in range(blocks):
        part = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        names, labels = (part[c].to_numpy() for c in ("vec_id", "label"))
        if not len(names):
            continue
        table = (names, labels, whole_components(part["embedding"].combine_chunks()))
        shape = (len(names), 1)
        same = _scored(vectors, table, np.full(shape, LEAST), np.full(shape, MOST), positives, True)
        best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
        same = store(same.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= positives), "positives")
        reached = same.select("anchor", "place", "score").toArrow()
        # Ranges without a positive stay empty.
        low, high = np.full((len(names), positives), MOST), np.full((len(names), positives), LEAST)
        order = np.argsort(names)
        at = order[np.searchsorted(names, reached["anchor"].to_numpy(), sorter=order)]
        for anchor, place, score in zip(at.tolist(), reached["place"].to_pylist(), reached["score"].to_pylist(), strict=True):
            low[anchor, place - 1], high[anchor, place - 1] = -(-percent[0] * score // 100), percent[1] * score // 100
        others = _scored(vectors, table, low, high, negatives, False)
        scores = same.select("anchor", "score", F.lit(False).alias("negative"), "id").unionByName(others.withColumn("negative", F.lit(True)))
        scores = store(scores, "scores")
        sorted_scores = scores if sorted_scores is None else sorted_scores.unionByName(scores)
    if sorted_scores is None:
        sorted_scores = spark.createDataFrame([], "anchor long, score long, negative boolean, id long")
    in_order = sorted_scores.repartition("anchor").sortWithinPartitions("anchor", F.desc("score"), "negative", "id")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return in_order.mapInArrow(_hand_out(negatives, percent), schema)


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for one row in a hundred of ``embeddings``, where one label in seven is moved to the next."""
    rows = read_table(spark, tables_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = rows.select("vec_id", moved.alias("label"), "embedding")
    return hard_negatives(vectors, vectors.filter("vec_id % 100 = 0"))
