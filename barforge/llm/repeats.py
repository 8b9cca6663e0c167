"""Removal of long strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes has an anchor, the place in it where a hash of the
following bytes is least.  Equal strings have equal anchors at equal places, so
only texts around equal anchors can share such a string.  Where whole surroundings are
equal nothing needs to be compared.  The others are sorted by what follows the
anchor; neighbours in that order share the longest stretches, and with the bytes
before the anchor that tells which strings repeat.  Too many surroundings for one task are first dealt
into groups by longer and longer stretches that their strings have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.common import broadcast_if_small, free_name, store
from barforge.llm.simhash import groups_of
from barforge.llm.suffix_sort import common_prefix, common_suffix, deep_shallow_sort
from barforge.sources.tables import read_table

LENGTH = 200
GRAM = 32
# Texts are searched in parts of so many bytes, so that a place fits in the low bits of a hash.
PART = 1 << 22
PLACE_BITS = np.uint64(23)
# Different surroundings that are sorted at once, and how closely more of them are dealt in turn (see _dealt).
CROWD = 64
WIDTHS = (64, 16, 4, 1)


def anchors(raw: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash and place of each anchor of ``raw``, and the first and last start of the strings that have it."""
    for part in range(0, max(1, len(raw) - LENGTH + 1), PART):
        text = raw[part : part + PART + LENGTH - 1]
        n = len(text)
        if n < LENGTH:
            return
        words = np.lib.stride_tricks.as_strided(np.frombuffer(text + bytes(8), dtype=np.uint8), (n, 8), (1, 1)).copy().view("<u8")[:, 0]
        grams = n - GRAM + 1
        hashes = np.zeros(grams, dtype=np.uint64)
        for at in range(0, GRAM, 8):
            hashes = (hashes ^ words[at : at + grams]) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(31)
        # The place in the low bits decides between equal hashes: the first one is the anchor.
        least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(grams, dtype=np.uint64)
        reach, width = 1, LENGTH - GRAM + 1
        while reach < width:
            step = min(reach, width - reach)
            least = np.minimum(least[:-step], least[step:])
            reach += step
        place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        last = np.concatenate([first[1:] - 1, [len(place) - 1]])
        yield hashes[place[first]].view(np.int64), place[first] + part, first + part, last + part


def _surroundings(docs: DataFrame) -> DataFrame:
    """One row for each anchor of each document, with a hash of all bytes of its strings."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[] for _ in names]
            for document, text in zip(batch["document"].to_pylist(), batch["text"].to_pylist(), strict=True):
                raw = text.encode("utf-8", "replace")
                for anchor, place, first, last in anchors(raw):
                    around = [xxhash.xxh3_64_intdigest(raw[a : z + LENGTH]) for a, z in zip(first.tolist(), last.tolist(), strict=True)]
                    own = np.array(around, dtype=np.uint64).view(np.int64)
                    for column, values in zip(columns, (np.full(len(place), document), anchor, own, place, first, last), strict=True):
                        column.append(values)
            if columns[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names)

    names = ["document", "anchor", "around", "place", "first", "last"]
    return docs.select("document", "text").mapInArrow(find, ", ".join(f"{n} long" for n in names))


def repeated_starts(before: list[bytes], after: list[bytes]) -> list[list[tuple[int, int]]]:
    """Which strings around an anchor repeat, for different surroundings of equal anchors.

    ``before`` and ``after`` are the bytes on both sides.  The result has, for each, ranges
    of how many of a string's bytes stand before the anchor.
    """
    order = deep_shallow_sort(after)
    shared = [common_prefix(after[a], after[b]) for a, b in zip(order, order[1:], strict=False)]
    found: list[list[tuple[int, int]]] = [[] for _ in order]
    for i, x in enumerate(order):
        right = LENGTH
        for j in range(i, len(shared)):
            right = min(right, shared[j])
            if right + len(before[x]) < LENGTH:
                break
            y = order[j + 1]
            left = common_suffix(before[x], before[y])
            if left + right >= LENGTH:
                found[x].append((LENGTH - right, left))
                found[y].append((LENGTH - right, left))
    return found


def _texts_around(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes on both sides of the anchors in ``wanted``, taken from ``docs``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch["text"].to_pylist(), batch["wanted"].to_pylist(), strict=True):
                raw = text.encode("utf-8", "replace")
                for w in places:
                    sides = raw[w["first"] : w["place"]], raw[w["place"] : w["last"] + LENGTH]
                    rows.append((w["anchor"], w["around"], w["crowded"], *sides))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    names, kinds = ["anchor", "around", "crowded", "before", "after"], [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
    by_document = store(wanted.groupBy("document").agg(F.collect_list(F.struct("anchor", "around", "crowded", "place", "first", "last")).alias("wanted")), "wanted")
    # The lists grow with the texts, so they are never sent out whole.
    joined = docs.select("document", "text").join(by_document.hint("merge"), "document")
    return joined.select("text", "wanted").mapInArrow(cut, "anchor long, around long, crowded boolean, before binary, after binary")


def _sorted_repeats(texts: DataFrame) -> DataFrame:
    """(anchor, around, low, high) from sorting the surroundings of each ``crowd``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, anchor, around, before, after in groups_of(batches):
            found = repeated_starts(before.tolist(), after.tolist())
            rows = [(anchor[i], around[i], *span) for i, spans in enumerate(found) for span in set(spans)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["anchor", "around", "low", "high"])

    grouped = texts.select("crowd", "anchor", "around", "before", "after").repartition("crowd").sortWithinPartitions("crowd")
    return grouped.mapInArrow(compare, "anchor long, around long, low long, high long")


def _dealt(texts: DataFrame, width: int) -> DataFrame:
    """Each surrounding once for every range of ``width`` starts, cut to the bytes of the strings that start there.

    All strings of a range have a stretch in common, so only surroundings with the same stretch, one ``crowd``, can share any.
    """
    size = F.length("before")
    cells = texts.select("anchor", "around", "before", "after").withColumn("cell", F.explode(F.sequence(F.floor((LENGTH - F.length("after")) / width), F.floor(size / width)))).select(
        "*",
        F.greatest(LENGTH - F.length("after"), F.col("cell") * width).cast("int").alias("low"),
        F.least(size, F.col("cell") * width + width - 1).cast("int").alias("high"),
    )
    last = lambda n: F.substring("before", size - n + 1, n)
    inner = (F.col("cell") * width).cast("int")
    stretch = [last(inner), F.substring("after", F.lit(1), F.greatest(F.lit(0), LENGTH - inner - width + 1))]
    cut = {"before": last(F.col("high")), "after": F.substring("after", F.lit(1), LENGTH - F.col("low"))}
    return cells.select("anchor", "around", "low", "high", F.xxhash64("anchor", "cell", *stretch).alias("crowd"), *[c.alias(n) for n, c in cut.items()])


def _partial_repeats(texts: DataFrame) -> DataFrame:
    """(anchor, around, low, high) of the strings that repeat in ``texts``, whatever the size of a crowd.

    Where a crowd is too large, it is dealt into smaller ones.  Surroundings that are equal after that repeat as
    they are, and one of them goes on to be compared with the others.
    """
    found = _sorted_repeats(texts.filter("not crowded"))
    large = texts.filter("crowded")
    for width in WIDTHS:
        if large.isEmpty():
            break
        dealt = store(_dealt(large, width).withColumn("same", F.xxhash64("low", "high", "before", "after")), "dealt")
        equal = dealt.groupBy("crowd", "same").agg(F.count("*").alias("copies"), F.min(F.struct("anchor", "around")).alias("one"))
        equal = store(equal, "equal")
        copied = dealt.drop("before", "after").join(equal.filter("copies > 1").select("crowd", "same"), ["crowd", "same"], "left_semi")
        kinds = equal.groupBy("crowd").agg(F.count("*").alias("kinds")).filter("kinds > 1")
        ones = equal.join(kinds, "crowd").select("crowd", "same", "one.*", (F.col("kinds") > CROWD).alias("crowded"))
        left = store(dealt.join(ones, ["crowd", "same", "anchor", "around"]), "left")
        found = found.unionByName(copied.select("anchor", "around", "low", "high")).unionByName(_sorted_repeats(left.filter("not crowded")))
        large = left.filter("crowded")
    return found


def merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places in ascending ranges, none of which touch."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranges = [merge_ranges([(r["start"], r["end"]) for r in row]) for row in batch["spans"].to_pylist()]
        spans = pa.array([[{"start": a, "end": z} for a, z in row] for row in ranges], SPANS)
        yield pa.RecordBatch.from_arrays([batch["document"], spans], ["document", "spans"])


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(document, spans): byte ranges (start, end) of ``docs`` (document, text) covered by repeated strings; none touch."""
    every = store(_surroundings(docs), "surroundings")
    shared = every.groupBy("anchor").count().filter("count > 1").select("anchor")
    met = store(every.join(broadcast_if_small(store(shared, "shared")), "anchor"), "met")
    one = F.min(F.struct("document", "place", "first", "last")).alias("one")
    distinct = store(met.groupBy("anchor", "around").agg(F.count("*").alias("copies"), one), "distinct")
    crowds = distinct.groupBy("anchor").agg(F.count("*").alias("kinds")).filter("kinds > 1")
    wanted = distinct.join(crowds, "anchor").select("anchor", "around", (F.col("kinds") > CROWD).alias("crowded"), "one.*")
    texts = store(_texts_around(docs, wanted), "texts")
    partly = _partial_repeats(texts.withColumn("crowd", F.col("anchor")))
    ranges = partly.groupBy("anchor", "around").agg(F.collect_set(F.struct("low", "high")).alias("ranges"))
    repeated = distinct.join(ranges, ["anchor", "around"], "left").filter("copies > 1 or ranges is not null")
    repeated = store(repeated.select("anchor", "around", (F.col("copies") > 1).alias("whole"), "ranges"), "repeated")
    whole = F.array(F.struct(F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end")))
    parts = F.transform(
        "ranges", lambda r: F.struct((F.col("place") - r["high"]).alias("start"), (F.col("place") - r["low"] + LENGTH).alias("end"))
    )
    covered = met.join(repeated, ["anchor", "around"]).select("document", F.when(F.col("whole"), whole).otherwise(parts).alias("spans"))
    spans = covered.groupBy("document").agg(F.flatten(F.collect_set("spans")).alias("spans"))
    return spans.mapInArrow(_merged, "document long, spans array<struct<start: long, end: long>>")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_bytes``, the removed ``spans`` and the ``kept`` bytes of ``text``.

    A byte goes if any string of ``LENGTH`` bytes over it also starts somewhere else,
    in the same text or another one; every occurrence goes, the first too.
    ``spans`` are byte ranges (start, end), none of which touch.  Repeated rows are texts of
    their own, so nothing of a long one is kept.  NULL texts are empty.  The new columns
    replace columns of the same names.
    """
    key = free_name(docs, "document")
    text = F.coalesce("text", F.lit(""))
    rows = docs.withColumn(key, F.xxhash64(F.col("doc_id"), text))
    spans = repeated_spans(rows.select(F.col(key).alias("document"), text.alias("text")))
    kept = [c for c in docs.columns if c.lower() not in ("n_bytes", "spans", "kept")]
    span = T.StructType().add("start", T.LongType()).add("end", T.LongType())
    schema = T.StructType([docs.schema[c] for c in kept]).add("n_bytes", T.LongType()).add("spans", T.ArrayType(span)).add("kept", T.BinaryType())
    found = store(spans.withColumnRenamed("document", key), "spans").hint("merge")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, left = [], []
            for value, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                raw = (value or "").encode("utf-8", "replace")
                edges = [0, *(edge for s in spans or () for edge in (s["start"], s["end"])), len(raw)]
                sizes.append(len(raw))
                left.append(b"".join(raw[a:z] for a, z in zip(edges[::2], edges[1::2], strict=True)))
            spans = pa.array([row or [] for row in batch["spans"].to_pylist()], SPANS)
            new = [pa.array(sizes, pa.int64()), spans, pa.array(left, pa.binary())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *new], [*kept, "n_bytes", "spans", "kept"])

    return rows.select(*kept, key).join(found, key, "left").select(*kept, "spans").mapInArrow(apply, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is repeated text, and a digest of the rest."""
    found = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
