"""Near-duplicates by SimHash fingerprints and pivot distance tables.

The 64 bits of a fingerprint say, for each bit, whether most shingles of the text
have it set in their hash, so that similar texts have fingerprints with few
different bits.

Pairs within a few bits are found through their distances to reference
fingerprints, the pivots.  Distances obey the triangle inequality: when two
fingerprints differ in ``k`` bits, their distances to a pivot differ by ``k`` at
most.  Measured on a slice of the bits that is equal in both, they don't differ at
all.  With two slices more than the allowed number of bits, every close pair
has two equal slices, so fingerprints meet where their distances on two slices
to all pivots agree.  There, pairs whose distances over all bits differ too much
for any pivot are discarded, and the rest are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.common import broadcast_if_small, document_key, free_name, store
from barforge.llm.components import connected_components
from barforge.sources.tables import read_table

SEED = 42
N_PIVOTS = 24
# Rows of one meeting place that a task compares with each other at once.
BLOCK = 2048
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
SPACES = {c: " " for c in range(9, 14)}


def words_of(text: str | None) -> list[str]:
    """Words between ASCII white space, with A to Z in lower case."""
    return [w for w in (text or "").translate(CAPITALS | SPACES).split(" ") if w]


def fingerprint(text: str | None, size: int = 3) -> int:
    """SimHash over ``size``-word shingles, repeats included; fewer words are one shingle, no words give 0."""
    words = words_of(text)
    if not words:
        return 0
    shingles = [" ".join(words)] if len(words) < size else map(" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.array([xxhash.xxh64_intdigest(s.encode("utf-8", "replace"), SEED) for s in shingles], dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536].astype(">u8").view(np.uint8)
        ones += np.unpackbits(part).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, column: str = "fingerprint", size: int = 3) -> DataFrame:
    """``docs`` with the fingerprint of ``text`` as a signed 64-bit number in ``column``."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, size) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.withColumn(column, of("text"))


def pivots(n: int = N_PIVOTS) -> np.ndarray:
    """Reference fingerprints, random but always the same."""
    return np.random.default_rng(SEED).integers(0, 2**64, n, dtype=np.uint64)


def slices(max_bits: int) -> np.ndarray:
    """``max_bits + 2`` masks that share out the 64 bits."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    return np.array([sum(1 << b for b in range(a, z)) for a, z in zip(edges, edges[1:], strict=False)], dtype=np.uint64)


def distances(prints: np.ndarray, to: np.ndarray, mask: int = 2**64 - 1) -> np.ndarray:
    """The pivot distance table: differing bits within ``mask`` between each fingerprint and each pivot."""
    return np.bitwise_count((prints[:, None] ^ to[None, :]) & np.uint64(mask))


def meeting_places(prints: np.ndarray, to: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint one key for every two slices: its distances to the pivots there."""
    mix = np.random.default_rng(SEED + 1).integers(0, 2**64, (max_bits + 2, len(to)), dtype=np.uint64) | np.uint64(1)
    tables = [
        (distances(prints, to, mask).astype(np.uint64) * row).sum(axis=1, dtype=np.uint64)
        for mask, row in zip(slices(max_bits), mix, strict=True)
    ]
    pairs = combinations(range(max_bits + 2), 2)
    return np.stack([tables[a] * np.uint64(2 * k + 3) + (tables[b] ^ (tables[b] >> np.uint64(29))) for k, (a, b) in enumerate(pairs)], 1)


def link_block(left: np.ndarray, right: np.ndarray, to: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all fingerprints of two sets that belong together, at most one for each of them.

    Two fingerprints that are close to the same one need no link of their own.
    """
    a, b = distances(left, to).astype(np.int8), distances(right, to).astype(np.int8)
    near = np.ones((len(left), len(right)), dtype=bool)
    for k in range(len(to)):
        near &= np.abs(a[:, k, None] - b[None, :, k]) <= max_bits
    i, j = np.nonzero(near)
    close = np.bitwise_count(left[i] ^ right[j]) <= max_bits
    return _forest(left[i[close]], right[j[close]])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first links that join what was not joined before."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        if x != y and (p := root(x)) != (q := root(y)):
            parent[p] = q
            kept.append((x, y))
    out = np.array(kept, dtype=np.uint64).reshape(-1, 2)
    return out[:, 0], out[:, 1]


def close_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join the distinct ``fingerprint`` values of ``prints`` at ``max_bits`` bits or fewer.

    Not every close pair has a link, but its two fingerprints are always
    connected.  A place where many fingerprints meet is cut into blocks, and every
    pair of blocks is a piece of work of its own.
    """
    to = pivots()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False).view(np.uint64)
            keys = meeting_places(own, to, max_bits)
            columns = [keys.reshape(-1).view(np.int64), np.repeat(own, keys.shape[1]).view(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "fingerprint"])

    met = store(prints.select("fingerprint").mapInArrow(places, "place long, fingerprint long"), "meeting-places")
    crowds = met.groupBy("place").count().filter("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    placed = met.join(crowds, "place").select(
        "place", "fingerprint", blocks.alias("blocks"), F.pmod(F.xxhash64("fingerprint"), blocks).cast("int").alias("block")
    )
    # Block i works with every block j from i on; its rows go to each of these pieces of work.
    pieces = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least(other, F.col("block")).alias("i"), F.greatest(other, F.col("block")).alias("j")),
    )
    dealt = placed.select("place", "fingerprint", "block", F.explode(pieces).alias("piece"))
    work = dealt.select(F.xxhash64("place", "piece.i", "piece.j").alias("work"), "fingerprint", (F.col("block") == F.col("piece.i")).alias("left"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups_of(batches):
            own, left = group[1].view(np.uint64), group[2].astype(bool)
            a, b = link_block(own[left], own if left.all() else own[~left], to, max_bits)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return work.repartition("work").sortWithinPartitions("work").mapInArrow(link, "a long, b long").distinct()


def groups_of(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Rows with equal first columns together, over the ends of batches too."""
    rest: list[np.ndarray] | None = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if rest is not None:
            columns = [np.concatenate(pair) for pair in zip(rest, columns, strict=True)]
        if not len(columns[0]):
            continue
        edges = [0, *(np.flatnonzero(np.diff(columns[0])) + 1).tolist()]
        for start, end in zip(edges, edges[1:], strict=False):
            if end - start > 1:
                yield [c[start:end] for c in columns]
        rest = [c[edges[-1] :] for c in columns]
    if rest is not None and len(rest[0]) > 1:
        yield rest


def near_duplicates(docs: DataFrame, max_bits: int = 3, size: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fingerprint, component_id) and the columns ``keep`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of
    ``max_bits`` differing bits or fewer.  NULL, empty and blank texts have
    fingerprint 0 and link like any other; rows with a NULL id keep it, and their
    component is NULL only if no linked row has an id.
    """
    prints = store(fingerprints(docs.select("doc_id", "text", *keep), size=size).drop("text"), "fingerprints")
    smallest = store(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    members = connected_components(close_links(smallest, max_bits)).withColumnRenamed("node", "fingerprint")
    named = smallest.join(members, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = store(named.join(firsts, "component").select("fingerprint", "component_id"), "components")
    return prints.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id", *keep)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint, as 16 hex digits, and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, max_bits: int = 3, size: int = 3) -> DataFrame:
    """One row of each near-duplicate group: one with the smallest ``doc_id``.

    Of rows that repeat this id within the group a single one stays.  Rows without an id all stay.
    """
    key = free_name(docs, "document")
    keyed = docs.filter("doc_id is not null").withColumn(key, document_key())
    first = near_duplicates(keyed, max_bits, size, (key,)).filter("doc_id = component_id")
    rows = first.groupBy("component_id", key).agg(F.count("*").alias("rows"))
    kept = store(rows.groupBy("component_id").agg(F.min(F.struct(key, "rows")).alias("one")).select("one.*"), "kept-rows")
    # One row for each group grows with the documents, so it is never sent out whole.
    single = keyed.join(kept.filter("rows = 1").select(key).hint("merge"), key, "left_semi")
    repeated = keyed.join(broadcast_if_small(kept.filter("rows > 1").select(key)), key, "left_semi").dropDuplicates([key])
    return single.unionByName(repeated).select(docs.columns).unionByName(docs.filter("doc_id is null"))
