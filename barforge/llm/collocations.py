"""Phrases whose words belong together, mined from the counts of all phrases that may be frequent.

Most phrases of a corpus are rare.  So hashes are counted first, of words and pairs and then of the longer phrases made
of frequent pairs.  A bit map of fixed size marks those that may be frequent, and only they are counted by their words.

Each task adds its phrases up and hands them on in slices, by their hashes.  A slice is one row, however many phrases
it holds, and no slice has to fit in a task before it is added up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.llm.common import store
from barforge.sources.tables import read_table

UNKNOWN_LANGUAGE = "und"
LONGEST = 4
CHUNK = 4 << 20  # bytes of text that are split at once
HELD = 1 << 21  # phrases that a task holds before it adds them up
# Hashes are counted by 32 of their bits, in so many groups of 2 ** GROUP_BITS counters, and 16 counters share a bit of the map.
GROUPS, GROUP_BITS, SHARED_BITS = 1024, 22, 4
MOST_COUNTED = 65535
SLICE_BITS = 9  # of a phrase's hash, which tell its slice

WORD, SPACE, BREAK = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_CODES = np.array([xxhash.xxh3_64_intdigest(bytes([b]).lower()) | 1 for b in range(256)], np.uint64)
_BASE = 0x9E3779B97F4A7C15


@lru_cache(4)
def _all_powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    return _all_powers(base, 1 << n.bit_length())[:n]


def _mix(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Words:
    """The words of some texts: where they lie in ``raw``, a hash of each with its language, and which follow one another."""

    def __init__(self, raw: np.ndarray, texts: np.ndarray, languages: np.ndarray):
        """``texts`` are the offsets at which texts start, ``languages`` a hash for each."""
        kinds = KINDS[raw]
        word = np.concatenate([[False], kinds == WORD, [False]])
        first, last = word[1:-1] & ~word[:-2], word[1:-1] & ~word[2:]
        edges = texts[(texts > 0) & (texts < len(raw))]
        first[edges], last[edges - 1] = word[edges + 1], word[edges]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[raw] * _powers(_BASE, len(raw)), dtype=np.uint64)])
        hashes = (sums[self.ends] - sums[self.starts]) * _powers(pow(_BASE, -1, 1 << 64), len(raw))[self.starts]
        self.text = np.searchsorted(texts, self.starts, side="right") - 1
        self.hashes = _mix(_mix(hashes) + languages[self.text])
        breaks = np.cumsum(kinds == BREAK)[self.starts]
        self.followed = (breaks[1:] == breaks[:-1]) & (self.text[1:] == self.text[:-1])


def chain(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases that each go on with another word."""
    return _mix(phrases * np.uint64(_BASE) + words)


def chunks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The bytes of a batch's texts in parts of about ``CHUNK``, cut where no phrase can cross.

    With each part come the offsets of its texts and their numbers in the batch.
    """
    texts = batch["text"].cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start, end = offsets[0], offsets[-1]
    while start < end:
        stop = min(start + CHUNK, end)
        while stop < end:
            text_end = offsets[np.searchsorted(offsets, stop, side="right") - 1]
            breaks = np.flatnonzero(KINDS[raw[max(start, stop - CHUNK) : stop]] == BREAK)
            cut = max(text_end, max(start, stop - CHUNK) + breaks[-1] + 1 if len(breaks) else 0)
            if cut > start:
                stop = cut
                break
            stop = min(stop + CHUNK, end)
        first = np.searchsorted(offsets, start, side="right") - 1
        last = np.searchsorted(offsets, stop, side="left")
        yield raw[start:stop], np.maximum(offsets[first:last] - start, 0), np.arange(first, last)
        start = stop


def _languages(batch: pa.RecordBatch) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different languages of a batch, a hash of each, and the language number of each row."""
    coded = batch["lang"].dictionary_encode()
    names = coded.dictionary.to_pylist()
    return names, np.array([xxhash.xxh3_64_intdigest(n) for n in names], np.uint64), coded.indices.to_numpy()


def marked(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the phrases with these hashes may be frequent."""
    place = hashes >> np.uint64(32 + SHARED_BITS)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def phrases(words: Words, bits: np.ndarray | None, lengths: range) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length: where phrases start whose pairs may all be frequent, and their hashes."""
    pairs = np.append(words.followed, False)
    if bits is not None:
        pairs[:-1] &= marked(bits, chain(words.hashes[:-1], words.hashes[1:]))
    at, hashes = np.arange(len(words.hashes)), words.hashes
    for length in range(1, lengths.stop):
        if length > 1:
            goes_on = pairs[at + length - 2]
            at, hashes = at[goes_on], hashes[goes_on]
            hashes = chain(hashes, words.hashes[at + length - 1])
        if length in lengths:
            yield length, at, hashes


def frequent_phrases(docs: DataFrame, least: int, lengths: range, bits: np.ndarray | None = None) -> np.ndarray:
    """A bit map that marks every phrase of these ``lengths`` that is found ``least`` times or more.

    Of phrases, only those whose pairs are all marked in ``bits`` are counted.  The map never grows: with very many frequent
    phrases it lets more rare ones through, which costs time but changes no result.
    """
    sent, enough = docs.sparkSession.sparkContext.broadcast(bits), min(least, MOST_COUNTED)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The different hashes of a batch by group, as byte planes, with how often each occurs."""
        for batch in batches:
            _, languages, of_row = _languages(batch)
            found = [np.zeros(0, np.uint32)]
            for raw, texts, rows in chunks(batch):
                words = Words(raw, texts, languages[of_row[rows]])
                found += [(hashes >> np.uint64(32)).astype(np.uint32) for _, _, hashes in phrases(words, sent.value, lengths)]
            hashes, n = np.unique(np.concatenate(found), return_counts=True)
            edges = np.searchsorted(hashes, np.arange(GROUPS + 1, dtype=np.uint64) << np.uint64(GROUP_BITS))
            n = np.minimum(n, enough).astype(np.uint16)
            groups = np.flatnonzero(np.diff(edges))
            planes = [hashes[edges[g] : edges[g + 1]].view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes() for g in groups]
            counts = [n[edges[g] : edges[g + 1]].tobytes() for g in groups]
            yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array(planes, pa.binary()), pa.array(counts, pa.binary())], ["group", "hashes", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The marks of each group, whose rows come one after the other."""

        def marks() -> pa.RecordBatch:
            frequent = (total >= enough).reshape(-1, 1 << SHARED_BITS).any(axis=1)
            return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([np.packbits(frequent, bitorder="little").tobytes()])], ["group", "bits"])

        current, total = None, None
        for batch in batches:
            for group, planes, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group != current:
                    if current is not None:
                        yield marks()
                    current, total = group, np.zeros(1 << GROUP_BITS, np.uint32)
                low = np.frombuffer(planes, np.uint8).reshape(3, -1).astype(np.uint32)
                place = (low[0] | low[1] << 8 | low[2] << 16) & ((1 << GROUP_BITS) - 1)
                # No hash is twice in a row, so plain indexing adds up right.
                total[place] += np.frombuffer(counts, np.uint16)
        if current is not None:
            yield marks()

    counted = docs.mapInArrow(count, "group long, hashes binary, counts binary").repartition("group").sortWithinPartitions("group")
    found = counted.mapInArrow(add_up, "group long, bits binary").toArrow()
    table = np.zeros((GROUPS, 1 << (GROUP_BITS - SHARED_BITS - 3)), np.uint8)
    for group, marks in zip(found["group"].to_pylist(), found["bits"], strict=True):
        table[group] = np.frombuffer(marks.as_buffer(), np.uint8)
    return table.reshape(-1)


class Counts:
    """Counts of one language's phrases, with their words in lower case."""

    def __init__(self):
        self.total, self.size, self.length, self.parts = 0, 0, 0, []

    def add(self, bits: np.ndarray, raw: np.ndarray, words: Words) -> None:
        """Count the phrases of these words that may be frequent."""
        sizes = words.ends - words.starts
        ends = np.cumsum(sizes + 1)
        # The words with one space after each, so that a phrase is a stretch of this text.
        text = np.full(len(raw) + len(sizes), ord(" "), np.uint8)[: ends[-1] if len(ends) else 0]
        letters = LOWER[raw[KINDS[raw] == WORD]]
        text[np.arange(len(letters)) + np.repeat(np.arange(len(sizes)), sizes)] = letters
        found = []
        for length, at, hashes in phrases(words, bits, range(1, LONGEST + 1)):
            known = marked(bits, hashes)
            different, index, n = np.unique(hashes[known], return_index=True, return_counts=True)
            first = at[known][index]
            found.append((different, n, self.length + ends[first] - sizes[first] - 1, self.length + ends[first + length - 1]))
        self.parts.append((text, *(np.concatenate(column) for column in zip(*found, strict=True))))
        self.total += len(sizes)  # all words count, also those of no frequent phrase
        self.length += len(text)
        self.size += len(self.parts[-1][1])

    def slices(self) -> Iterator[tuple[int, bytes, bytes]]:
        """(slice, phrases, counts): each phrase once, with a line end after it.  The empty phrase counts all words."""
        yield 0, b"\n", np.array([self.total]).tobytes()
        text, hashes, n, starts, ends = (np.concatenate(column) for column in zip(*self.parts, strict=True))
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        n = np.add.reduceat(n[order], first) if len(first) else n
        hashes, starts, ends = hashes[first], starts[order[first]], ends[order[first]]
        edges = np.searchsorted(hashes >> np.uint64(64 - SLICE_BITS), np.arange((1 << SLICE_BITS) + 1, dtype=np.uint64))
        for part in np.flatnonzero(np.diff(edges)):
            own = slice(edges[part], edges[part + 1])
            sizes = ends[own] - starts[own]
            stops = np.cumsum(sizes)
            letters = text[np.arange(stops[-1]) + np.repeat(starts[own] - stops + sizes, sizes)]
            letters[stops - 1] = ord("\n")
            yield int(part), letters.tobytes(), n[own].tobytes()


def _added_up(phrases: list[bytes], counts: list[bytes]) -> pa.Table:
    """(phrase, n_sum) of slices' phrases."""
    raw = np.frombuffer(b"".join(phrases), np.uint8)
    ends = raw == ord("\n")
    offsets = np.append(0, np.flatnonzero(ends) - np.arange(np.count_nonzero(ends)))
    texts = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(raw[~ends]))
    n = np.frombuffer(b"".join(counts), np.int64)
    return pa.table({"phrase": texts, "n": n}).group_by("phrase").aggregate([("n", "sum")])


def _merge(least: int):
    """Adds up the slices, which come sorted by key; rare phrases go."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, phrases, counts, size = None, [], [], 0

        def finish() -> Iterator[pa.RecordBatch]:
            found = _added_up(phrases, counts)
            found = found.filter(pc.or_(pc.greater_equal(found["n_sum"], least), pc.equal(found["phrase"], "")))
            found = pa.table({"lang": pa.repeat(key[0], len(found)), "phrase": found["phrase"].cast(pa.string()), "a": found["n_sum"]})
            return found.to_batches()

        for batch in batches:
            for lang, part, some, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (lang, part) != key:
                    if key is not None:
                        yield from finish()
                    key, phrases, counts, size = (lang, part), [], [], 0
                phrases.append(some)
                counts.append(n)
                size += len(n) // 8
                if size > HELD:
                    found = _added_up(phrases, counts)
                    phrases = ["\n".join([*found["phrase"].to_pylist(), ""]).encode()]
                    counts, size = [found["n_sum"].to_numpy().tobytes()], 0
        if key is not None:
            yield from finish()

    return run


def frequent_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, a) of the phrases up to ``LONGEST`` words that ``docs`` (lang, text) have ``least`` times or more.

    The empty phrase has the number of words of a language.
    """
    pairs = frequent_phrases(docs, least, range(1, 3))
    longer = frequent_phrases(docs, least, range(3, LONGEST + 1), pairs)
    sent = docs.sparkSession.sparkContext.broadcast(pairs | longer)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Slices of phrases added up over as many texts as memory allows."""
        held = defaultdict(Counts)

        def rows() -> Iterator[pa.RecordBatch]:
            for name, counts in held.items():
                parts, texts, n = zip(*counts.slices(), strict=True)
                columns = [pa.repeat(name, len(parts)), pa.array(parts, pa.int32()), pa.array(texts, pa.binary()), pa.array(n, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "slice", "phrases", "counts"])

        for batch in batches:
            names, languages, of_row = _languages(batch)
            for code, name in enumerate(names):
                own = batch.filter(pa.array(of_row == code))
                for raw, texts, numbers in chunks(own):
                    held[name].add(sent.value, raw, Words(raw, texts, np.repeat(languages[code], len(numbers))))
                    if sum(counts.size for counts in held.values()) > HELD:
                        yield from rows()
                        held.clear()
        yield from rows()

    key = ["lang", "slice"]
    slices = docs.mapInArrow(build, "lang string, slice int, phrases binary, counts binary")
    return slices.repartition(*key).sortWithinPartitions(*key).mapInArrow(_merge(least), "lang string, phrase string, a long")


def collocations(docs: DataFrame, least: int = 30, subsumed_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words in each language whose words belong together most.

    Letters A-Z are lower-cased; phrases do not go over ``.,;:!?`` or line ends.  A phrase has to occur ``least``
    times (``a``).  It is cut in two where that gives the lowest score, ``2,000,000 * a / (l + r)`` rounded
    down, with ``l`` and ``r`` the counts of the parts; of equal scores the first cut counts.  Phrases inside a
    longer one that has ``subsumed_percent`` of their occurrences or more go.  ``n`` is the number of words of the
    language.  NULL texts are empty, and a NULL language is 'und'.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = store(frequent_counts(texts, least).withColumn("words", F.split("phrase", " ")), "phrases")
    totals = counted.filter("phrase = ''").select("lang", F.col("a").alias("n"))
    found = counted.filter("phrase <> ''")
    longer = found.filter(F.size("words") > 2)
    inner = F.explode(F.array(*[F.array_join(F.slice("words", F.lit(first), F.size("words") - 1), " ") for first in (1, 2)]))
    # A phrase two words longer is never more frequent than one that is a word longer and holds it.
    around = longer.select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    whole = lambda column: F.col(column).cast("decimal(20,0)")
    candidates = found.filter(F.size("words") > 1).join(around, ["lang", "phrase"], "left")
    candidates = candidates.filter(F.col("around").isNull() | (100 * whole("around") < subsumed_percent * whole("a")))
    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    parts = candidates.select("lang", "phrase", "a", "words", cut).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("right"),
    )
    counts = lambda part, count: found.select("lang", F.col("phrase").alias(part), F.col("a").alias(count))
    scored = parts.join(counts("left", "l"), ["lang", "left"]).join(counts("right", "r"), ["lang", "right"])
    score = F.expr("(cast(2000000 as decimal(18,0)) * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)")
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))
    best = Window.partitionBy("lang").orderBy(F.desc("lowest.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of ``documents`` whose words belong together most, by language."""
    return collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))
