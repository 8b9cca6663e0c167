"""Licences and notices of rights in texts, found by ordered signature rules.

A text is searched for a rule's keyword first; only where it occurs is the rule's regular expression
tried.  Of overlapping matches the longest counts if it holds the others whole, and otherwise the one whose rule comes first.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barforge.llm.license_rules import RULES
from barforge.sources.tables import read_table

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def count_words(texts: pa.Array) -> np.ndarray:
    """The number of words (letters, digits, and all that is not ASCII) of each text."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
    data = binary.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    word = IN_WORD[raw]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edges = offsets - offsets[0]
    inner = edges[edges < len(raw)]
    first[inner] = word[inner]
    return np.diff(np.searchsorted(np.flatnonzero(first), edges))


def resolve(matches: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The (start, end, rule) that count: none lies in another one, and none overlaps one of an earlier rule."""
    outer, reach = [], -1
    for match in sorted(matches, key=lambda m: (m[0], -m[1], m[2])):
        if match[1] > reach:
            outer.append(match)
            reach = match[1]
    kept: list[tuple[int, int, int]] = []
    for match in sorted(outer, key=lambda m: (m[2], m[0])):
        at = bisect_left(kept, match)
        if (at == 0 or kept[at - 1][1] <= match[0]) and (at == len(kept) or kept[at][0] >= match[1]):
            kept.insert(at, match)
    return kept


class Scanner:
    """Looks for plain phrases and for the rules in one text after the other."""

    def __init__(self, phrases: dict[str, str]):
        self.phrases = [(re.compile(f"(?<![^ ]){re.escape(p)}(?![^ ])"), label) for p, label in phrases.items()]
        self.longest_words = [max(p.split(), key=len).encode() for p in phrases]
        self.keywords = {keyword: keyword.encode() for keyword in dict.fromkeys(rule.keyword for rule in RULES)}

    def scan(self, raw: bytes) -> tuple[list[dict], list[dict]]:
        """The places of the phrases, and the detections of the rules, counted in words."""
        raw = raw.lower()
        present = {keyword for keyword, spelled in self.keywords.items() if spelled in raw}
        if not present and not any(word in raw for word in self.longest_words):
            return [], []
        text = b" ".join(WORD.findall(raw)).decode()
        matches = [(*m.span(), i) for i, rule in enumerate(RULES) if rule.keyword in present for m in rule.pattern.finditer(text)]
        found = [(m.start(), label) for pattern, label in self.phrases for m in pattern.finditer(text)]
        if not matches and not found:
            return [], []
        gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == 32)
        word_at = lambda place: int(np.searchsorted(gaps, place))
        places = [{"label": label, "word": word_at(start)} for start, label in sorted(found)]
        kept = [(RULES[i], word_at(start), word_at(end - 1) + 1) for start, end, i in resolve(matches)]
        return places, [{"label": r.label, "first": a, "end": z, "confidence": r.confidence} for r, a, z in kept]


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``docs`` with ``n_words``, the ``places`` of plain phrases and the ``detections`` of the rules.

    ``phrases`` are lower-case words with one space between them, and their labels.  Letters A-Z are lower-cased, and anything
    but letters, digits and characters beyond ASCII separates words.  ``places`` have (label, word), the
    word a phrase starts at, counted from 0; ``detections`` have (label, first, end, confidence).  NULL and empty texts
    have no words.  The new columns replace columns of the same names.
    """
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "places", "detections")]
    place = T.StructType().add("label", T.StringType()).add("word", T.LongType())
    detection = T.StructType().add("label", T.StringType()).add("first", T.LongType()).add("end", T.LongType()).add("confidence", T.DoubleType())
    schema = T.StructType([docs.schema[c] for c in kept]).add("n_words", T.LongType())
    schema = schema.add("places", T.ArrayType(place)).add("detections", T.ArrayType(detection))
    places = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())]))
    detections = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("confidence", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(phrases)
        for batch in batches:
            texts = batch["text"].fill_null("")
            found = [scanner.scan(text.as_buffer().to_pybytes()) for text in texts.cast(pa.large_binary())]
            new = [pa.array(count_words(texts)), pa.array([p for p, _ in found], places), pa.array([d for _, d in found], detections)]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *new], [*kept, "n_words", "places", "detections"])

    return docs.select(*kept).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document names, with the places of three common phrases.

    ``score`` is the confidence of the surest detection, 0 without any.
    """
    found = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"),
        F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", "detections.label")).alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )
