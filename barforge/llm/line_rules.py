"""Quality rules over lines: frequent lines are boilerplate, and what is left decides.

A line that many documents of one host share, after its case, digits and spacing
are evened out, is taken as part of the site and not of the text, and removed.
A document that loses too much of itself this way is rejected, as is one that fails the
rules on length and repetition, as a whole or in what is left of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.common import broadcast_if_small, store
from barforge.sources.tables import read_table

WORD = "[^ \\t-\\r]+"
SPACE = "[ \\t-\\r]+"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once for each row."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window of three that occurs at least twice."""

    def covered(places: Column) -> Column:
        # Windows start at these places in order; each covers three words, less what the next one covers too.
        gaps = F.zip_with(places, F.slice(places, 2, F.greatest(F.size(places), F.lit(1))), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def repeated(ordered: Column) -> Column:
        pairs = F.zip_with(
            ordered,
            F.slice(ordered, 2, F.greatest(F.size(ordered), F.lit(1))),
            lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])),
        )
        return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def windows(w: Column) -> Column:
        starts = F.when(F.size(w) >= 3, F.sequence(F.lit(0), F.size(w) - 3)).otherwise(F.array().cast("array<int>"))
        hashed = F.transform(starts, lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("hash"), i.alias("at")))
        return _let(F.sort_array(hashed), lambda ordered: _let(repeated(ordered), covered))

    return _let(words, windows)


def _normalised(line: Column) -> Column:
    """Small letters, every run of digits as one 0, every run of white space as one space."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), SPACE, " "))


def text_measures(text: Column) -> Column:
    """Counts over a whole text: words, their characters, symbols, repeated lines and repeated words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    kept = _let(lines, lambda some: (F.size(some) - F.size(F.array_distinct(some))).cast("long"))
    return _let(
        _words(text),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
            kept.alias("n_dup_lines"),
            _repeated_words(words).alias("n_repeat_words"),
        ),
    )


def frequent_lines(lines: DataFrame, texts: DataFrame, max_documents: int, max_share: float) -> DataFrame:
    """(host, line): hashes of lines that too many documents of a host have.

    Those are over ``max_documents`` and over ``max_share`` of all its documents
    (``texts``: host, copy), so that ordinary lines stay ordinary as a host grows.
    Copies of a text share all its lines without any of them being boilerplate,
    so documents with the same ``copy`` count as one.
    """
    counted = lines.select("host", "line", "copy").distinct().groupBy("host", "line").count()
    total = texts.select("host", "copy").distinct().groupBy("host").agg(F.count("*").alias("texts"))
    often = counted.filter(F.col("count") > max_documents).join(total, "host")
    return often.filter(F.col("count") > max_share * F.col("texts")).select("host", "line")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(_normalised(line))


def _removed_lines(text: Column, frequent: Column) -> Column:
    """Hashes of the lines of ``text`` that are in ``frequent``, which may be NULL."""
    hashes = F.transform(F.split(text, "\n"), _line_hash)
    return F.when(frequent.isNotNull(), F.array_intersect(frequent, hashes)).otherwise(F.array().cast("array<long>"))


def _without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines that have these hashes."""
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(removed, _line_hash(line)))
    return F.when(F.size(removed) > 0, F.array_join(kept, "\n")).otherwise(text)


def apply_rules(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 10,
    max_share: float = 0.01,
    min_left: float = 0.5,
    min_words: int = 50,
    max_repeated: float = 0.5,
) -> DataFrame:
    """Measures, verdicts and what is left of the text for every row of ``docs`` (doc_id, text, ``host``).

    ``base_failed``: under ``min_words`` words, or more than ``max_repeated`` of them
    in repeated windows.  ``left_text`` is the text without the lines that over ``max_documents``
    different texts of the host share, and over ``max_share`` of all its texts; it has ``left_words`` words.
    ``kept``: neither the whole text nor what is left fails these two rules, and at least ``min_left`` of the
    words are left.  NULL texts are empty, and so fail; rows without a host are a host of their own.
    """
    base = docs.select("doc_id", F.coalesce(F.col(host), F.lit("")).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    copy = F.xxhash64("text").alias("copy")
    with_word = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    lines = base.select("host", copy, F.explode(F.transform(with_word, _line_hash)).alias("line"))
    frequent = frequent_lines(lines, base.select("host", copy), max_documents, max_share)
    # A host has few of them: they are in a share of its texts, so at most lines per text / max_share.
    by_host = store(frequent.groupBy("host").agg(F.collect_list("line").alias("frequent")), "frequent-lines")
    found = base.join(broadcast_if_small(by_host), "host", "left").select("doc_id", "text", _removed_lines(F.col("text"), F.col("frequent")).alias("removed"))
    found = found.select("doc_id", "text", "removed", _without_lines(F.col("text"), F.col("removed")).alias("left_text"))
    measured = found.select("doc_id", "removed", "left_text", text_measures(F.col("text")).alias("m"))
    rest = _let(_words(F.col("left_text")), lambda words: F.struct(F.size(words).cast("long").alias("n_words"), _repeated_words(words).alias("n_repeat_words")))
    whole = F.struct("m.n_words", "m.n_repeat_words")
    judged = measured.select("doc_id", "left_text", "m", F.when(F.size("removed") > 0, rest).otherwise(whole).alias("rest"))
    fails = lambda m: (F.col(f"{m}.n_words") < min_words) | (F.col(f"{m}.n_repeat_words") > max_repeated * F.col(f"{m}.n_words"))
    enough = F.col("rest.n_words") >= min_left * F.col("m.n_words")
    return judged.select(
        "doc_id", "m.*",
        fails("m").alias("base_failed"),
        (~fails("m") & ~fails("rest") & enough).alias("kept"),
        F.col("rest.n_words").alias("left_words"),
        "left_text",
    )


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document, with its source as the host."""
    return apply_rules(read_table(spark, tables_dir, "documents")).drop("left_text")
