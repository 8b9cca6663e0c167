"""Byte-pair encoding and decoding through a table of distinct words.

A tokenizer that never joins pieces over white space gives a word the same ids
wherever it stands.  So texts are split into words, the frequent words of the
whole corpus are encoded once into a table, and each text's ids are put together
from the table by the positions of its words.  Rare words, which would make the
table as large as the corpus, are encoded where they occur and kept for the texts that follow.

Decoding joins ids to the pieces of the vocabulary.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from barforge.llm.common import store
from barforge.sources.tables import read_table

# Unicode white space, as the tokenizer's patterns have it.
SPLIT = re.compile("[\\t-\\r \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000]+")
# str.split() also parts words at these, which are not white space to the tokenizer.
SEPARATORS = re.compile("[\\x1C-\\x1F]")
WORDS_AT_ONCE = 1000
TEXTS_AT_ONCE, TEXTS_COUNTED_AT_ONCE = 500, 2000
RARE_WORDS_HELD = 300_000  # that a task keeps encoded


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; by default ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def _tokenizer(json: str) -> tuple[Tokenizer, list[str], np.ndarray]:
    """The tokenizer, the piece of each id, and how long these pieces are."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_str(json)
    found.no_truncation()
    found.no_padding()
    by_id = {i: p for p, i in found.get_vocab(with_added_tokens=True).items()}
    pieces = [by_id.get(i, "") for i in range(max(by_id) + 1)]
    return found, pieces, np.array([len(p) for p in pieces])


def split_words(text: str | None) -> list[str]:
    if not text:
        return []
    return [w for w in SPLIT.split(text) if w] if SEPARATORS.search(text) else text.split()


def encode_words(words: list[str], json: str) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """Some words at a time, the ids of them all, and the edges between the ids of one word and the next.

    The words are encoded as one text and told apart by where their tokens start, which is faster than one by one.
    """
    tokenizer = _tokenizer(json)[0]
    for at in range(0, len(words), WORDS_AT_ONCE):
        some = words[at : at + WORDS_AT_ONCE]
        encoded = tokenizer.encode(" ".join(some), add_special_tokens=False)
        starts = np.array([start for start, _ in encoded.offsets], np.int64)
        edges = np.searchsorted(starts, np.cumsum([0, *(len(w) + 1 for w in some)]))
        yield some, np.array(encoded.ids, np.int32), edges


def vocabulary(spark: SparkSession, json: str) -> DataFrame:
    """(id, piece) of every entry of the tokenizer."""
    pieces = _tokenizer(json)[1]
    return spark.createDataFrame(pa.table({"id": pa.array(range(len(pieces)), pa.int32()), "piece": pieces}))


def decode(encoded: DataFrame, pieces: DataFrame, key: str) -> DataFrame:
    """(``key``, decoded): the pieces of ``ids`` in order, joined by spaces, for each distinct ``key``.

    Rows without ids give an empty text.  The vocabulary is broadcast: its size doesn't depend on the data.
    """
    ids = encoded.select(key, F.posexplode_outer("ids").alias("at", "id"))
    joined = ids.join(F.broadcast(pieces), "id", "left").groupBy(key)
    found = joined.agg(F.array_sort(F.collect_list(F.struct("at", "piece"))).alias("found"))
    return found.select(key, F.concat_ws(" ", F.col("found.piece")).alias("decoded"))


def word_table(docs: DataFrame, json: str, max_words: int = 100_000) -> DataFrame:
    """(word, ids, decoded) of the ``max_words`` most frequent words of ``text`` over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS_COUNTED_AT_ONCE):
                texts = batch["text"].slice(at, TEXTS_COUNTED_AT_ONCE).cast(pa.large_string())
                # This also splits at SEPARATORS.  The words in the table are encoded right all the same.
                words = pc.value_counts(pc.utf8_split_whitespace(texts).flatten())
                yield pa.RecordBatch.from_arrays([words.field("values").cast(pa.string()), words.field("counts")], ["word", "n"])

    words = docs.select("text").mapInArrow(count, "word string, n long").filter("word <> ''")
    frequent = words.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(max_words).select("word")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, ids, edges in encode_words(batch["word"].to_pylist(), json):
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([pa.array(some), lists], ["word", "ids"])

    spread = frequent.repartition(docs.sparkSession.sparkContext.defaultParallelism, "word")
    encoded = store(spread.mapInArrow(encode, "word string, ids array<int>"), "words")
    return encoded.join(decode(encoded, vocabulary(docs.sparkSession, json), "word"), "word")


class KnownWords:
    """The ids, as bytes, and the decoded form of words: those of the table for good, and rare ones for as long as there is room."""

    def __init__(self, table: dict[str, tuple[bytes, str]], json: str):
        self.table, self.json = table, json
        self.forget()

    def forget(self) -> None:
        self.ids = {w: ids for w, (ids, _) in self.table.items()}
        self.decoded = {w: decoded for w, (_, decoded) in self.table.items()}

    def learn(self, words: Iterable[list[str]]) -> None:
        """Encode the words that are not known yet."""
        if len(self.ids) > len(self.table) + RARE_WORDS_HELD:
            self.forget()
        rare = list(set().union(*words).difference(self.ids))
        _, pieces, lengths = _tokenizer(self.json)
        for some, ids, edges in encode_words(rare, self.json):
            raw, decoded = ids.tobytes(), " ".join([pieces[i] for i in ids.tolist()])
            ends = np.concatenate([[0], np.cumsum(lengths[ids] + 1)])[edges].tolist()
            self.ids.update(zip(some, [raw[a:b] for a, b in pairwise((edges * ids.itemsize).tolist())], strict=True))
            self.decoded.update(zip(some, [decoded[a : max(a, b - 1)] for a, b in pairwise(ends)], strict=True))

    def assemble(self, texts: Iterable[str | None]) -> tuple[pa.Array, pa.Array]:
        """Ids and decoded text of each text."""
        split = [split_words(t) for t in texts]
        self.learn(split)
        values = [b"".join(map(self.ids.__getitem__, words)) for words in split]
        # Words without ids leave no gap in the decoded text.
        decoded = [" ".join(filter(None, map(self.decoded.__getitem__, words))) for words in split]
        offsets = np.cumsum([0, *(len(v) // 4 for v in values)])
        ids = pa.array(np.frombuffer(b"".join(values), dtype=np.int32))
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids), pa.array(decoded, pa.string())


def encode_documents(docs: DataFrame, json: str, max_words: int = 100_000) -> DataFrame:
    """``docs`` with ``ids`` (array<int>) and ``decoded``, the text that these ids stand for.

    Both replace columns of the same names.  NULL and empty texts have no ids
    and decode to an empty text.  The table of frequent words, ``max_words`` rows at
    most, is sent to every executor.
    """
    spark = docs.sparkSession
    rows = word_table(docs, json, max_words).collect()
    table = {r["word"]: (np.array(r["ids"], dtype=np.int32).tobytes(), r["decoded"]) for r in rows}
    shared = spark.sparkContext.broadcast((table, json))
    kept = [c for c in docs.columns if c.lower() not in ("ids", "decoded")]
    schema = T.StructType([docs.schema[c] for c in kept]).add("ids", T.ArrayType(T.IntegerType())).add("decoded", T.StringType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(*shared.value)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                ids, decoded = known.assemble(batch["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([*batch.columns, ids, decoded], [*kept, "ids", "decoded"])

    return docs.select(kept).mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_documents(documents, read_tokenizer(tokenizer))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
