"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.session import scratch_path


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps read the files instead of recomputing ``df``, and a lost
    executor loses none of them.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(small: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Mark ``small`` for broadcast only after measuring it; beyond ``max_bytes`` both sides are shuffled.

    Rows here carry texts and lists, so their number says little about their size.
    The length of the rows as JSON is close to what they take in memory.  Store
    ``small`` first if it is expensive to compute.
    """
    size = small.agg(F.sum(F.length(F.to_json(F.struct("*"))).cast("long"))).first()[0] or 0
    return F.broadcast(small) if size <= max_bytes else small


def document_key() -> Column:
    """A hash of a row's ``doc_id`` and ``text``, for tables whose ids may repeat."""
    return F.xxhash64(F.col("doc_id"), F.coalesce("text", F.lit("")))


def id_bucket(doc_id: Column, buckets: int) -> Column:
    """CRC-32 of the id's text modulo ``buckets``: a split that never changes.  NULL ids are in bucket 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % buckets, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts and labels (0 or 1) of at most ``per_class`` documents of each class.

    The documents are those with the smallest hashes of their ids, so the
    choice neither depends on the order of the rows nor needs a shuffle of
    texts: only the chosen ids, ``2 * per_class`` at most, are sent out.
    """
    chosen = None
    for value in (0, 1):
        part = (
            labels.filter(F.col(label) == value)
            .select(F.col("doc_id").alias("labelled_id"), F.lit(float(value)).alias("label"))
            .orderBy(F.xxhash64("labelled_id"), "labelled_id")
            .limit(per_class)
        )
        chosen = part if chosen is None else chosen.unionByName(part)
    texts = docs.select(F.col("doc_id").alias("labelled_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "labelled_id").select("text", "label")


def training_part(frame: DataFrame, buckets: int, held_out: int) -> DataFrame:
    """The rows whose id is not in the held-out bucket."""
    return frame.filter(id_bucket(F.col("doc_id"), buckets) != held_out)


