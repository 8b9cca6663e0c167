"""From raw documents to token ids: the stages that a training corpus goes through.

Each stage takes the documents that the one before has kept, and its result is
written to the shared folder before the next one reads it.  A lost executor
therefore never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barforge.llm import bpe, decontamination, secrets_scan, simhash, toxicity
from barforge.llm.common import store
from barforge.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Toxic documents go."""
    return toxicity.drop_toxic(spark, docs, tables_dir)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark text go."""
    return decontamination.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Secrets are blotted out; every document stays."""
    return secrets_scan.redact_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their token ids and the text that these decode to."""
    return bpe.encode_documents(docs, bpe.read_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("secrets", without_secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take the ``documents`` of a folder of tables through all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
