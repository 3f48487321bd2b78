"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.near_duplicates import drop_near_duplicates
from meterline.llm.packing import pack_documents
from meterline.llm.quality_rules import keep_good_documents
from meterline.llm.repeated_text import drop_repeats
from meterline.llm.source_mix import mix_documents
from meterline.llm.storage import stored
from meterline.llm.tokens import tokenizer_file
from meterline.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as the text now has it."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def reject_junk(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_good_documents(docs)


def keep_first_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the strings of 200 bytes that the corpus repeats."""
    return _measured(drop_repeats(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in training order, repeated or left out as the source weights want."""
    return _measured(mix_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", reject_junk),
    ("near duplicates", keep_first_of_similar),
    ("repeated text", cut_repeated_text),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of ``root``; returns the packed pieces."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
