"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as a table and read again, so a
stage never depends on executors that worked on an earlier one. ``run`` applies all stages to the
``documents`` table of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.exact_copies import drop_copies
from meterflow.llm.languages import known_language, learn
from meterflow.llm.near_copies import drop_near_copies
from meterflow.llm.packing import pack_texts, word_vocabulary
from meterflow.llm.workspace import Workspace
from meterflow.sources.tables import read_table


def languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a letter and those mostly in none of the labelled languages, if there are any."""
    return known_language(docs, learn(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of the documents with the same text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one of each group of documents that share four fifths of their five-word shingles."""
    return drop_near_copies(docs)


def packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 4096."""
    return pack_texts(docs, word_vocabulary())


STAGES = [
    ("languages", languages),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("packing", packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of the packed sequences of the documents under ``root``."""
    space = Workspace(spark, "corpus")
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = space.save(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
