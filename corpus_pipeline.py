"""From raw documents to token files, in five stages.

Each stage takes what its predecessor kept, and is written as Parquet before the
next one starts, so later stages and lost executors never repeat earlier ones. A
new run starts from the beginning. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sightline.llm.decontamination import remove_contamination
from sightline.llm.language import keep_identified, train_network
from sightline.llm.mixing import mixed_documents
from sightline.llm.similarity_join import one_per_class
from sightline.llm.tables import read_table, store
from sightline.llm.token_files import tokenized


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; short texts with a low score stay."""
    return keep_identified(docs, train_network(docs), min_score=0.3)


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return one_per_class(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask for."""
    return mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files; return where each document's ids are, with their checksum."""
    return tokenized(docs)


STAGES = [
    ("language", identified),
    ("near duplicates", deduplicated),
    ("decontamination", decontaminated),
    ("mixing", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
