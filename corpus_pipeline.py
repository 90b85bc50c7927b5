"""Prepare a document corpus for training: clean, deduplicate, mix and encode it.

Every stage takes all documents that its predecessor kept and returns a table of documents; the last
one returns piece ids. Stages are stored between each other in the session's shared folder, and each one
takes ``docs`` just as it is read from these Parquet files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe.llm import mixing, piece_dropout, quality_rules, simhash, suffix_dedup, tables


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and failing lines from the others."""
    return quality_rules.clean(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one(docs, in_files=True)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return suffix_dedup.without_repeats(docs, in_files=True)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them twice, until every source has its share."""
    return mixing.mixed(docs, in_files=True)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts as pieces. A document that the mix takes twice is cut in two ways."""
    return piece_dropout.encode_documents(tables.keyed(docs, in_files=True).select("row.doc_id", "row.text", "row_key"), key="row_key")


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pieces of the prepared ``documents`` of ``sf_dir``."""
    docs = tables.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, sf_dir), name)
    return docs
