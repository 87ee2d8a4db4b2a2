"""From raw documents to packed training sequences: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm import exact_duplicates, mixing, near_duplicates, packing, toxicity
from farebox.llm.storage import stored
from farebox.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the labelled rows don't make look toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1,024 tokens."""
    return packing.pack_sequences(docs)


STAGES = [("toxicity", without_toxic), ("exact duplicates", without_copies), ("near duplicates", without_near_copies),
          ("mixing", mixed), ("packing", packed)]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, each result written to the shared folder and read back."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
