"""The operators applied to the tables of a folder, with the settings that production uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (exact_duplicates, hamming_search, mixing, near_duplicates, packing, repeated_lines, secrets, sharding,
                         simhash, token_counts, toxicity)
from farebox.sources.tables import read_table


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates, on runs of four words."""
    return near_duplicates.near_duplicates(read_table(spark, tables_dir, "documents"), words=4)


def section_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.section_tokens(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from the labels for measuring."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def shard_layout(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Where a uniform shuffle into shards of equal row counts puts each document."""
    text = F.coalesce("text", F.lit(""))
    return sharding.shuffle_into_shards(read_table(spark, tables_dir, "documents"), shards).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 1,024 tokens."""
    return packing.pack_sequences(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document has."""
    return repeated_lines.remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document."""
    return secrets.secret_report(read_table(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of all words takes; sources weigh 5, 2 and 1 in turn."""
    sized = read_table(spark, tables_dir, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.with_copies(sized, "source", "size", mixing.alternating_weights).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of equal texts."""
    return exact_duplicates.exact_duplicates(read_table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest sign codes of every hundredth embedding among all of them."""
    codes = hamming_search.stored_codes(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return hamming_search.nearest_codes(codes, codes.where("id % 100 = 0"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near fingerprints."""
    return simhash.simhash_duplicates(read_table(spark, tables_dir, "documents"))
