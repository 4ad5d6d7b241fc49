"""Prepare a training corpus: filter, de-duplicate, cut repeated passages and pack.

Each stage takes the rows that the stage before it kept, as ``documents``
columns, and the folder of the tables that hold its labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamworks.llm import packing, repeats, simhash_dedup, site_quality, toxicity
from streamworks.llm.queries import read, tokenizer_path
from streamworks.llm.scratch import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3."""
    model = toxicity.learn(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model)["score"] < 0.3)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are more likely good than not, by their text and site."""
    weights = site_quality.learn_style(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return docs.join(site_quality.quality(docs, weights).where("NOT kept").select("doc_id"), "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies."""
    groups = simhash_dedup.near_duplicates(docs, width=4, distance=4)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 20 words or more that an earlier one holds.

    Texts that repeat nothing keep their white space; documents of which
    nothing stays are dropped.
    """
    cut = repeats.cut_repeats(docs).where("n_words > n_removed OR n_removed = 0")
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of 1,024 token ids."""
    scratch = Scratch(spark, "packing")
    return packing.sequences(packing.token_table(docs, tokenizer_path(), scratch), scratch)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written once and read by the next."""
    scratch = Scratch(spark, "corpus")
    docs = read(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, tables_dir))
    return docs
