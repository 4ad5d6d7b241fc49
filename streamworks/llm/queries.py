"""Named jobs over the tables of a folder: functions of (spark, tables folder) returning a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamworks.llm import (
    bpe,
    brown_lm,
    fingerprints,
    hard_negatives,
    main_text,
    near_vectors,
    packing,
    repeats,
    simhash_dedup,
    site_quality,
    token_alignment,
    toxicity,
    warc,
)
from streamworks.llm.scratch import Scratch
from streamworks.session import ship_package


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file, the byte-level BPE by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(id_column: str, count: int) -> Column:
    """The part of ``count`` that a row falls into, by a checksum of its id."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % count


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings of one label at a cosine of 0.93 or more: links, components and which to keep."""
    return near_vectors.near_vectors(read(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    scratch = Scratch(spark, "packing")
    tokens = packing.token_table(read(spark, tables_dir, "documents"), tokenizer_path(), scratch)
    return packing.pieces(tokens).select(
        F.col("doc").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under word counts and a class bigram model of nine tenths of them."""
    docs = read(spark, tables_dir, "documents")
    return brown_lm.score(docs, fold("doc_id", 10) != 0).select(
        "doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
        "perplexity")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier passage of 20 words, and what stays."""
    cut = repeats.cut_repeats(read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read(spark, tables_dir, "pages").select("page_id", "url", main_text.extract(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is good, from its text and its source's and section's record."""
    docs = read(spark, tables_dir, "documents")
    weights = site_quality.learn_style(docs, read(spark, tables_dir, "labels"))
    return site_quality.quality(docs, weights)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in 4 bits or fewer."""
    groups = simhash_dedup.near_duplicates(read(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs = read(spark, tables_dir, "documents")
    return docs.select("doc_id", bpe.round_trip(F.col("text"), tokenizer_path()).alias("found")).select(
        "doc_id", F.size("found.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("found.ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and offending spans of every document, learned from three quarters of the labels."""
    docs, held_out = read(spark, tables_dir, "documents"), fold("doc_id", 4) == 2
    model = toxicity.learn(docs, read(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score",
                         (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.spans")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form, and how alike they and their neighbours are.

    The edited form ends in the beginning of the next document instead of its
    own last third. ``n_near`` counts other fingerprints within 3 bits.
    """
    scratch = Scratch(spark, "fingerprints")
    third = "cast(length(text) div 3 AS int)"
    texts = fingerprints.with_following(read(spark, tables_dir, "documents")).select(
        "range", "id", "next_id", "text",
        F.expr(f"concat(left(text, length(text) - {third}), left(next_text, {third}))").alias("edited"))
    versions = texts.select(
        "range", "id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.array("text", "edited")).alias("version", "text"))
    keys = ["range", "id", "next_id", "n_chars", "edited_sha256", "version"]
    prints = scratch.save(fingerprints.fingerprints(versions, keys))
    own = prints.where("version = 0")
    edited = prints.where("version = 1").select("id", F.col("high").alias("edited_high"), F.col("low").alias("edited_low"))
    following = own.select(F.col("id").alias("next_id"), F.col("high").alias("next_high"), F.col("low").alias("next_low"))
    pairs = fingerprints.near_fingerprints(own)
    near = (pairs.select("high", "low").union(pairs.select("other_high", "other_low"))
            .groupBy("high", "low").agg(F.count("*").alias("n_near")))
    return (own.join(edited, "id").join(following, "next_id").join(near, ["high", "low"], "left").select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256", fingerprints.as_text().alias("fingerprint"),
        fingerprints.as_text("edited_high", "edited_low").alias("edited_fingerprint"),
        fingerprints.likeness(("high", "low"), ("edited_high", "edited_low")).alias("near_edited"),
        fingerprints.likeness(("high", "low"), ("next_high", "next_low")).alias("near_next"),
        F.coalesce("n_near", F.lit(0)).alias("n_near")))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentence-piece model line up in every document.

    ``n_best`` counts the links to a piece's most frequent partner in the whole corpus.
    """
    aligned = token_alignment.aligned_documents(
        read(spark, tables_dir, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = Scratch(spark, "alignment").save(
        aligned.withColumn("groups", digest).withColumn("n_links", F.size("links").cast("long")))
    return token_alignment.rated_documents(aligned, token_alignment.link_counts(aligned)).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, repeated ones as revisits, and list what the archives hold."""
    scratch = Scratch(spark, "archives")
    records = warc.with_revisits(read(spark, tables_dir, "pages"), scratch)
    files = warc.write_archives(records, f"{scratch.root}/warc", scratch)

    def page(uri: str) -> Column:
        return F.substring_index(uri, ":", -1).try_cast("long")

    return warc.read_archives(files, payloads=False).where("problem IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"), F.col("target_uri").alias("url"))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best rows of other labels below each of the five positives of every hundredth embedding.

    Scores are inner products of components in steps of 1/256. Every seventh
    row moves to the next label, which gives negatives that are close to their positives.
    """
    rows = hard_negatives.usable(read(spark, tables_dir, "embeddings"))
    moved = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.withColumns({"label": moved, "vector": F.transform("vector", lambda x: F.floor(x * 256).cast("double"))})
    found = hard_negatives.mine(rows, F.col("id") % 100 == 0, Scratch(spark, "negatives"))
    return found.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("negative").alias("negative_id"), F.col("positive_score").cast("long"), F.col("negative_score").cast("long"))
