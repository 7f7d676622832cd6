"""Each operator applied to its whole table under ``base_dir``.

Tokenizer files are read from the folder that TOKENIZER_DIR names, unless a
path is given; every task must be able to read them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.llm import (
    fill_in_middle,
    fingerprints,
    licenses,
    line_dedup,
    merkle,
    packing,
    quality,
    sampled_pieces,
    sharding,
    toxicity,
)
from riskbook.llm.exact_topk import exact_top_k
from riskbook.llm.near_dedup import class_members
from riskbook.llm.page_text import extract_main_text
from riskbook.session import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How toxic is each document, by a model that has not seen the held-out labels?"""
    docs = read_table(spark, base_dir, "documents")
    model = toxicity.train(docs, read_table(spark, base_dir, "labels"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", F.expr(f"coalesce({toxicity.HELD_OUT}, false)").alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate class of each document."""
    return class_members(read_table(spark, base_dir, "documents"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely is each document of good quality, and does it stay?"""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return quality.score_quality(docs, quality.train(docs)).select(
        "doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("keep"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))


def fingerprint_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how near they stay to an edited text."""
    return fingerprints.edit_sensitivity(read_table(spark, base_dir, "documents"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every landed page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)


def sampled_encoding(spark: SparkSession, base_dir: str, model: str | None = None) -> DataFrame:
    """Sampled pieces of every document, and the text that they decode to."""
    model = model or tokenizer_file("piece_bpe_32k.model")
    encoded = sampled_pieces.encode_sampled(read_table(spark, base_dir, "documents", ["doc_id", "text"]), model)
    return sampled_pieces.decode_pieces(encoded.select("doc_id", "pieces"), model)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and place of every document, with 16 shards of nearly equal bytes."""
    return sharding.document_shards(read_table(spark, base_dir, "documents"))


def unique_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines does each document lose, and what text is left, when
    every line is kept in one document only?"""
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    return line_dedup.keep_lines(docs, line_dedup.line_bitmaps(docs)).select(
        "doc_id", F.col("n_lines").cast("long").alias("n_lines"), F.col("n_dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"))


def audited_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Merkle manifest of the documents, and whether it uncovers a changed
    character count in about every seventh of them."""
    docs = read_table(spark, base_dir, "documents")
    columns = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    tampered = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    leaves = docs.select("doc_id", "lang", merkle.row_digest(*columns).alias("leaf"),
                         F.when(tampered, merkle.row_digest(*changed)).alias("found"))
    manifest = merkle.build_manifest(leaves).withColumn(
        "folded_root", merkle.folded(F.coalesce("found", "leaf"), F.col("proof")))
    return manifest.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"),
                           "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def middle_filling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill-in-the-middle texts of all documents, and the texts restored from them."""
    texts = fill_in_middle.fill_in_middle(read_table(spark, base_dir, "documents", ["doc_id", "text"]))
    restored = fill_in_middle.restored_frames("frames", "form")
    return texts.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        fill_in_middle.frames_sha256("frames").alias("output_sha256"),
                        fill_in_middle.frames_sha256(restored).alias("restored_sha256"))
