"""Ready-made jobs over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.llm import (
    additive_quality,
    archives,
    language_model,
    mixing,
    neighbours,
    packing,
    quality,
    simhash,
    suffixes,
    toxicity,
    url_rules,
)
from cardwarden.llm.common import crc_remainder, table


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth embedding."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = toxicity.train(docs, labels.where(crc_remainder("doc_id", 3) != 1))
    return toxicity.score(docs, model).select(
        "doc_id", (crc_remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "passages")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the weighted source mix takes of every document."""
    return mixing.weighted_mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("taken_at")).alias("taken"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and list the captures read back from them."""
    return archives.archive_pages(table(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that repeat in the corpus."""
    return suffixes.remove_repeats(table(spark, folder, "documents"), with_text=False).drop("kept")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    base_failed = F.col("failed").bitwiseAND(quality.mask(quality.BASE_RULES)) != 0
    return quality.ledger(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        quality.passes(F.col("failed"), quality.CURRENT_POLICY).alias("kept"), "failed")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document; a seventh of the ids is held out from training."""
    docs = table(spark, folder, "documents")
    return language_model.score_texts(docs.withColumn("held_out", crc_remainder("doc_id", 7) == 2))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's URL by explicit and mined rules."""
    return url_rules.judge_urls(table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences; ``tokenizers`` defaults to the folder in TOKENIZER_DIR."""
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    return packing.pack(table(spark, folder, "documents"), path)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out from training."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = additive_quality.train(docs, labels.where(crc_remainder("doc_id", 5) != 0))
    return additive_quality.score(docs, model).select(
        "doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= additive_quality.THRESHOLD).cast("int").alias("predicted"))
