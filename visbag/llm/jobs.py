"""The operators applied to whole standard tables: ``job(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.llm import (
    byte_pairs,
    decontamination,
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    private_data,
    quality,
    repeats,
    resampling,
    sharding,
    spelling,
    warc,
)
from visbag.sources.stored import saved
from visbag.sources.tables import spread_table
from visbag.session import new_work_dir


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which document with the same text stays."""
    return exact_dedup.find_copies(spread_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 8 of near equal bytes, and its slot there."""
    text = F.coalesce("text", F.lit(""))
    rows = saved(
        spread_table(spark, tables_dir, "documents").select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "sizes",
    )
    placed = sharding.shard_rows(rows, F.col("text_hash"), F.col("doc_id"), F.col("size"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of the sources at weights 5, 2, 1 takes of each document."""
    docs = spread_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    rows = saved(mixing.sized(docs).drop("text"), "words")
    mix = mixing.plan_mix(rows)
    return mixing.with_copies(rows, mix).select(
        "doc_id",
        "size",
        mixing.lookup(F.col("source"), mix.sizes).cast("long").alias("source_size"),
        mixing.lookup(F.col("source"), mix.targets).alias("target"),
        (F.col("copies") * F.col("size")).alias("taken"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its group of near copies (4-word shingles, 0.85)."""
    like = near_dedup.Likeness(words=4, num=85, den=100)
    return near_dedup.near_copies(spread_table(spark, tables_dir, "documents"), like)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from four fifths of the labelled ones."""
    docs = spread_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    aside = language_id.held_out(5, 0)
    model = language_id.fit_language_model(docs.where(~aside))
    named = language_id.identify_languages(docs.drop("lang"), model)
    return named.select(
        "doc_id", aside.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous")
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item."""
    return decontamination.find_leaks(spread_table(spark, tables_dir, "documents"), spread_table(spark, tables_dir, "benchmark"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from packaged web archives."""
    pages = spread_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return warc.archive_pages(spark, pages, new_work_dir(spark, "archives")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, learnt from two thirds of the labelled ones."""
    stats = saved(quality.text_statistics(spread_table(spark, tables_dir, "documents")), "statistics")
    labels = spread_table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    aside = language_id.held_out(3, 1)
    model = quality.fit_rules(stats.where(~aside).join(labels, "doc_id"))
    return stats.select("doc_id", aside.alias("held_out"), model.score(F.col("stats")).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)
    )


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has e-mail and IP addresses, cards and phone numbers."""
    found = private_data.find_private_data(spread_table(spark, tables_dir, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in private_data.KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 200 bytes."""
    return repeats.remove_repeats(spread_table(spark, tables_dir, "documents")).drop("kept")


def target_resample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark in single words, and the tenth
    of the documents drawn by it."""
    docs, target = spread_table(spark, tables_dir, "documents"), spread_table(spark, tables_dir, "benchmark")
    return resampling.resample(docs, target, resampling.Features(longest=1, buckets=10_000), percent=10, least_words=20, seed=2024)


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words of the documents, rare ones with their likely correct forms."""
    return spelling.group_variants(spelling.count_words(spread_table(spark, tables_dir, "documents")))


def token_ids(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of their ids and of the
    bytes that these decode to. ``vocabulary`` is a rank file, by default the
    one for many languages in the folder that ``TOKENIZER_DIR`` names."""
    ranks = byte_pairs.read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = byte_pairs.encode_texts(spread_table(spark, tables_dir, "documents"), ranks)
    digest = F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256)
    rows = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), digest.alias("ids_sha256"), "ids")
    return byte_pairs.decode_ids(rows, ranks).withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")
