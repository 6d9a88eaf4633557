"""The corpus jobs with their standard parameters, as functions of (spark, corpus folder).

A corpus folder holds the Parquet datasets documents (doc_id, text, lang, source), labels
(doc_id, quality) and benchmark (item_id, text). Each job covers the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointgrid.llm import (decontamination, jaccard_join, line_dedup, mixing, personal_data, quality_rules, repeated_spans,
                           sharding, simhash, token_counts, token_files)
from pointgrid.session import materialize, scratch_path

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
SHARDS = 8
END_ID = 2


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How often the mix takes each document: size and `taken` in words, its source's size and target."""
    sized = materialize(read(spark, root, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    targets = mixing.source_targets(sized, F.col("size"), mixing.cycled_weights(sized, SOURCE_WEIGHTS))
    return mixing.with_copies(sized, targets).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's measures and whether the quality rules keep it."""
    measured = materialize(quality_rules.measure(
        read(spark, root, "documents").select("doc_id", "lang", "text")).drop("text"), "measures")
    cutoffs = quality_rules.learn_cutoffs(measured, read(spark, root, "labels"))
    return quality_rules.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rejected_by")


def shard_places(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and slot, with its size in bytes (and one for its end) and checksum."""
    text = F.coalesce("text", F.lit(""))
    sized = read(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.shard_rows(sized, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """The documents that contain a benchmark item, also with a few characters changed, and which."""
    return decontamination.leaked(read(spark, root, "documents"), read(spark, root, "benchmark"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint and the least id among its near duplicates."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def shared_lines_dropped(spark: SparkSession, root: str) -> DataFrame:
    """Each document's lines, how many of them are dropped as shared, and the SHA-256 of the rest."""
    kept = line_dedup.drop_shared_lines(read(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from `folder`, or else from the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def piece_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How many pieces a unigram tokenizer makes of each document."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    return read(spark, root, "documents").select(
        "doc_id", token_counts.count_pieces(spark, F.col("text"), model).alias("n_pieces"))


def token_ids(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's place, length and checksum as read back from files of token ids."""
    path = scratch_path(spark, "token-files")
    config = tokenizer_file("word_bpe_49k.json", tokenizers).decode()
    token_files.write_tokens(read(spark, root, "documents"), path, config, END_ID)
    return token_files.read_tokens(spark, path, with_ids=False)


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document occurs before, in passages of 100 bytes or more, and the SHA-256 of the rest."""
    return repeated_spans.remove_repeats(read(spark, root, "documents")).drop("kept")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Each document's e-mail and IP addresses, card and phone numbers."""
    docs = read(spark, root, "documents")
    return personal_data.find_personal_data(docs, personal_data.train(docs)).select(
        "doc_id", *[f"n_{k}" for k in personal_data.KINDS],
        F.sha2(F.col("base_spans").cast("binary"), 256).alias("base_sha256"), "spans")


def similar_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each document's number of shingles and the least id among the documents that share most of them with it."""
    return jaccard_join.similar_documents(read(spark, root, "documents"))
