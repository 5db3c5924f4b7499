"""The corpus operators applied to the tables of a data folder, with their results as digests."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import mark_benchmark
from tessera.llm.jaccard_join import link_similar
from tessera.llm.language_crf import identify_language
from tessera.llm.license_scan import find_licenses
from tessera.llm.merkle_manifest import build_manifest, fold_proof, prove_rows, row_digest
from tessera.llm.passage_attention import score_quality
from tessera.llm.repetition import judge_repetition
from tessera.llm.secret_scan import find_secrets
from tessera.llm.size_sharding import shard_by_size
from tessera.llm.source_mixing import mix_sources
from tessera.llm.suffix_dedup import drop_repeated_bytes
from tessera.llm.whitening import whiten
from tessera.llm.window_dedup import drop_repeated_passages
from tessera.sources.tables import read_table


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    return shard_by_size(docs).select(
        "doc_id",
        "size",
        crc.alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten words in a row of a benchmark item, and of which ones."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    marked = mark_benchmark(docs, read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    n_hit = F.size("hits").cast("long")
    return marked.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat 13 words in a row of an earlier one."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    cleaned = drop_repeated_passages(docs, keep=["doc_id"])
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in each document: how many of each known format, and where all of them are."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = find_secrets(docs, keep=["doc_id"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of each document, and whether the rules keep it."""
    return judge_repetition(read_table(spark, data_dir, "documents", ["doc_id", "text"]), keep=["doc_id"])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    linked = link_similar(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return linked.select("doc_id", "n_shingles", "component_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of each document, learned from two thirds of them."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_language(docs, ~held_out, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(docs, labels.filter(~held_out), keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document are 200-byte strings that occur anywhere else."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    cleaned = drop_repeated_bytes(docs, keep=["doc_id"])
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle tree over all of them, checked against a copy of the table.

    In the copy, the texts of a third of the documents have lost their capital letters.
    """
    docs = read_table(spark, data_dir, "documents")
    parts = ["doc_id", "source", "lang", "n_chars", "text"]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    found = F.when(changed, row_digest([*parts[:-1], lowered]))
    manifest = build_manifest(docs.withColumn("found", found), parts, keep=["doc_id", "found"])
    folded = fold_proof(F.coalesce("found", "leaf"), F.col("proof"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    proofs = prove_rows(manifest).withColumn("folded_root", folded)
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or whose notices it holds."""
    found = find_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]), keep=["doc_id"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    places = F.col("license_names.word")
    named, worded = F.col("license_names.label"), F.col("license_blocks.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        joined(named).alias("base_labels"),
        joined(F.concat(named, worded)).alias("labels"),
        F.when(F.size(places) > 0, 1.0).otherwise(F.coalesce(F.array_max("license_blocks.contained"), F.lit(0.0))).alias("score"),
    )


def white_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, one row each."""
    white = whiten(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), components=32)
    parts = white.select("*", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part"))
    return parts.select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", F.col("part.whitened").alias("whitened"),
        F.col("part.explained").alias("explained"), "identity_error",
    )
