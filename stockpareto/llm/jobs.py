"""The text operators applied to the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpareto.llm.credential_links import credentials
from stockpareto.llm.packing import pack_by_powers_of_two
from stockpareto.llm.pair_encoding import decode_tokens, encode_texts
from stockpareto.llm.positional_index import build_index, covered_words, find_passages
from stockpareto.llm.quality_ledger import passes, rule_ledger
from stockpareto.llm.simhash import near_duplicates
from stockpareto.llm.site_quality import site_quality
from stockpareto.llm.token_counts import token_counts


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the current quality policy."""
    ledger = rule_ledger(_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(F.col("failed_bits"), "base")).alias("base_failed"),
        passes(F.col("failed_bits"), "v1").alias("kept"), "failed_bits")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id that near fingerprints lead to."""
    found = near_duplicates(_table(spark, data_dir, "documents"), shingle=4, radius=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of power-of-two lengths, one row per piece with a checksum of its ids."""
    return sequences(_table(spark, data_dir, "documents")).drop("tokens")


def sequences(docs: DataFrame) -> DataFrame:
    """Documents as training sequences of at most 2,048 tokens: their ids, a checksum of them and where they belong."""
    pieces = pack_by_powers_of_two(docs, _tokenizer("word_bpe_49k.json"), end_id=1, longest=2048)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"), "tokens")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 4,096 tokens."""
    counts = token_counts(_table(spark, data_dir, "documents"), _tokenizer("piece_bpe_32k.model"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def encoded_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens and the text they decode to, as digests."""
    vocabulary = _tokenizer("word_bpe_49k.json")
    decoded = decode_tokens(encode_texts(_table(spark, data_dir, "documents"), vocabulary), vocabulary)
    return decoded.select(F.col("id").alias("doc_id"), (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark: words inside common ten-word windows, and the items they come from."""
    index = build_index(_table(spark, data_dir, "documents"))
    found = find_passages(index, _table(spark, data_dir, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.filter(F.transform("phrases", lambda p: p["item"]), lambda i: i.isNotNull())))
    hit = covered_words(F.col("phrases"))
    return (found.select("id", "n_words", hit.alias("n_hit"), items.alias("items"), "near_items")
            .select(F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                    F.size("near_items").cast("long").alias("n_near_items")))


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials: counts by kind, and all places as ``kind:start:end``."""
    found = credentials(_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), number("assign"), number("access"), number("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s["strong"])), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def site_aware_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality from its text and from its source, by language section; good ones are kept."""
    found = site_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), label_col="quality",
                         host_col="source", path_col="lang")
    return found.select(F.col("id").alias("doc_id"), "p_text", "p_site", "p_quality", (F.col("p_quality") >= 0.5).alias("kept"))
