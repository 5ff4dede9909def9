"""The corpus jobs: each applies one operator to the whole ``documents`` table of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm import (
    filter_audit, importance, language, licenses, mixing, personal_data, pieces, pitman_yor, prefix_hash, quality, repeats, sharding, simhash,
)
from taxilake.tables import read_table

SHARDS = 8
#: Weights that sources take in turn, and the size of the mix as a share of all words.
MIX_WEIGHTS = [5.0, 2.0, 1.0]
MIX_SHARE = 1.5


def _remainder(divisor: int) -> Column:
    """Remainder of the CRC-32 of the document's id, which splits off documents for testing a model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it passes the rules of its language and source."""
    return quality.quality_rules(read_table(spark, data_dir, "documents"))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(5) == 0, F.lit(False))
    model = language.fit_languages(docs, ~held_out)
    return language.identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def mix_to_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document appears in a mix of one and a half times the corpus."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_SHARE)


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document by a model of six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(_remainder(7) == 2, F.lit(False))
    model = pitman_yor.fit_words(docs, ~held_out)
    return pitman_yor.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity"
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard of every document among eight, and among nine."""
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def encode_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text again.

    ``model_path`` names a SentencePiece model file; the default is the one in the folder TOKENIZER_DIR.
    """
    model = pieces.load_pieces(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return pieces.encode_pieces(read_table(spark, data_dir, "documents"), model)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.simhash_components(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and identifier tags of every document."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of fifty words and more that another document has as well."""
    return repeats.repeated_passages(read_table(spark, data_dir, "documents"))


def compare_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy and with the next document."""
    return prefix_hash.fingerprint_documents(read_table(spark, data_dir, "documents"))


def audit_filter_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes from every source, in every order in which they can run."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def draw_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark's texts, and the rank of the tenth that is drawn."""
    found = importance.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), percent=10, seed=2024)
    return found.select("doc_id", "n_features", "weight", "score", "rank")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers of every document, other notations included."""
    docs = read_table(spark, data_dir, "documents")
    return personal_data.find_personal_data(docs, personal_data.fit_field(docs))
