"""The training-data jobs, each (spark, tables_dir) -> DataFrame over all stored documents."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import byte_bpe, context_mixing, exact_dedup, line_cleaning, mixing, near_dedup, packing, repeated_spans, sharding, surrogates, token_alignment, token_files
from .columns import read_documents

SHARDS = 16
TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"


def tokenizer_path() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    mixed = mixing.mix(read_documents(spark, tables_dir, "doc_id", "text", "source"))
    return mixed.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "row.source", "copies")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences, with a checksum of each piece's ids."""
    pieces = packing.pack(read_documents(spark, tables_dir, "doc_id", "text"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents to token files, read the files back and sum up what they hold."""
    path = token_files.new_folder(spark)
    token_files.write_token_files(read_documents(spark, tables_dir, "doc_id", "text"), path, tokenizer_path())
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each document, the document of the same text that stays."""
    marked = exact_dedup.mark_copies(read_documents(spark, tables_dir, "doc_id", "text"))
    return marked.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts and the verdict of line-first cleaning for each document."""
    judged = line_cleaning.clean_lines(read_documents(spark, tables_dir, "doc_id", "text"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's shard and place, with shards of nearly equal bytes."""
    placed = sharding.shard_documents(read_documents(spark, tables_dir, "doc_id", "text"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near-duplicate documents that each document belongs to."""
    return near_dedup.near_duplicates(read_documents(spark, tables_dir, "doc_id", "text"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a checksum of the rest."""
    rest = repeated_spans.remove_repeats(read_documents(spark, tables_dir, "doc_id", "text"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's probability under a model trained on six sevenths of the corpus."""
    return context_mixing.score(read_documents(spark, tables_dir, "doc_id", "text"))


def private_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text with surrogates for the personal data in it.

    Whoever knows the key can test guesses at a person. SURROGATE_KEY names a secret one, for surrogates
    that stay the same from run to run; without it each run draws its own.
    """
    key = os.environ.get("SURROGATE_KEY") or secrets.token_hex(32)
    replaced = surrogates.replace_personal_data(read_documents(spark, tables_dir, "doc_id", "text"), key)
    return replaced.select("row.doc_id", F.col("replaced").alias("text"), "n_entities")


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text with the byte-level ranks and decode the ids again, with checksums of both."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS)
    encoded = byte_bpe.encode_texts(read_documents(spark, tables_dir, "doc_id", "text"), ranks)
    decoded = byte_bpe.decode_texts(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in each document."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS]
    return token_alignment.score_pairs(read_documents(spark, tables_dir, "doc_id", "text"), *paths)
