"""Corpus jobs over stored tables: each takes a session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veilframe.llm import contamination, language, licenses, near_duplicates, packing, quality, set_links, sharding, substrings, token_counts, token_files, whitening
from veilframe.llm.storage import kept_folder, shared_folder
from veilframe.llm.tokens import tokenizer_file

SEQUENCE_TOKENS = 4096
PACKING_TOKENIZER, PACKING_END_ID = "word_bpe_49k.json", 1
TOKENIZER, END_ID = "byte_bpe_50k.json", 2
TOKEN_LIMIT = 512
SHARDS = 16
#: Quality floor: fewer words, or a larger part of repeated ones in percent, always fails.
LEAST_WORDS, REPEAT_PERCENT = 10, 20


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents that share most of their five-word shingles; the first of each group is kept."""
    return near_duplicates.near_duplicates(table(spark, tables, "documents"))


def find_benchmark_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Report how much of each document stands in the benchmark, and which items it touches."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    found = contamination.find_contamination(docs, table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        contamination.items_digest().alias("items_sha256"), contamination.contaminated().alias("contaminated"))


def scan_document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Name the licenses that each document states or quotes."""
    return licenses.scan_licenses(table(spark, tables, "documents")).drop("spans")


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Keep documents that pass the fixed floor and all rules learned from quality labels."""
    docs = table(spark, tables, "documents").select("doc_id", "text")
    rules = quality.fit_quality_rules(docs, table(spark, tables, "labels"))
    floor = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > REPEAT_PERCENT * F.col("n_words"))
    return quality.text_statistics(docs).withColumn("base_failed", floor).withColumn("failed_rule", quality.failed_rule(rules)).withColumn(
        "kept", ~F.col("base_failed") & F.col("failed_rule").isNull())


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of equal capacity."""
    pieces = packing.token_pieces(table(spark, tables, "documents"), tokenizer_file(PACKING_TOKENIZER), PACKING_END_ID, SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def identify_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language; a quarter of the documents is held out from fitting."""
    docs = table(spark, tables, "documents")
    held_out = language.held_out()
    model = language.fit_languages(docs.where(~held_out))
    return language.predict_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model, keep_text=False)


def remove_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove passages that an earlier document also has; reports a digest of what is left."""
    return substrings.remove_repeats(table(spark, tables, "documents").select("doc_id", "text"), digest=True)


def count_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Count the tokens of each document, encoding every distinct text once; later runs reuse the counts."""
    docs = table(spark, tables, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = token_counts.token_counts(docs, tokenizer_file(TOKENIZER), kept_folder(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Deal documents, in order, to shards of nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables, "documents").select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.size_balanced_shards(rows, "doc_id", "size", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def write_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to binary files and report what the files hold."""
    files = token_files.write_token_files(table(spark, tables, "documents"), shared_folder(spark, "token-ids"), tokenizer_file(TOKENIZER), END_ID)
    return token_files.read_token_files(files)


def whiten_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Whiten all embeddings by their leading principal components."""
    return whitening.whiten(table(spark, tables, "embeddings").select("vec_id", "embedding"))


def link_similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents whose sets of four-word shingles are alike, by an exact join."""
    return set_links.linked_sets(table(spark, tables, "documents"))
