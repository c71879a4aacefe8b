"""Queries that run the corpus operators with production settings over full tables.

The data directory contains `documents`, `pages`, `benchmark` and `embeddings` as Parquet. Any files
that a query writes go to the cluster's shared scratch directory.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlake.llm import (
    decontamination,
    extraction,
    language_model,
    near_duplicates,
    packing,
    quality,
    repeats,
    sharding,
    surrogates,
    token_store,
    vector_codes,
    warc,
)
from peerlake.llm.frames import broadcast_if_small, fingerprint
from peerlake.operators.joins import lookup
from peerlake.sources.scratch import materialize_counted, scratch_path
from peerlake.sources.tables import table_path

NUM_SHARDS = 24
END_ID = 2
# Spark redacts config values from its logs when the key contains "secret".
SECRET_SETTING = "spark.peerlake.surrogates.secret"
# Insecure: anyone can re-identify surrogates made with this. Only for reproducible trial runs.
TRIAL_SECRET = "trial run"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_surrogate_secret(spark: SparkSession) -> str:
    return spark.conf.get(SECRET_SETTING, TRIAL_SECRET)


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating duplicates."""
    utf8 = F.coalesce("text", F.lit("")).cast("binary")
    doc_sizes = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(utf8).cast("bigint") + 8).alias("size"),
        F.crc32(utf8).alias("text_crc32"),
        fingerprint(F.col("text")).alias("fingerprint"),
    )
    sharded = sharding.assign_shards(
        doc_sizes,
        NUM_SHARDS,
        size=F.col("size"),
        group=F.col("fingerprint"),
        order=F.col("doc_id"),
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes the quality rules."""
    return quality.apply_rules(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "arrays_overlap(failed_rules, array('too_short', 'repeated_phrases')) AS base_failed",
        "kept",
        "array_join(failed_rules, ',') AS failed_rules",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarise the matching items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    contamination = decontamination.find_contamination(
        docs.select("doc_id", "text"), benchmark
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and its link count."""
    return near_duplicates.count_links(read_corpus_table(spark, data_dir, "documents"))


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 6/7 of the corpus."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    docs = read_corpus_table(spark, data_dir, "documents")
    model, scores = language_model.train_and_score(docs, ~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("add_one_score").alias("base_score"),
        "score",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document's tokens in the packed training sequences."""
    return packing.plan_sequences(
        packing.count_tokens(read_corpus_table(spark, data_dir, "documents"))
    )


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(
        docs, get_surrogate_secret(spark)
    ).selectExpr(
        "doc_id",
        "text",
        "bigint(size(replaced_kinds)) AS n_replaced",
        "array_join(replaced_kinds, ',') AS replaced_kinds",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    ).selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_template_blocks",
        "n_template_words",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive and read back each page's record metadata."""
    archive_dir = scratch_path(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return warc.index_records(warc.read_archive(spark, archive_dir)).select(
        warc.extract_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.extract_page_id("refers_to").alias("refers_to"),
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token store and read back each document's offset, token count and checksum."""
    store_dir = scratch_path(spark, "tokens")
    token_store.write_tokens(
        read_corpus_table(spark, data_dir, "documents"), store_dir, END_ID
    )
    return token_store.read_tokens(spark, store_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate spans, and hash the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return repeats.remove_duplicate_spans(docs).select(
        "doc_id",
        "n_words",
        F.expr(
            "aggregate(repeats.length, 0L, (so_far, words) -> so_far + words) AS n_removed"
        ),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code, its error and the total error for its label."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", "label", "embedding"
    )
    codebooks, encoded, _ = vector_codes.compress_vectors(embeddings)
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    # Wrap the join key in a struct so that null labels match each other.
    encoded = encoded.withColumn("label", F.struct("label"))
    totals = materialize_counted(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return lookup(encoded, broadcast_if_small(*totals), "label").select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
