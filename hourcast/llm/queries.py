"""The operators applied to the stored tables, each to its whole table."""

from __future__ import annotations

import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from hourcast.llm import (
    centroid_clusters,
    decontamination,
    licences,
    near_duplicates,
    piece_coding,
    piece_counts,
    pseudonyms,
    quality,
    secret_scan,
    tables,
    token_store,
    web_archive,
    wrappers,
)
from hourcast.session import new_run_dir

END_ID = 1


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the token ids of ``documents`` to ORC files and reports each document's place and checksum from them."""
    tokenizer = Path(tables.tokenizer_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    path = new_run_dir(spark, "token-files")
    token_store.write_token_files(tables.read(spark, root, "documents"), path, tokenizer, END_ID)
    return token_store.document_digests(spark, path)


def piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document under a SentencePiece model."""
    model = Path(tables.tokenizer_file("piece_bpe_32k.model")).read_bytes()
    return piece_coding.digests(piece_coding.encode_and_decode(tables.read(spark, root, "documents"), model))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in passages shared with ``benchmark``, and from which items."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    return decontamination.contamination(decontamination.find_passages(docs, tables.read(spark, root, "benchmark")))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    path = new_run_dir(spark, "quality-counts")
    docs = tables.read(spark, root, "documents").select("doc_id", "lang", "source", "text")
    quality.with_counts(docs).drop("text").write.parquet(path)
    counted = spark.read.parquet(path)
    judged = quality.judge(counted, quality.robust_estimates(counted))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance"
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that every document belongs to, and how many documents it resembles."""
    found = near_duplicates.near_duplicate_classes(tables.read(spark, root, "documents"))
    return found.select("doc_id", "class_id", "n_links")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document by kind and position."""
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    return secret_scan.report(secret_scan.find_secrets(docs))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page, by wrappers inferred for its host."""
    return wrappers.extract_articles(tables.read(spark, root, "pages"))


def licence_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every document and line of one that is a known licence or notice."""
    known = spark.createDataFrame(licences.known_licences(), "licence string, text string")
    return licences.find_licences(tables.read(spark, root, "documents"), known)


def pseudonymous_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with pseudonyms for personal values, under ``spark.hourcast.pseudonymKey`` or a new key."""
    key = spark.conf.get("spark.hourcast.pseudonymKey", None) or secrets.token_hex(32)
    docs = tables.read(spark, root, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key.encode())


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document under the pieces of a SentencePiece vocabulary."""
    model = SentencePieceProcessor(model_proto=Path(tables.tokenizer_file("piece_bpe_32k.model")).read_bytes())
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return piece_counts.count_tokens(tables.read(spark, root, "documents").select("doc_id", "text"), pieces).drop("text")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every sound vector of ``embeddings`` after three rounds with 16 centroids."""
    return centroid_clusters.report(*centroid_clusters.cluster_vectors(tables.read(spark, root, "embeddings")))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Writes ``pages`` to WARC files and reports every record as read back from them."""
    path = new_run_dir(spark, "page-archives")
    web_archive.write_archives(tables.read(spark, root, "pages"), path)
    found = web_archive.read_records(path, web_archive.read_index(spark, path), payloads=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
