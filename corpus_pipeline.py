"""Prepares a corpus: quality rules, one document of each group of near duplicates, no
benchmark passages, no secrets, then SentencePiece ids.

Each stage takes the documents that the one before it left and returns those it keeps,
with the same columns; the last returns ids and the text they decode to. ``run`` writes
what each stage returns as Parquet under the session's shared folder and reads it back.

Odd input: null, empty and wordless texts go with the first stage. Null ids are ids like any
other; rows equal in id and text are one document. An empty table gives no rows. Extra columns
come through all stages but the last unchanged, whatever their names.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm import decontamination, near_duplicates, piece_coding, quality, secret_scan, tables
from hourcast.session import new_run_dir


def _packed(docs: DataFrame, *read: str) -> DataFrame:
    """The text, the columns that a stage reads, and all others in ``row``, where no name can clash with the stage's own."""
    others = F.struct(*(F.col(_quoted(name)) for name in docs.columns if name != "text"))
    return docs.select("text", *read, others.alias("row"))


def _unpacked(rows: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them changed."""
    own = {"text": F.col("text")} | changed
    return rows.select(*(own.get(name, F.col("row")[name]).alias(name) for name in docs.columns))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sound_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    path = new_run_dir(spark, "quality-counts")
    quality.with_counts(_packed(docs, "lang", "source")).write.parquet(path)
    counted = spark.read.parquet(path)
    return _unpacked(quality.judge(counted, quality.robust_estimates(counted)).where("kept"), docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near duplicates; of equal rows one."""
    classes = near_duplicates.near_duplicate_classes(docs.select("doc_id", "text"))
    first = classes.groupBy("root").agg(F.min(F.struct("doc_id", "node")).alias("first"))
    kept = first.select(F.col("first.doc_id").alias("id"), F.col("first.node").alias("kept_node"))
    marked = _packed(docs, "doc_id").withColumn("node", F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    found = marked.join(kept, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("node") == F.col("kept_node")), "left_semi")
    return _unpacked(found.dropDuplicates(["doc_id", "node"]), docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of the benchmark."""
    found = decontamination.find_passages(_packed(docs), tables.read(spark, sf_dir, "benchmark"))
    return _unpacked(found.where(F.size("hit_items") == 0), docs)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Masks the secrets in the texts."""
    found, hit = secret_scan.find_secrets(_packed(docs)), F.size("secrets") > 0
    text = F.when(hit, F.col("masked")).otherwise(F.col("text"))
    return _unpacked(found, docs, text=text, n_chars=F.when(hit, F.length("masked")).otherwise(F.col("row")["n_chars"]))


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each text and the text they decode to."""
    return piece_coding.encode_and_decode(docs, Path(tables.tokenizer_file("piece_bpe_32k.model")).read_bytes())


STAGES = [
    ("quality rules", sound_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("secret scan", documents_without_secrets),
    ("SentencePiece coding", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    folder = new_run_dir(spark, "corpus")
    docs = tables.read(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
