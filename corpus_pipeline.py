"""Raw documents to packed training sequences.

``STAGES`` run in order; each takes (spark, docs, tables_dir) and works on all that
the stage before it kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm import decontamination, packing, secret_scan, simhash, toxicity
from pumpwatch.llm.queries import TOXIC_FROM, fit_toxicity
from pumpwatch.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the model fitted on the labelled texts doesn't take as toxic."""
    score = toxicity.toxicity(docs, fit_toxicity(spark, tables_dir))
    return docs.where(score < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a placeholder and the length updated."""
    clean = docs.withColumn("text", secret_scan.without_secrets("text"))
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids, two bytes each, of every document, cut where needed, with their place in sequences of 4096 tokens."""
    return packing.pack(packing.pieces(docs, packing.default_tokenizer(), short_ids=True)).withColumnRenamed("key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the documents; each result is written to the shared working folder and read again."""
    folder = work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
