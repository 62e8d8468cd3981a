"""The operators applied to whole tables, one function of (spark, tables_dir) each.

Digest columns (counts, hashes, flags) describe each operator's result compactly
enough to compare two runs row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpwatch.llm import (
    collocations,
    decontamination,
    importance_sampling,
    inner_product_search,
    language_model,
    main_text,
    packing,
    personal_data,
    secret_scan,
    sharding,
    simhash,
    target_resampling,
    toxicity,
)
from pumpwatch.llm.text import in_fold, text_bytes


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


TOXIC_FROM = 0.3  # a text with this score or more is taken as toxic


def fit_toxicity(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """Model of the labelled texts outside the held-out fold, a quarter of all ids."""
    labels = _table(spark, tables_dir, "labels").where(~in_fold("doc_id", 4, 2))
    return toxicity.fit(_table(spark, tables_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, with whether its label was kept from the model."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    score = toxicity.toxicity(docs, fit_toxicity(spark, tables_dir))
    scored = docs.select("doc_id", in_fold("doc_id", 4, 2).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of benchmark passages in every document, and the items they come from."""
    docs = _table(spark, tables_dir, "documents")
    found = decontamination.hits(docs, _table(spark, tables_dir, "benchmark"))
    counted = docs.select("doc_id", decontamination.word_count("text").cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    cut = packing.pieces(_table(spark, tables_dir, "documents"), packing.default_tokenizer())
    return packing.pack(cut).select(
        F.col("key").alias("doc_id"), "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset"
    )


def secrets_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    docs = _table(spark, tables_dir, "documents")
    spans = docs.select("doc_id", secret_scan.secret_spans("text").alias("found"))
    of_kind = lambda kind: F.filter("found", lambda s: s.startswith(f"{kind}:"))
    base = F.filter("found", lambda s: ~s.startswith("random:"))
    return spans.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join("found", ",").alias("spans"),
    )


SHARDS = 40
ROW_BYTES = 16  # that a row takes besides its text


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard of every document: nearly equal bytes, equal texts together."""
    docs = _table(spark, tables_dir, "documents")
    content = text_bytes("text")
    rows = docs.select(
        "doc_id",
        (F.octet_length(content) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.xxhash64(content).alias("content"),
    )
    placed = sharding.shard(rows, F.col("content"), F.col("size"), F.col("doc_id"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    held_out = in_fold("doc_id", 7, 2)
    scored = language_model.score(_table(spark, tables_dir, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as good, as many as the labels' share of good ones suggests."""
    labels = _table(spark, tables_dir, "labels")
    share = labels.agg(F.avg(F.col("quality").cast("double"))).first()[0] or 0.0
    return importance_sampling.resample(_table(spark, tables_dir, "documents"), labels.where("quality = 1"), share)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    text = main_text.main_text(pages, main_text.fit(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten highest inner products of every hundredth vector with all others."""
    vectors = _table(spark, tables_dir, "embeddings")
    return inner_product_search.top_inner_products(vectors, F.col("vec_id") % 100 == 0)


def benchmark_like_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight of every document under the words of the benchmark, and the tenth drawn by it."""
    return target_resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def personal_data_found(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.personal_data(_table(spark, tables_dir, "documents"))
    described = found.select("doc_id", personal_data.described("spans").alias("found"))
    of_kind = lambda kind: F.filter("found", lambda s: s.startswith(f"{kind}:"))
    base = F.filter("found", lambda s: ~s.startswith("context:"))
    return described.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS[:-1]),
        F.sha2(F.array_join(base, ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join("found", ",").alias("spans"),
    )
