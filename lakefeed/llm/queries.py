"""Corpus preparation queries over a folder of tables, each a function (spark, data_dir) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.llm import divergence, fingerprint, language, minhash, mixing, pieces, products, substrings, toxicity, url_filter, vectors, whitening


def _fold(count: int) -> Column:
    """A fixed part of the documents, by the checksum of the id's digits."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(count))


def _steps(more: int = 0) -> Column:
    """The embedding in whole steps of a 64th, each moved by ``more``.

    ``floor`` would turn NaN into 0 and infinity into the greatest long, so they
    become null instead.
    """
    return F.transform("embedding", lambda c: F.when(
        F.abs(c.cast("double")) < float("inf"), (F.floor(c.cast("double") * 64) + more).cast("double")))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share 80% of their 4-word shingles, with the group each belongs to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return minhash.near_duplicates(docs, shingle=4, similarity=0.8).drop("row_id")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in pieces of the public vocabulary, and whether decoding restores its text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pieces.decoded(pieces.encoded(docs)).select(
        "doc_id", "token_ids", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"),
        F.col("text").eqNullSafe(F.col("decoded")).alias("restored"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(_fold(5) != 0))
    return toxicity.with_toxicity(docs, model, "score").select(
        "doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages' URLs are allowed and which are blocked, by site rules and advertising patterns."""
    return url_filter.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")).drop("url")


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of documents in which large sources, languages and topics weigh less."""
    found = mixing.mixed(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "source", "lang", *(F.col(f"mix_{c}").alias(c) for c in ("topic", "words", "weight", "probability", "drawn")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = language.train(docs.where(_fold(4) != 2))
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps after 13-word passages that an earlier one holds are removed."""
    cut = substrings.without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), window=13)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", F.col("words_before").alias("n_words"), F.col("words_removed").alias("n_removed"), F.sha2(kept, 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy that is edited with the next one's text."""
    return fingerprint.compare_with_next(spark.read.parquet(f"{data_dir}/documents.parquet"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more to others, with the group each belongs to."""
    return vectors.near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), cosine=0.95)


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and by which terms."""
    return divergence.divergences(spark.read.parquet(f"{data_dir}/documents.parquet"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embeddings on their 32 strongest components, scaled to variance 1.

    Entries are taken in steps of a 64th.  A deviation beyond 64 bits is null.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", _steps(1_000_000).alias("embedding"))
    found = whitening.whitened(rows, components=32)
    deviation = F.expr("aggregate(centred, 0L, (sum, c) -> try_add(sum, try_multiply(bigint(round(c * n)), bigint(round(c * n)))))")
    return found.withColumn("deviation", deviation).select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "own")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "own.whitened", "own.explained", "identity_error")


def greatest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, the 20 others with the greatest inner product; entries are whole 64ths."""
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", _steps().alias("embedding"))
    found = products.greatest_products(rows, rows.where("vec_id % 20 = 0"), k=20)
    return found.select("query_id", "rank", "vec_id", F.col("product").cast("long").alias("score"))
