"""Prepare a text corpus for language-model training, stage by stage.

``run`` takes the documents table of a folder through all stages.  Each stage
is written as Parquet to the folder in ``spark.checkpoint.dir`` and read back,
so a lost executor never costs more than the stage it was working on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakefeed.llm import minhash, mixing, pieces, substrings, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose worst passage is likelier clean than toxic."""
    known = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = toxicity.train(known, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.with_toxicity(docs, model).where("toxicity < 0.5").drop("toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its 5-word shingles."""
    return minhash.without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document holds; those left without a word go."""
    cut = substrings.without_repeats(docs).where("words_before = 0 or words_removed < words_before")
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample in which large sources, languages and topics weigh somewhat less."""
    return mixing.mixed(docs, evenness=0.1).where("mix_drawn").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their texts in pieces of the public vocabulary."""
    return pieces.encoded(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("source mixture", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
